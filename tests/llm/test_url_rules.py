"""Address rules against a plain version that tries every rule. All addresses are made up."""

import random
import re

from pyspark.sql import functions as F

from vltava.llm.url_rules import Rule, judge, word_counts

RULES = [
    Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"), Rule("net", "/es", "allow"), Rule("a-b.net", "/x*y", "block"), Rule("", "/tmp/", "block"),
    Rule("org", "", "allow"), Rule("é.org", "/(1)/", "block"), Rule("ORG", "/EN/", "block"), Rule("com", "/", "block"),
]


def plain(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    fits = []
    for rule in RULES:
        own = re.sub("[A-Z]", lambda m: m[0].lower(), rule.host)
        start = re.match(".*".join(map(re.escape, rule.path.split("*"))), path, re.DOTALL)
        if start and (not own or host == own or host.endswith("." + own)):
            fits.append((len(rule.name), len(rule.host), rule.name, rule.verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "block")))


def test_equals_trying_every_rule(spark):
    draw = random.Random(1)
    hosts = ["com", "example.com", "www.Example.com", "x.www.example.com", "badexample.com", "a.net", "a-b.net", "é.org", "org", "", "x.community"]
    paths = ["", "/", "/en/", "/en", "/EN/1", "/es/2", "/estonia", "/x/1/y", "/xy", "/tmp/\nz", "/(1)/", "/a://b.com/en/", "/com/en/"]
    urls = [f"{draw.choice(['http', 'HTTPS', ''])}://{h}{p}{end}" for h in hosts for p in paths for end in ["", "?a=/en/", "#://com/"]]
    urls += [None, "", "example.com/en/", "://", "http:/com/", "https://com/" + "long/" * 100_000, urls[5]]
    df = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)], "id long, url string, host string")
    counts = word_counts(df, "url", RULES)
    assert counts["example"] > counts["tmp"] > 0
    for known in (counts, {}):
        got = df.select("id", judge(F.col("url"), RULES, known, "block").alias("j")).orderBy("id").collect()
        assert [tuple(row.j) for row in got] == [plain(url) for url in urls]


def test_no_rules_and_no_rows(spark):
    df = spark.createDataFrame([("http://a.com/",)], "url string")
    assert word_counts(df, "url", []) == {} and word_counts(df.limit(0), "url", RULES) == {}
    assert tuple(df.select(judge(F.col("url"), [], {}).alias("j")).first().j) == ("a.com", "/", None, "allow")
