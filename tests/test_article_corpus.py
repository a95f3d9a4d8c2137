"""The stored article corpus and the links still to fetch. Pages are made up."""

import datetime as dt
import random

from vltava.operators.extract import pending_links
from vltava.plans import pages as jobs
from vltava.session import new_output

SCHEMA = "page_id long, url string, fetched_at timestamp, status int, html string"
DAY = dt.datetime(2024, 5, 1)


def page(number, url, day, title="T", status=200, html=True):
    body = f'<h1>{title}</h1><div itemprop="articleBody"><p>text {number}</p></div>' if title else '<div itemprop="articleBody"><p>x</p></div>'
    return (number, url, DAY + dt.timedelta(days=day), status, body if html else None)


def test_corpus_is_the_same_however_the_pages_come(spark):
    draw = random.Random(1)
    rows = [page(1, "a", 1), page(2, "a", 2, "New"), page(3, "a", 3, None), page(4, "b", 1), page(5, "b", 1, "Same time"), page(6, "c", 1, None)]
    rows += [page(7, "d", 1, status=500), page(8, "d", 2, html=False), *(page(10 + i, f"u{i % 4}", draw.randrange(5), f"t{i}") for i in range(12))]
    results = []
    for order, cuts in ((rows, 1), (rows, 4), (rows[::-1], 3), (draw.sample(rows, len(rows)), 5)):
        out, seen = new_output(spark, "test"), []
        for i in range(cuts):
            seen += order[i::cuts]
            found = jobs.refresh_article_corpus(spark, "", spark.createDataFrame(seen, SCHEMA), out)
        before = spark.read.parquet(f"{out}/pages/*/*").count()
        again = jobs.refresh_article_corpus(spark, "", spark.createDataFrame(seen, SCHEMA), out)
        assert again.inputFiles() == found.inputFiles()  # nothing new, nothing written
        assert spark.read.parquet(f"{out}/pages/*/*").count() == before == len(rows) - 2  # each good fetch extracted once
        assert {row.page_id for row in spark.read.parquet(f"{out}/quarantine/*/*").collect()} == {3, 6}
        results.append(sorted(map(tuple, found.collect())))
    assert all(one == results[0] for one in results)
    corpus = {row[0]: row for row in results[0]}
    assert corpus["a"][1:3] == (2, "New") and corpus["a"][-1] == 2 and corpus["b"][1:3] == (5, "Same time") and "c" not in corpus
    assert corpus["a"][-3:-1] == (DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2))


def test_links_still_to_fetch(spark):
    links = [(1, "x"), (1, "x"), (2, "x"), (1, "y"), (2, "z"), (2, "new"), (1, "empty")]
    pages = [page(1, "list", 3), page(2, "list", 1), page(3, "x", 0, status=503), page(4, "y", 9, status=500), page(5, "y", 0), page(6, "Z", 0), page(7, "empty", 0, html=False)]
    found = pending_links(spark.createDataFrame(links, "page_id long, href string"), spark.createDataFrame(pages, SCHEMA))
    one, three = DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=3)
    assert sorted(map(tuple, found.collect())) == [("empty", 1, three, 1), ("new", 1, one, 0), ("x", 2, one, 1), ("z", 1, one, 0)]


def test_every_link_is_fetched_or_pending(spark, sf):
    pages = spark.read.parquet(f"{sf}/crawled_pages.parquet")
    done = {row.url for row in pages.where("status = 200 and html is not null").select("url").collect()}
    links = {row.href for row in jobs.harvest_article_links(spark, sf).collect()}
    pending = [row.url for row in jobs.pending_article_links(spark, sf).collect()]
    assert len(pending) == len(set(pending)) and set(pending) == links - done
