"""Page extraction on hand-written pages (made up for the test) and on the stored pages."""

import pyarrow.parquet as pq

from vltava.functions import html as H
from vltava.operators import extract
from vltava.plans import pages

ARTICLE = """<html><head><script>var t = "<h1>not a title</h1><div class=\\"art\\"><a href=\\"/x\\">x</a></div>";</script></head>
<body><ul class="iph-breadcrumb"><li>Zprávy</li><li><a href="/d">Domácí</a></li></ul>
<h1> Titulek &amp; více </h1><span class="time-date" content="2024-01-02T03:04:05+01:00">2. 1.</span>
<div itemprop="articleBody"><p>První <b>odstavec</b><p>Druhý<div class="box"><p>x <b>y</b></p></div></div>
<div class="more-gallery"><b> 7 </b> fotek</div>
<ul><li class="community-discusion"><span>(42 příspěvků)</span></li></ul></body></html>"""


def fields(html):
    return extract.extract_fields(H.parse(html))


def test_article_fields():
    f = fields(ARTICLE)
    assert f["title"] == "Titulek & více"
    assert f["content"] == "Prvníodstavec Druhý xy xy"
    assert f["category"] == "Domácí"
    assert (f["image_count"], f["comments"], f["error"]) == (7, 42, None)
    assert f["date_published"] == "2024-01-02T03:04:05+01:00"


def test_nested_matches_repeat_text():
    f = fields('<h1>T</h1><div itemprop="articleBody"><div><p>x <b>y</b></p></div></div>')
    assert f["content"] == "xy xy"


def test_defaults_and_errors():
    bare = fields("<h1>T</h1><p>no body</p>")
    assert (bare["content"], bare["category"], bare["image_count"], bare["date_published"], bare["comments"]) == ("", None, 0, None, 0)
    assert fields('<div class="more-gallery">no count</div>')["error"] is not None
    assert fields('<div class="more-gallery"><b>many</b></div>')["error"] is not None
    assert fields('<div class="more-gallery"><b>1_0</b></div>')["error"] is not None
    assert fields('<li class="community-discusion"><span>(žádné)</span></li>')["error"] is not None


def test_rejection_order(spark):
    rows = [
        (1, "u1", "<h1>T</h1><div itemprop='articleBody'><p>text</p></div>"),
        (2, "u2", "<div itemprop='articleBody'><p>text</p></div>"),
        (3, "u3", "<h1>T</h1>"),
        (4, "u4", "<h1></h1><div class='more-gallery'></div>"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["reject_reason"] for r in extract.validate_articles(extract.extract_articles(df)).collect()}
    assert got == {1: None, 2: "no_title", 3: "no_content", 4: "error"}


def test_listing_links(spark):
    html = """<div class="art"><h3> První </h3><a href="/a?x=1&amp;y=2">a</a><a href="/b">b</a></div>
    <div class="art top"><a>no href</a></div><div class="art"><a name="n"></a><a href="/c">c</a></div>
    <div class="artist"><a href="/d">d</a></div>"""
    df = spark.createDataFrame([(9, html)], "page_id long, html string")
    got = [tuple(r) for r in extract.extract_links(df).drop("error").orderBy("pos").collect()]
    assert got == [(9, 1, "/a?x=1&y=2", "První"), (9, 3, "/c", None)]


def test_stored_pages(spark, sf):
    raw = pq.read_table(f"{sf}/crawled_pages.parquet").to_pylist()
    ok = [r for r in raw if r["status"] == 200 and r["html"] is not None]
    accepted = pages.extract_articles(spark, sf)
    assert accepted.columns == pages.ARTICLE_COLUMNS
    got = {r["page_id"] for r in accepted.collect()}
    expected = set()
    for r in ok:
        f = fields(r["html"])
        if f["error"] is None and f["content"] and f["title"]:
            expected.add(r["page_id"])
    assert got == expected
    links = pages.harvest_article_links(spark, sf)
    assert links.count() == sum(len(extract.listing_links(H.parse(r["html"]))) for r in ok)
