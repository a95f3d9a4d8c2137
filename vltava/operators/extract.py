"""From stored web pages to article records and listing links.

Pages are parsed inside ``mapInPandas``: Spark hands each task Arrow batches of pages, each page is parsed once
by the small tree in ``vltava.functions.html``, and the extracted fields go back as Arrow batches. Filters on
``status`` and ``html`` run before the Python stage, at the Parquet scan. Validation and rejection reasons are
plain column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vltava.functions import html as H
from vltava.operators.partitioning import spread
from vltava.session import ship_package


@dataclass(frozen=True)
class ArticleRules:
    """Where each article field lives in a page. Selectors are tag plus class or attribute value."""

    title_tag: str = "h1"
    body_tag: str = "div"
    body_attr: tuple = ("itemprop", "articleBody")
    content_tags: tuple = ("p", "div")
    breadcrumb_tag: str = "ul"
    breadcrumb_class: str = "iph-breadcrumb"
    gallery_tag: str = "div"
    gallery_class: str = "more-gallery"
    gallery_count_tag: str = "b"
    date_tag: str = "span"
    date_class: str = "time-date"
    date_attr: str = "content"
    comments_tag: str = "li"
    comments_class: str = "community-discusion"
    comments_inner_tag: str = "span"


EXTRACTED_SCHEMA = (
    "page_id bigint, url string, title string, content string, category string, image_count int, "
    "date_published string, comments int, error string"
)


def _whole(text: str) -> int:
    """The number written in ``text``: decimal digits with an optional sign, and white space around them."""
    if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        raise ValueError(text)
    return int(text)


def extract_fields(doc: H.Element, rules: ArticleRules = ArticleRules()) -> dict:
    """The six article fields of one parsed page, plus ``error`` (null when extraction succeeded)."""
    h1 = doc.find(rules.title_tag)
    title = h1.text() if h1 is not None else None

    attr, want = rules.body_attr
    bodies = doc.find_all(rules.body_tag, lambda e: e.attrs.get(attr) == want)
    seen, parts = set(), []
    for body in bodies:
        for el in body.find_all(rules.content_tags):
            if id(el) not in seen:
                seen.add(id(el))
                parts.append(el)
    order = {id(el): i for i, el in enumerate(doc.iter())}
    parts.sort(key=lambda el: order[id(el)])
    content = " ".join(el.text() for el in parts)

    crumbs = doc.find(rules.breadcrumb_tag, lambda e: e.has_class(rules.breadcrumb_class))
    items = crumbs.find_all("li") if crumbs is not None else []
    category = items[-1].text() if items else None

    error = None
    image_count = 0
    gallery = doc.find(rules.gallery_tag, lambda e: e.has_class(rules.gallery_class))
    if gallery is not None:
        count = gallery.find(rules.gallery_count_tag)
        try:
            image_count = _whole(count.text()) if count is not None else None
            if count is None:
                error = "gallery without a count"
        except ValueError:
            image_count, error = None, "gallery count is not an integer"

    span = doc.find(rules.date_tag, lambda e: e.has_class(rules.date_class))
    date_published = span.attrs.get(rules.date_attr) if span is not None else None

    comments = 0
    holder = None
    for li in doc.find_all(rules.comments_tag, lambda e: e.has_class(rules.comments_class)):
        holder = li.find(rules.comments_inner_tag)
        if holder is not None:
            break
    if holder is not None:
        try:
            comments = _whole(holder.text().split()[0][1:])
        except (IndexError, ValueError):
            comments = None
            error = error or "comment count is not an integer"
    if image_count is not None and not (-(2**31) <= image_count < 2**31):
        image_count, error = None, error or "gallery count out of range"
    if comments is not None and not (-(2**31) <= comments < 2**31):
        comments, error = None, error or "comment count out of range"
    return {
        "title": title,
        "content": content,
        "category": category,
        "image_count": image_count,
        "date_published": date_published,
        "comments": comments,
        "error": error,
    }


def _extract_batches(batches: Iterator[pd.DataFrame], rules: ArticleRules, keep: Sequence[str] = ()) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
            try:
                fields = extract_fields(H.parse(html), rules)
            except Exception as exc:  # a page that breaks the parser is quarantined, not fatal
                fields = dict.fromkeys(("title", "content", "category", "image_count", "date_published", "comments"))
                fields["error"] = f"parse failure: {type(exc).__name__}"
            rows.append({"page_id": page_id, "url": url, **fields})
        out = pd.DataFrame(rows, columns=["page_id", "url", "title", "content", "category", "image_count",
                                          "date_published", "comments", "error"])
        out["image_count"] = out["image_count"].astype("Int32")
        out["comments"] = out["comments"].astype("Int32")
        for name in keep:
            out[name] = batch[name].to_numpy()
        yield out


def fetched_ok(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200 and a body."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def extract_articles(pages: DataFrame, rules: ArticleRules = ArticleRules(), keep: Sequence[str] = ()) -> DataFrame:
    """Every page's article fields and extraction error: ``EXTRACTED_SCHEMA``, then the columns named in ``keep``."""
    ship_package(pages.sparkSession)
    src = spread(pages.select("page_id", "url", "html", *keep))
    schema = ", ".join([EXTRACTED_SCHEMA, *(f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in keep)])
    return src.mapInPandas(lambda it: _extract_batches(it, rules, keep), schema)


def validate_articles(extracted: DataFrame) -> DataFrame:
    """Add ``reject_reason``: ``error``, else ``no_content`` for empty content, else ``no_title``; null if valid."""
    reason = (
        F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(F.coalesce(F.col("content"), F.lit("")) == "", F.lit("no_content"))
        .when(F.coalesce(F.col("title"), F.lit("")) == "", F.lit("no_title"))
    )
    return extracted.withColumn("reject_reason", reason)


LINKS_SCHEMA = "page_id bigint, pos int, href string, title string, error string"


def listing_links(doc: H.Element, block_class: str = "art", link_tag: str = "a", title_tag: str = "h3") -> list:
    """``(pos, href, title)`` for every ``div`` block with ``block_class`` that holds a link with an href."""
    out = []
    for pos, block in enumerate(doc.find_all("div", lambda e: e.has_class(block_class)), start=1):
        link = block.find(link_tag, lambda e: "href" in e.attrs)
        if link is None:
            continue
        heading = block.find(title_tag)
        out.append((pos, link.attrs["href"], heading.text() if heading is not None else None))
    return out


def _link_batches(batches: Iterator[pd.DataFrame], block_class: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            try:
                doc = H.parse(html)
                rows.extend((page_id, *link, None) for link in listing_links(doc, block_class))
            except Exception as error:
                rows.append((page_id, None, None, None, repr(error)))
        out = pd.DataFrame(rows, columns=["page_id", "pos", "href", "title", "error"])
        out["pos"] = out["pos"].astype("Int32")
        yield out


def extract_links(pages: DataFrame, block_class: str = "art") -> DataFrame:
    """One row per listing block with a link: ``(page_id, pos, href, title)``; duplicates stay.

    A page that cannot be parsed gives one row with its ``error`` instead.
    """
    ship_package(pages.sparkSession)
    return spread(pages.select("page_id", "html")).mapInPandas(lambda it: _link_batches(it, block_class), LINKS_SCHEMA)


CORPUS_FIELDS = ("title", "content", "category", "image_count", "date_published", "comments")


def latest_by_address(records: DataFrame) -> DataFrame:
    """One row per ``url``: page and fields of the latest record, the first and last time it was fetched, and ``versions``.

    ``records`` has the columns of the result, so results of earlier runs and new records can be folded together again; the
    outcome is the same however they are divided.
    """
    newest = F.max_by(F.struct("page_id", *CORPUS_FIELDS), F.struct("last_fetched", "page_id"))
    folded = records.groupBy("url").agg(
        newest.alias("newest"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"),
        F.sum("versions").alias("versions"),
    )
    return folded.select("url", "newest.*", "first_fetched", "last_fetched", "versions")


def pending_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Links of listing pages that no good fetch answers: ``url, listings, first_listed, attempts``.

    ``links`` has ``page_id`` and ``href``. A fetch is good if its status is 200 and it has a body.
    """
    listed = links.select("page_id", F.col("href").alias("url")).distinct().join(pages.select("page_id", "fetched_at"), "page_id")
    listed = listed.groupBy("url").agg(F.count(F.lit(1)).alias("listings"), F.min("fetched_at").alias("first_listed"))
    good = (F.col("status") == 200) & F.col("html").isNotNull()
    fetches = pages.groupBy("url").agg(F.count(F.lit(1)).alias("attempts"), F.max(F.coalesce(good, F.lit(False))).alias("done"))
    joined = listed.join(fetches, "url", "left").where(~F.coalesce("done", F.lit(False)))
    return joined.select("url", "listings", "first_listed", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
