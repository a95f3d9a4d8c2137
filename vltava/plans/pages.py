"""Jobs over fetched web pages (``crawled_pages``): article extraction and listing-link harvest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vltava.operators import extract
from vltava.plans.tables import table
from vltava.session import new_output, paths_like
from vltava.sources import files

ARTICLE_COLUMNS = ["page_id", "url", "title", "content", "category", "image_count", "date_published", "comments"]


def extract_articles(spark: SparkSession, data_dir: str, corpus_path: str | None = None, out: str | None = None) -> DataFrame:
    """Validated article records from fetched pages; failures are quarantined, accepted records appended.

    Pages with status 200 and a body are parsed once; the extraction result is written to the work folder, and
    both the quarantine (``page_id, url, reason``) and the corpus append are derived from that written table.
    Returns the accepted records.
    """
    out = out or new_output(spark, "extract_articles")
    pages = extract.fetched_ok(table(spark, data_dir, "crawled_pages"))
    extract.validate_articles(extract.extract_articles(pages)).write.parquet(f"{out}/extracted")
    checked = spark.read.parquet(f"{out}/extracted")
    rejected = checked.where(F.col("reject_reason").isNotNull())
    rejected.select("page_id", "url", F.col("reject_reason").alias("reason")).write.parquet(f"{out}/quarantine")
    accepted = checked.where(F.col("reject_reason").isNull()).select(*ARTICLE_COLUMNS)
    files.append_records(accepted.drop("page_id", "url"), corpus_path or f"{out}/corpus")
    return accepted


def harvest_article_links(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Links of archive listing blocks: one row per ``div.art`` block with a link.

    Pages that cannot be parsed are written with their error to the ``unparsed`` folder under ``out``.
    """
    out = out or new_output(spark, "harvest_article_links")
    extract.extract_links(extract.fetched_ok(table(spark, data_dir, "crawled_pages"))).write.parquet(f"{out}/pages")
    found = spark.read.parquet(f"{out}/pages")
    found.where("error is not null").select("page_id", "error").write.parquet(f"{out}/unparsed")
    return found.where("error is null").drop("error")


def refresh_article_corpus(spark: SparkSession, data_dir: str, pages: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Bring the stored article corpus under ``out`` up to date with the fetched pages, and return it.

    The corpus has one row per address, taken from its latest accepted page. Each run extracts only pages that no earlier run
    did and stores them under ``pages/run=<n>``; rejected ones also go to ``quarantine``. The corpus is then written as
    ``corpus/run=<n>`` from the one before and the pages stored since, so a run that broke off is made up for by the next.
    A run without new pages writes nothing.
    """
    out = out or new_output(spark, "refresh_article_corpus")
    pages = extract.fetched_ok(table(spark, data_dir, "crawled_pages") if pages is None else pages)
    stored, corpora = _finished_runs(spark, f"{out}/pages"), _finished_runs(spark, f"{out}/corpus")
    if stored:
        pages = pages.join(spark.read.parquet(*stored.values()).select("page_id"), "page_id", "left_anti")
    if not stored or not pages.isEmpty():
        number = max([0, *stored, *corpora]) + 1
        path = f"{out}/pages/run={number}/{uuid.uuid4().hex}"
        extract.validate_articles(extract.extract_articles(pages, keep=["fetched_at"])).write.parquet(path)
        stored[number] = path
    latest = max(corpora, default=0)
    waiting = [path for number, path in stored.items() if number > latest]
    if waiting:
        checked = spark.read.parquet(*waiting)
        rejected = checked.where(F.col("reject_reason").isNotNull())
        new = checked.where(F.col("reject_reason").isNull()).select(
            *ARTICLE_COLUMNS, F.col("fetched_at").alias("first_fetched"), F.col("fetched_at").alias("last_fetched"),
            F.lit(1).cast("long").alias("versions"),
        )
        records = spark.read.parquet(corpora[latest]).unionByName(new) if corpora else new
        latest = max(stored)
        rejected.select("page_id", "url", F.col("reject_reason").alias("reason")).write.parquet(f"{out}/quarantine/run={latest}/{uuid.uuid4().hex}")
        corpora[latest] = f"{out}/corpus/run={latest}/{uuid.uuid4().hex}"
        extract.latest_by_address(records).write.parquet(corpora[latest])
    return spark.read.parquet(corpora[latest])


def _finished_runs(spark: SparkSession, folder: str) -> dict[int, str]:
    """Number and path of each run below ``folder`` that was written whole; of several attempts at a run, one."""
    markers = [marker.rsplit("/", 3) for marker in paths_like(spark, f"{folder}/run=*/*/_SUCCESS")]
    return {int(run.removeprefix("run=")): f"{parent}/{run}/{attempt}" for parent, run, attempt, _ in markers}


def pending_article_links(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Article links seen on archive pages that were never fetched well: what the next crawl has to fetch."""
    links = harvest_article_links(spark, data_dir, out or new_output(spark, "pending_article_links"))
    return extract.pending_links(links, table(spark, data_dir, "crawled_pages"))
