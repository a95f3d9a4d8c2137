"""The corpus pipeline over the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_distinct_documents_and_encodes_them(spark, tiny):
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    out = corpus_pipeline.run(spark, tiny)
    assert out.columns == [*documents.columns, "token_ids"]
    assert out.select("text").distinct().count() == out.count() > documents.count() / 2
    assert out.where(F.octet_length("token_ids") == 0).count() == 0
    assert out.where(F.col("text").contains("@mail")).count() == 0


def test_stages_keep_columns_whatever_their_names(spark, tiny):
    """Rows with nulls and columns named like those that the operators make; the texts are made up."""
    words = "the quick brown fox jumps over a lazy dog while old friends drink warm tea and talk about many things "
    rows = [(1, words * 3, "en", "n"), (None, None, None, None), (3, "", "en", "x"), (4, words * 3 + "mail a@b.org", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in ("n_words", "n_hit", "items", "overlap", "personal", "known", "spans", "found", "_row", "_found", "more", "before", "bits"):
        docs = docs.withColumn(name, F.lit("kept"))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for some in (docs, docs.limit(0)):
            kept = stage(spark, some, tiny)
            assert kept.columns == docs.columns, name
            assert all(row["n_words"] == row["spans"] == row["found"] == "kept" for row in kept.collect())
