"""From raw documents to token ids: each stage reads what the one before it wrote.

Every stage takes the session, the documents and the folder of the input tables, and returns the documents it keeps
with their columns; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vltava.llm import bpe, decontamination, language, personal_data, simhash
from vltava.llm.expressions import unused_name
from vltava.llm.merges import tokenizer_file
from vltava.llm.queries import held_out
from vltava.plans.tables import table
from vltava.session import new_output


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language: those without a letter, and those that no learned language codes shorter than raw bytes."""
    model = language.train(docs.where(~held_out()))
    into = unused_name(docs, "found")
    found = docs.withColumn(into, language.predict(spark, model, F.col("text")))
    known = (F.col(into)["lang"] != "und") & (F.col(into)["bits_per_byte"] < language.RAW_BITS)
    return found.where(known).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    into = unused_name(docs, "overlap")
    found = decontamination.contamination(docs, table(spark, sf_dir, "benchmark"), into=into)
    leaked = decontamination.is_contaminated(F.col(into)["n_hit"], F.col(into)["n_words"])
    return found.where(~leaked).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring the number of characters in line."""
    into = unused_name(docs, "personal")
    found = personal_data.personal_data(docs, into=into)
    text = personal_data.masked(F.col("text"), F.col(into)["spans"])
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text as little-endian unsigned 32-bit integers."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return docs.withColumn("token_ids", bpe.encode(spark, F.col("text"), ranks))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark overlap", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared work folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), new_output(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
