"""The corpus jobs over the ``documents`` table; each takes the session and the folder that holds the tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vltava.llm import (
    bpe,
    decontamination,
    language,
    passages,
    personal_data,
    quality,
    sharding,
    simhash,
    token_counts,
    token_files,
    url_rules,
    vector_codes,
)
from vltava.llm.merges import tokenizer_file
from vltava.plans.tables import table
from vltava.session import new_output

SHARDS = 16
TOKEN_LIMIT = 1024

#: Which pages to use: English ones of one host, and none in the languages that are covered elsewhere.
PAGE_RULES = (
    url_rules.Rule("com", "/", "allow"),
    url_rules.Rule("example.com", "/en/", "block"),
    url_rules.Rule("www.example.com", "/en/", "allow"),
    url_rules.Rule("net", "/es/", "block"),
    url_rules.Rule("net", "/fr/", "block"),
)


def held_out() -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both for comparison between runs."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    documents = table(spark, data_dir, "documents")
    coded = documents.select("doc_id", bpe.round_trip(spark, F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and list where each document starts."""
    folder = new_output(spark, "token_files")
    files = token_files.write_token_files(
        table(spark, data_dir, "documents"), "doc_id", "text", folder, tokenizer_file("byte_bpe_50k.json"), end_id=2
    )
    read = token_files.read_token_files(files, folder)
    return read.select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out quarter."""
    documents = table(spark, data_dir, "documents")
    model = language.train(documents.where(~held_out()))
    return documents.select(
        "doc_id", held_out().alias("held_out"), language.predict(spark, model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict for every document."""
    return quality.quality(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in how many of its items."""
    found = decontamination.contamination(
        table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark")
    )
    return found.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the least id among its near duplicates."""
    return simhash.near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [personal_data.count(F.col("personal.known"), kind).alias(f"n_{kind}") for kind in personal_data.FORMS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.listed(F.col("personal.known")), 256).alias("base_sha256"),
        personal_data.listed(F.col("personal.spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages with others: where the passages stand first, and which places to remove."""
    places = passages.shared_passages(table(spark, data_dir, "documents"))
    span = F.when(F.col("removed"), F.struct("start", "end"))
    return places.groupBy("doc_id").agg(
        F.count("*").alias("n_shared"),
        F.count(span).alias("n_removed"),
        F.array_sort(F.collect_set("first")).alias("first_doc_ids"),
        F.array_sort(F.collect_list(span)).alias("removed"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, and the shard it would have if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    weights = dict.fromkeys(range(SHARDS), 1.0)
    rows = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), weights | {SHARDS: 1.0}).alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return sharding.number_in_shard(rows, "shard", "doc_id").select(columns)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, whether they exceed the limit, and how many characters fit it."""
    counts = token_counts.token_counts(spark, F.col("text"), tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)
    return (
        table(spark, data_dir, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), counts.alias("c"))
        .select("doc_id", "n_bytes", "c.n_tokens", (F.col("c.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "c.fitting_chars")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, its error, and the error summed over the embeddings with the same label."""
    embeddings = table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.vector_codes(embeddings, "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, codebooks.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("coded.error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("coded.codes")).alias("code"),
        "coded.error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and path of every page, the longest rule that fits them, and whether to use the page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    counts = url_rules.word_counts(pages, "url", PAGE_RULES)
    return pages.select("page_id", url_rules.judge(F.col("url"), PAGE_RULES, counts).alias("judged")).select("page_id", "judged.*")
