"""Batch jobs over the sign-in and order records (``app_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vltava.operators import tables
from vltava.plans.tables import table
from vltava.session import new_output
from vltava.sources import streams
from vltava.streaming import jobs


def sign_ins_and_orders(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the event records into sign-ins ``(user_event_id, uid, name, user_ts)`` and orders."""
    users = events.where(F.col("kind") == "user").select(
        F.col("event_id").alias("user_event_id"), "uid", "name", F.col("ts").alias("user_ts")
    )
    orders = events.where(F.col("kind") == "order").select(
        F.col("event_id").alias("order_event_id"), F.col("uid").alias("order_uid"), "amount", F.col("ts").alias("order_ts")
    )
    return users, orders


def pair_columns(joined: DataFrame) -> DataFrame:
    return joined.select("name", "amount", "uid", "user_event_id", "order_event_id", "user_ts", "order_ts")


def interval_join_orders(
    spark: SparkSession, data_dir: str, lower: str = "0 seconds", upper: str = "5 minutes"
) -> DataFrame:
    """Each sign-in paired with the same user's orders placed within five minutes after it (both ends inclusive).

    The join is an equi-join on the user id with the time window as a residual condition; redelivered copies
    multiply rows.
    """
    users, orders = sign_ins_and_orders(table(spark, data_dir, "app_events"))
    joined = tables.interval_join(users, orders, "uid", "order_uid", "user_ts", "order_ts", lower, upper)
    return pair_columns(joined)


INTERVAL_JOIN_ORDERS_SQL = """
SELECT u.name, o.amount, u.uid, u.event_id AS user_event_id, o.event_id AS order_event_id, u.ts AS user_ts, o.ts AS order_ts
FROM app_events u JOIN app_events o
  ON o.uid = u.uid AND o.ts >= u.ts AND o.ts <= u.ts + INTERVAL 5 MINUTE
WHERE u.kind = 'user' AND o.kind = 'order'
"""


def _event_streams(spark: SparkSession, data_dir: str, source: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    events = source if source is not None else streams.watch_table(spark, data_dir, "app_events")
    return sign_ins_and_orders(events)


def _pairs_stream(spark: SparkSession, data_dir: str, upper: str, delay: str, source: DataFrame | None = None) -> DataFrame:
    users, orders = _event_streams(spark, data_dir, source)
    joined = jobs.stream_interval_join(users, orders, "uid", "order_uid", "user_ts", "order_ts", "0 seconds", upper, delay)
    return pair_columns(joined)


def stream_interval_join(
    spark: SparkSession, data_dir: str, upper: str = "5 minutes", delay: str = "1 second",
    source: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """The sign-in to order interval join on two watermarked streams, committed exactly once.

    Join state older than the watermark minus the time range is dropped, so state stays bounded.
    """
    out = out or new_output(spark, "stream_interval_join")
    pairs = _pairs_stream(spark, data_dir, upper, delay, source)
    streams.run(streams.stream_to_files(pairs, f"{out}/rows", f"{out}/checkpoint"))
    return spark.read.schema(pairs.schema).parquet(f"{out}/rows")


def first_buyers(
    spark: SparkSession, data_dir: str, upper: str = "5 minutes", delay: str = "1 second",
    source: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """Each distinct non-null sign-in name once, when it first appears among the interval-join pairs.

    The seen names live in checkpointed deduplication state without expiry, so a restart never repeats one.
    """
    out = out or new_output(spark, "first_buyers")
    pairs = _pairs_stream(spark, data_dir, upper, delay, source).where(F.col("name").isNotNull())
    # Salted by the sign-in record, so a name that holds a large share of the pairs is not deduplicated in
    # one task.
    names = jobs.first_seen(pairs, "name", salt_by="user_event_id")
    streams.run(streams.stream_to_files(names, f"{out}/rows", f"{out}/checkpoint"))
    return spark.read.schema(names.schema).parquet(f"{out}/rows")


FIRST_BUYERS_SQL = f"""
SELECT DISTINCT name FROM ({INTERVAL_JOIN_ORDERS_SQL}) WHERE name IS NOT NULL
"""


def bounded_first_buyers(
    spark: SparkSession, data_dir: str, retention: str = "10 minutes", upper: str = "5 minutes",
    source: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """First buyers for a feed that runs for months: a name is remembered for ``retention`` of event time
    after its sign-in, then forgotten, so the deduplication state stays bounded.

    The join inputs are watermarked ``retention`` behind their latest times, and the deduplication expires a
    name by that watermark. Within one retention period each name is emitted once.
    """
    out = out or new_output(spark, "bounded_first_buyers")
    pairs = _pairs_stream(spark, data_dir, upper, retention, source).where(F.col("name").isNotNull())
    names = jobs.first_seen(pairs, "name", ts="user_ts", salt_by="user_event_id")
    streams.run(streams.stream_to_files(names, f"{out}/rows", f"{out}/checkpoint"))
    return spark.read.schema(names.schema).parquet(f"{out}/rows")


def sign_ins_without_order(
    spark: SparkSession, data_dir: str, upper: str = "5 minutes", delay: str = "1 second",
    source: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """Each sign-in that no order of the same user followed within five minutes, committed exactly once.

    A sign-in is reported when the watermark shows that no order in time can still come, so the last ones wait.
    """
    out = out or new_output(spark, "sign_ins_without_order")
    events = source if source is not None else streams.watch_table(spark, data_dir, "app_events")
    users = events.where(F.col("kind") == "user").select("event_id", "uid", "name", "ts")
    orders = events.where(F.col("kind") == "order").select(F.col("uid").alias("order_uid"), F.col("ts").alias("order_ts"))
    alone = jobs.stream_without_match(users, orders, "uid", "order_uid", "ts", "order_ts", upper, delay)
    streams.run(streams.stream_to_files(alone, f"{out}/rows", f"{out}/checkpoint"))
    return spark.read.schema(alone.schema).parquet(f"{out}/rows")


def user_visits(
    spark: SparkSession, data_dir: str, gap: str = "30 minutes", delay: str = "1 second",
    source: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """Each finished visit of a user, with its sign-ins, orders and the amount spent, committed exactly once.

    A visit ends when no sign-in or order follows for longer than ``gap``; visits that may still go on are not in the result.
    """
    out = out or new_output(spark, "user_visits")
    events = source if source is not None else streams.watch_table(spark, data_dir, "app_events")
    found = jobs.visits(events.where(F.col("kind").isin("user", "order")), "uid", gap, delay)
    streams.run(streams.stream_to_files(found, f"{out}/rows", f"{out}/checkpoint"))
    return spark.read.schema(found.schema).parquet(f"{out}/rows")
