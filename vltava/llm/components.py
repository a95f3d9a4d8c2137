"""Connected components of a graph of links, however large and however unevenly linked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vltava.session import new_output


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to directly or through others.

    ``links`` has two columns of nodes; nodes without a link to another node are not in the result. In turn, each
    node's larger and then its smaller neighbours are linked to the smallest one, until every component is a star;
    paths halve in each round. Each round is written to the shared work folder, so a lost executor repeats one round.
    """
    spark = links.sparkSession
    folder = new_output(spark, "components")
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    before, step = None, 0
    while True:
        stars.write.parquet(f"{folder}/{step}")
        stars = spark.read.parquet(f"{folder}/{step}")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = now, step + 1
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = smaller.union(least).distinct()
