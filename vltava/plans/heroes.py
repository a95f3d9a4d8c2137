"""Jobs over the co-appearance lines (``hero_lines``) and hero names (``hero_names``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vltava.operators import graph
from vltava.plans.tables import table


def hero_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-appearances per hero: tokens minus one per line, summed over the lines a hero heads."""
    return graph.degrees(table(spark, data_dir, "hero_lines"))


_SQL_DEGREES = """
SELECT TRY_CAST(string_split(trim(value, ' '), ' ')[1] AS BIGINT) AS id,
       CAST(sum(len(string_split(trim(value, ' '), ' ')) - 1) AS BIGINT) AS connections
FROM hero_lines WHERE trim(value, ' ') <> '' GROUP BY 1 HAVING id IS NOT NULL
"""

HERO_DEGREES_SQL = _SQL_DEGREES


def most_connected_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hero with most co-appearances (ties to the smaller id), with its name."""
    return graph.most_connected(table(spark, data_dir, "hero_lines"), table(spark, data_dir, "hero_names"))


MOST_CONNECTED_HERO_SQL = f"""
WITH d AS ({_SQL_DEGREES}), t AS (SELECT * FROM d ORDER BY connections DESC, id LIMIT 1)
SELECT t.id, name, connections FROM t JOIN hero_names USING (id)
"""


def least_connected_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All named heroes at the smallest positive number of co-appearances, in name order."""
    return graph.least_connected(table(spark, data_dir, "hero_lines"), table(spark, data_dir, "hero_names"))


LEAST_CONNECTED_HEROES_SQL = f"""
WITH d AS ({_SQL_DEGREES}), p AS (SELECT * FROM d WHERE connections > 0)
SELECT p.id, name, connections FROM p JOIN hero_names USING (id)
WHERE connections = (SELECT min(connections) FROM p) ORDER BY name, p.id
"""


def distinct_hero_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of different heroes that each hero appears with, repeated mentions counted once."""
    return graph.distinct_neighbours(table(spark, data_dir, "hero_lines"))


DISTINCT_HERO_NEIGHBOURS_SQL = """
WITH l AS (
  SELECT list_transform(list_filter(string_split(value, ' '), lambda x: x <> ''), lambda x: CAST(x AS BIGINT)) AS ids FROM hero_lines
), p AS (SELECT ids[1] AS a, unnest(ids) AS b FROM l WHERE len(ids) > 0),
s AS (SELECT a, b FROM p UNION SELECT b, a FROM p)
SELECT a AS id, CAST(count(*) FILTER (WHERE a <> b) AS BIGINT) AS neighbours FROM s GROUP BY a
"""
