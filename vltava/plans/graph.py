"""Jobs over the property graph (``graph_nodes``, ``graph_edges``): patterns, aggregates and updates.

Updates write new node or edge tables under a fresh work folder and leave the input tables untouched. Fresh
ids start above the largest id in use, found by one aggregate over the id column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vltava.operators import graph
from vltava.plans.tables import table
from vltava.session import new_output


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "graph_nodes"), table(spark, data_dir, "graph_edges")


def _next_id(df: DataFrame, col: str) -> int:
    top = df.agg(F.max(col).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def sample_nodes(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Ten nodes as stored (the smallest ids)."""
    nodes, _ = _graph(spark, data_dir)
    return graph.find_nodes(nodes, limit=limit).select("node_id", "labels", "name", "title")


SAMPLE_NODES_SQL = "SELECT node_id, labels, name, title FROM graph_nodes ORDER BY node_id LIMIT 10"


def sample_movies(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Ten movie nodes as stored (the smallest ids)."""
    nodes, _ = _graph(spark, data_dir)
    return graph.find_nodes(nodes, label=graph.MOVIE, limit=limit).select("node_id", "labels", "title", "released")


SAMPLE_MOVIES_SQL = """
SELECT node_id, labels, title, released FROM graph_nodes WHERE list_contains(labels, 'Movie') ORDER BY node_id LIMIT 10
"""

_SQL_PERSONS = "(SELECT * FROM graph_nodes WHERE list_contains(labels, 'Person'))"
_SQL_MOVIES = "(SELECT * FROM graph_nodes WHERE list_contains(labels, 'Movie'))"


def film_cast(spark: SparkSession, data_dir: str, title: str = "Noční přístav") -> DataFrame:
    """Cast of a film: one row per acting edge into a movie with that title, sorted by name."""
    return graph.film_cast(*_graph(spark, data_dir), title)


FILM_CAST_SQL = f"""
SELECT p.node_id AS person_id, p.name, e.edge_id, e.roles, m.node_id AS movie_id, m.title
FROM {_SQL_MOVIES} m JOIN graph_edges e ON e.dst = m.node_id AND e.type = 'ACTED_IN'
JOIN {_SQL_PERSONS} p ON p.node_id = e.src
WHERE m.title = 'Noční přístav'
"""


def actor_films(spark: SparkSession, data_dir: str, name: str = "Vendela Korsák") -> DataFrame:
    """Films a named person acted in: one row per acting edge."""
    return graph.actor_films(*_graph(spark, data_dir), name)


_SQL_ACTOR_FILMS = f"""
SELECT p.node_id AS person_id, p.name, e.edge_id, m.node_id AS movie_id, m.title
FROM {_SQL_PERSONS} p JOIN graph_edges e ON e.src = p.node_id AND e.type = 'ACTED_IN'
JOIN {_SQL_MOVIES} m ON m.node_id = e.dst
WHERE p.name = 'Vendela Korsák'
"""
ACTOR_FILMS_SQL = _SQL_ACTOR_FILMS


def actor_film_count(spark: SparkSession, data_dir: str, name: str = "Vendela Korsák") -> DataFrame:
    """Number of acting matches of a named person (not distinct films)."""
    return graph.count_films(*_graph(spark, data_dir), name)


ACTOR_FILM_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS movies FROM ({_SQL_ACTOR_FILMS})"


def shared_films(spark: SparkSession, data_dir: str, a: str = "Vendela Korsák", b: str = "Tobiáš Merin") -> DataFrame:
    """Films two named persons both acted in, through different edges."""
    return graph.shared_films(*_graph(spark, data_dir), a, b)


SHARED_FILMS_SQL = f"""
SELECT m.node_id AS movie_id, m.title, pa.node_id AS a_id, ea.edge_id AS a_edge_id, pb.node_id AS b_id,
       eb.edge_id AS b_edge_id
FROM {_SQL_PERSONS} pa JOIN graph_edges ea ON ea.src = pa.node_id AND ea.type = 'ACTED_IN'
JOIN graph_edges eb ON eb.dst = ea.dst AND eb.type = 'ACTED_IN' AND eb.edge_id <> ea.edge_id
JOIN {_SQL_PERSONS} pb ON pb.node_id = eb.src
JOIN {_SQL_MOVIES} m ON m.node_id = ea.dst
WHERE pa.name = 'Vendela Korsák' AND pb.name = 'Tobiáš Merin'
"""


def average_role_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean earnings per acting edge from a person to a movie."""
    return graph.edge_average(*_graph(spark, data_dir))


AVERAGE_ROLE_EARNINGS_SQL = f"""
SELECT avg(earnings) AS average_earnings FROM graph_edges e
WHERE e.type = 'ACTED_IN' AND e.src IN (SELECT node_id FROM {_SQL_PERSONS}) AND e.dst IN (SELECT node_id FROM {_SQL_MOVIES})
"""


def rich_contacts(
    spark: SparkSession,
    data_dir: str,
    name: str = "Tobiáš Merin",
    born_from: int = 1960,
    min_earnings: int = 10_000_000,
) -> DataFrame:
    """A named person's contacts born in or after 1960, one row per role earning at least ten million."""
    return graph.contacts_roles(*_graph(spark, data_dir), name, born_from, min_earnings)


RICH_CONTACTS_SQL = f"""
SELECT c.name, c.born AS birth_year, r.earnings, c.node_id AS contact_id, r.edge_id
FROM {_SQL_PERSONS} a JOIN graph_edges h ON h.src = a.node_id AND h.type = 'HAS_CONTACT'
JOIN {_SQL_PERSONS} c ON c.node_id = h.dst
JOIN graph_edges r ON r.src = c.node_id AND r.type = 'ACTED_IN'
JOIN {_SQL_MOVIES} m ON m.node_id = r.dst
WHERE a.name = 'Tobiáš Merin' AND c.born >= 1960 AND r.earnings >= 10000000
"""


def top_earning_actors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten persons with the largest summed acting earnings, with their number of roles."""
    return graph.top_earners(*_graph(spark, data_dir), k=k)


TOP_EARNING_ACTORS_SQL = f"""
WITH t AS (
  SELECT e.src AS node_id, CAST(sum(e.earnings) AS BIGINT) AS total_earnings, CAST(count(*) AS BIGINT) AS roles
  FROM graph_edges e
  WHERE e.type = 'ACTED_IN' AND e.src IN (SELECT node_id FROM {_SQL_PERSONS}) AND e.dst IN (SELECT node_id FROM {_SQL_MOVIES})
  GROUP BY e.src HAVING sum(e.earnings) IS NOT NULL
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY total_earnings DESC, node_id) AS INT) AS rank, * FROM t
  ORDER BY total_earnings DESC, node_id LIMIT 10
)
SELECT rank, r.node_id, p.name, total_earnings, roles FROM r JOIN {_SQL_PERSONS} p USING (node_id) ORDER BY rank
"""


def label_rich_actors(spark: SparkSession, data_dir: str, above: int = 50_000_000, label: str = "Rich", out: str | None = None) -> DataFrame:
    """Persons whose summed acting earnings exceed ``above``; writes a nodes table where they gain ``label``.

    The rich set is written first and read back, so the update and the returned rows come from one
    computation. Running the update on its own output again yields the same table.
    """
    nodes, edges = _graph(spark, data_dir)
    out = out or new_output(spark, "label_rich_actors")
    graph.edge_totals(nodes, edges, above=above).write.parquet(f"{out}/rich")
    rich = spark.read.parquet(f"{out}/rich")
    graph.add_label(nodes, rich, label).write.parquet(f"{out}/nodes")
    return rich.select("node_id", "name", "total_earnings")


LABEL_RICH_ACTORS_SQL = f"""
SELECT p.node_id, p.name, CAST(t.total AS BIGINT) AS total_earnings
FROM (
  SELECT e.src, sum(e.earnings) AS total FROM graph_edges e
  WHERE e.type = 'ACTED_IN' AND e.src IN (SELECT node_id FROM {_SQL_PERSONS}) AND e.dst IN (SELECT node_id FROM {_SQL_MOVIES})
  GROUP BY e.src
) t JOIN {_SQL_PERSONS} p ON p.node_id = t.src
WHERE t.total > 50000000
"""


def add_film_with_actor(
    spark: SparkSession, data_dir: str, title: str = "Noční vlak", name: str = "Vendela Korsák",
    out: str | None = None,
) -> DataFrame:
    """Create a movie node and an acting edge into it from every person with ``name``.

    Writes new nodes and edges tables (the old rows plus the created records) and returns the created records.
    """
    nodes, edges = _graph(spark, data_dir)
    node_id, first_edge_id = _next_id(nodes, "node_id"), _next_id(edges, "edge_id")
    out = out or new_output(spark, "add_film_with_actor")
    graph.create_linked(nodes, edges, node_id, title, name, first_edge_id).write.parquet(f"{out}/created")
    created = spark.read.parquet(f"{out}/created")
    new_nodes, new_edges = graph.apply_created(nodes, edges, created)
    new_nodes.write.parquet(f"{out}/nodes")
    new_edges.write.parquet(f"{out}/edges")
    return created.select("kind", "id", "src", "dst", "title")


def set_actor_property(
    spark: SparkSession, data_dir: str, name: str = "Vendela Korsák", prop: str = "age", value: int = 59,
    out: str | None = None,
) -> DataFrame:
    """Set ``age`` on nodes labelled Actor with ``name``; writes the updated nodes table and returns the matches."""
    nodes, _ = _graph(spark, data_dir)
    updated, _ = graph.set_property(nodes, graph.ACTOR, name, prop, value, "int")
    out = out or new_output(spark, "set_actor_property")
    updated.write.parquet(f"{out}/nodes")
    written = spark.read.parquet(f"{out}/nodes")
    return written.where(F.array_contains("labels", graph.ACTOR) & (F.col("name") == name)).select("node_id", "name", prop)


SET_ACTOR_PROPERTY_SQL = """
SELECT node_id, name, 59 AS age FROM graph_nodes WHERE list_contains(labels, 'Actor') AND name = 'Vendela Korsák'
"""


def merge_viewed_edge(
    spark: SparkSession, data_dir: str, viewer: str = "Vendela Korsák", movie: str = "Stín nad Vltavou",
    out: str | None = None,
) -> DataFrame:
    """Record that a person viewed a film: increment existing viewing edges or create one with count 1.

    Writes the updated edges table and returns the resulting viewing edges of the matched pairs.
    """
    nodes, edges = _graph(spark, data_dir)
    first_edge_id = _next_id(edges, "edge_id")
    updated, _ = graph.merge_edge_count(nodes, edges, viewer, movie, first_edge_id)
    out = out or new_output(spark, "merge_viewed_edge")
    updated.write.parquet(f"{out}/edges")
    return graph.merged_pairs(spark.read.parquet(f"{out}/edges"), nodes, viewer, movie)


def linked_nodes(
    spark: SparkSession, data_dir: str, label: str = "Person", prop: str = "name", value: str = "Tobiáš Merin",
    edge_type: str | None = None, direction: str = "both",
) -> DataFrame:
    """Everything linked to the nodes with a given property, by any type of edge and in either direction."""
    nodes, edges = table(spark, data_dir, "graph_nodes"), table(spark, data_dir, "graph_edges")
    return graph.linked_nodes(nodes, edges, label, prop, value, edge_type, direction)


LINKED_NODES_SQL = """
WITH a AS (SELECT node_id AS anchor_id FROM graph_nodes WHERE list_contains(labels, 'Person') AND name = 'Tobiáš Merin'),
e AS (
  SELECT src AS anchor_id, edge_id, type, 'out' AS direction, dst AS node_id FROM graph_edges
  UNION ALL SELECT dst, edge_id, type, 'in', src FROM graph_edges
)
SELECT anchor_id, edge_id, type, direction, node_id, labels, name, title FROM e JOIN a USING (anchor_id) JOIN graph_nodes USING (node_id)
"""


def introduction_steps(spark: SparkSession, data_dir: str, name: str = "Tobiáš Merin", out: str | None = None) -> DataFrame:
    """For every person the fewest introductions, from contact to contact, that lead there from a person called ``name``.

    The persons of that name have 0 steps, and those whom no chain of contacts reaches have none.
    """
    nodes, edges = _graph(spark, data_dir)
    persons = graph.with_label(nodes, graph.PERSON).select("node_id", "name")
    contacts = edges.where(F.col("type") == graph.HAS_CONTACT)
    start = persons.where(F.col("name") == name)
    found = graph.fewest_steps(persons, contacts, start, out or new_output(spark, "introduction_steps"))
    return persons.join(found, "node_id", "left").select("node_id", "name", "steps")


INTRODUCTION_STEPS_SQL = f"""
WITH RECURSIVE
c AS (
  SELECT DISTINCT src, dst FROM graph_edges
  WHERE type = 'HAS_CONTACT' AND src IN (SELECT node_id FROM {_SQL_PERSONS}) AND dst IN (SELECT node_id FROM {_SQL_PERSONS})
),
r AS (
  SELECT node_id, 0 AS steps FROM {_SQL_PERSONS} WHERE name = 'Tobiáš Merin'
  UNION
  SELECT c.dst, r.steps + 1 FROM r JOIN c ON c.src = r.node_id WHERE r.steps < 40
)
SELECT p.node_id, p.name, CAST(min(r.steps) AS INT) AS steps
FROM {_SQL_PERSONS} p LEFT JOIN r ON r.node_id = p.node_id GROUP BY p.node_id, p.name
"""


def _contacts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Persons, and whom of the others each of them has as a contact."""
    nodes, edges = _graph(spark, data_dir)
    persons = graph.with_label(nodes, graph.PERSON).select("node_id", "name")
    return persons, graph.links_between(persons, edges.where(F.col("type") == graph.HAS_CONTACT))


def suggested_contacts(spark: SparkSession, data_dir: str, k: int = 10, least: int = 2) -> DataFrame:
    """Up to ``k`` new contacts for each person: those whom most of the present contacts, at least ``least``, could introduce."""
    persons, contacts = _contacts(spark, data_dir)
    out = new_output(spark, "suggested_contacts")
    contacts.write.parquet(out)
    contacts = spark.read.parquet(out)
    names = persons.select(F.col("node_id").alias("suggested_id"), F.col("name").alias("suggested_name"))
    found = graph.suggested_links(contacts, k, least).join(names, "suggested_id")
    return found.select("node_id", "rank", "suggested_id", "suggested_name", "introducers")


SUGGESTED_CONTACTS_SQL = f"""
WITH c AS (
  SELECT DISTINCT src, dst FROM graph_edges
  WHERE type = 'HAS_CONTACT' AND src <> dst
    AND src IN (SELECT node_id FROM {_SQL_PERSONS}) AND dst IN (SELECT node_id FROM {_SQL_PERSONS})
),
met AS (
  SELECT a.src AS node_id, b.dst AS suggested_id, count(*) AS introducers
  FROM c a JOIN c b ON b.src = a.dst
  WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM c WHERE c.src = a.src AND c.dst = b.dst)
  GROUP BY ALL HAVING count(*) >= 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY introducers DESC, suggested_id) AS rank FROM met)
SELECT r.node_id, CAST(r.rank AS INT) AS rank, r.suggested_id, p.name AS suggested_name, r.introducers
FROM ranked r JOIN {_SQL_PERSONS} p ON p.node_id = r.suggested_id WHERE r.rank <= 10
"""


def influential_persons(spark: SparkSession, data_dir: str, damping: float = 0.85, out: str | None = None) -> DataFrame:
    """Every person's share of all influence, where a contact of influential persons is influential too."""
    persons, contacts = _contacts(spark, data_dir)
    found = graph.influence(persons, contacts, out or new_output(spark, "influential_persons"), damping)
    return persons.join(found, "node_id").select("node_id", "name", "influence")
