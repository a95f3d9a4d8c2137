"""Co-appearance degrees and property-graph patterns and updates.

A property graph is a pair of DataFrames: ``nodes(node_id, labels ARRAY<STRING>, <properties>...)`` and
``edges(edge_id, src, dst, type, <properties>...)``. Patterns are chains of equi-joins that start from the
filtered anchor (a name or title), so the first join side is tiny and the big edge table is only scanned and
filtered. Matches keep duplicates (parallel edges and homonyms repeat rows) and one pattern never uses an edge
twice. Updates return new DataFrames and leave their inputs unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vltava.functions import text as tx
from vltava.operators.ranking import ranked_top
from vltava.operators.tables import attach_names, rows_at_extreme

PERSON, MOVIE, ACTOR = "Person", "Movie", "Actor"
ACTED_IN, HAS_CONTACT, VIEWED = "ACTED_IN", "HAS_CONTACT", "VIEWED"
ANCHOR_BROADCAST_ROWS = 100_000


def anchored(selection: DataFrame, limit: int = ANCHOR_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a name- or title-filtered anchor selection when a count shows at most ``limit`` rows.

    The edge table is then filtered by the anchors inside each scan task (a broadcast hash join) instead of
    being shuffled; above the limit the choice is left to adaptive execution.
    """
    return F.broadcast(selection) if selection.count() <= limit else selection


# Co-appearance lines -------------------------------------------------------------------------------------------

def degrees(lines: DataFrame, col: str = "value") -> DataFrame:
    """Connections per leading id: tokens minus one per line, summed over the lines an id heads.

    Lines are trimmed of spaces and split on each single space, so repeated neighbours count again and a doubled
    space yields an empty token that counts. Lines empty after trimming are ignored. Counting uses ``size`` on
    each line's array; nothing is exploded.
    """
    toks = tx.tokens(F.col(col), "single_space")
    per_line = lines.where(F.trim(F.col(col)) != "").select(
        F.get(toks, 0).try_cast("bigint").alias("id"), (F.size(toks) - 1).alias("n")
    )
    return per_line.where(F.col("id").isNotNull()).groupBy("id").agg(F.sum("n").cast("bigint").alias("connections"))


def most_connected(lines: DataFrame, names: DataFrame, col: str = "value") -> DataFrame:
    """The single id with most connections (ties to the smaller id), with its name; no row if it is unnamed."""
    top = degrees(lines, col).orderBy(F.desc("connections"), F.asc("id")).limit(1)
    return attach_names(top, names, "id").select("id", "name", "connections")


def least_connected(lines: DataFrame, names: DataFrame, col: str = "value") -> DataFrame:
    """All named ids at the smallest positive number of connections, in name order."""
    positive = degrees(lines, col).where(F.col("connections") > 0)
    at_min = rows_at_extreme(positive, "connections", "min")
    return attach_names(at_min, names, "id").select("id", "name", "connections").orderBy("name", "id")


# Property graph: selections ------------------------------------------------------------------------------------

def with_label(nodes: DataFrame, label: str) -> DataFrame:
    return nodes.where(F.array_contains("labels", label))


def find_nodes(nodes: DataFrame, label: str | None = None, where: Column | None = None, limit: int = 10) -> DataFrame:
    """Up to ``limit`` nodes (optionally with a label and a condition), the smallest ids first."""
    sel = nodes if label is None else with_label(nodes, label)
    if where is not None:
        sel = sel.where(where)
    return sel.orderBy("node_id").limit(limit)


def _persons_named(nodes: DataFrame, name: str) -> DataFrame:
    return with_label(nodes, PERSON).where(F.col("name") == name)


def _movies_titled(nodes: DataFrame, title: str) -> DataFrame:
    return with_label(nodes, MOVIE).where(F.col("title") == title)


def _typed(edges: DataFrame, type_: str) -> DataFrame:
    return edges.where(F.col("type") == type_)


def acted_in_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``ACTED_IN`` edges whose source is a person and whose target is a movie."""
    persons = with_label(nodes, PERSON).select(F.col("node_id").alias("src"))
    movies = with_label(nodes, MOVIE).select(F.col("node_id").alias("dst"))
    return _typed(edges, ACTED_IN).join(persons, "src", "left_semi").join(movies, "dst", "left_semi")


def links_between(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``src, dst`` of the edges between different ``nodes``; parallel edges count once."""
    links = edges.select("src", "dst").where("src != dst").distinct()
    return links.join(nodes, links["src"] == nodes["node_id"], "left_semi").join(nodes, links["dst"] == nodes["node_id"], "left_semi")


def suggested_links(links: DataFrame, k: int = 10, least: int = 2, crowded: int = 100_000) -> DataFrame:
    """Per node the ``k`` nodes to which most of its neighbours lead: ``node_id, rank, suggested_id, introducers``.

    ``links(src, dst)`` are different and lead one way. Nodes that ``src`` leads to already, and those that fewer than
    ``least`` of its neighbours lead to, are not suggested; ties go to the smaller id.

    A hub, through which more than ``crowded`` pairs of nodes meet, would make nearly all pairs. Pairs that also meet through
    another node get the hubs they share added to their count; pairs that meet through hubs alone are made only as far as
    they can be among the ``k`` best.
    """
    first = links.select(F.col("src").alias("node_id"), F.col("dst").alias("via"))
    second = links.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id"))
    sides = [side.groupBy("via").agg(F.count(F.lit(1)).alias(name)) for side, name in ((first, "n_in"), (second, "n_out"))]
    hubs = sides[0].join(sides[1], "via").where(F.col("n_in") * F.col("n_out") > crowded).select("via")
    pairs = first.join(hubs, "via", "left_anti").join(second, "via").where("node_id != suggested_id")
    met = pairs.groupBy("node_id", "suggested_id").agg(F.count(F.lit(1)).alias("introducers"))
    if not hubs.isEmpty():
        ahead = first.join(hubs, "via", "left_semi").groupBy("node_id").agg(F.sort_array(F.collect_set("via")).alias("ahead"))
        behind = second.join(hubs, "via", "left_semi").groupBy("suggested_id").agg(F.sort_array(F.collect_set("via")).alias("behind"))
        shared = F.greatest(F.size(F.array_intersect("ahead", "behind")), F.lit(0))
        both = met.join(ahead, "node_id", "left").join(behind, "suggested_id", "left")
        both = both.select("node_id", "suggested_id", (F.col("introducers") + shared).alias("introducers"))
        every = both.union(_met_at_hubs(links, ahead, behind, k, least))
        met = every.groupBy("node_id", "suggested_id").agg(F.max("introducers").alias("introducers"))
    enough = met.where(F.col("introducers") >= least)
    new = enough.join(links.select(F.col("src").alias("node_id"), F.col("dst").alias("suggested_id")), ["node_id", "suggested_id"], "left_anti")
    order = Window.partitionBy("node_id").orderBy(F.desc("introducers"), "suggested_id")
    ranked = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("node_id", "rank", "suggested_id", "introducers")


def _met_at_hubs(links: DataFrame, ahead: DataFrame, behind: DataFrame, k: int, least: int) -> DataFrame:
    """``node_id, suggested_id, introducers``: per node those that share most hubs with it, as many as ``k`` suggestions can need.

    Nodes that lead to the same hubs, ``ahead``, share one list of candidates, and so do candidates with the same hubs
    ``behind`` them. A node skips itself and those it leads to, so it needs that many more of its list.
    """
    degrees = links.groupBy(F.col("src").alias("node_id")).agg((F.count(F.lit(1)) + k + 1).cast("int").alias("need"))
    asking = ahead.where(F.size("ahead") >= least).join(degrees, "node_id")
    place = F.row_number().over(Window.partitionBy("behind").orderBy("suggested_id"))
    offered = behind.where(F.size("behind") >= least).withColumn("place", place)
    wanted = asking.groupBy("ahead").agg(F.max("need").alias("need"))
    groups = offered.groupBy("behind").agg(F.count(F.lit(1)).alias("members"))
    common = wanted.withColumn("via", F.explode("ahead")).join(groups.withColumn("via", F.explode("behind")), "via")
    common = common.groupBy("ahead", "behind", "need", "members").agg(F.count(F.lit(1)).alias("introducers"))
    common = common.where(F.col("introducers") >= least)
    better = Window.partitionBy("ahead").orderBy(F.desc("introducers")).rangeBetween(Window.unboundedPreceding, -1)
    used = common.withColumn("before", F.coalesce(F.sum("members").over(better), F.lit(0))).where("before < need")
    used = used.withColumn("place", F.explode(F.sequence(F.lit(1), F.least("need", "members").cast("int"))))
    order = Window.partitionBy("ahead").orderBy(F.desc("introducers"), "suggested_id")
    listed = used.join(offered, ["behind", "place"]).select("ahead", "suggested_id", "introducers", F.row_number().over(order).alias("at"))
    asked = asking.select("node_id", "ahead", F.explode(F.sequence(F.lit(1), F.col("need"))).alias("at"))
    return asked.join(listed, ["ahead", "at"]).where("node_id != suggested_id").select("node_id", "suggested_id", "introducers")


def influence(nodes: DataFrame, links: DataFrame, folder: str, damping: float = 0.85, error: float = 1e-3) -> DataFrame:
    """``node_id`` and ``influence``: each node hands ``damping`` of its influence on to those it leads to, in equal parts.

    The rest, and the influence of nodes that lead nowhere, is dealt to all nodes alike; all influences add up to 1. That
    is the same as giving every node 1, adding up what it gets over any number of steps, and dividing by the total. Each
    round writes what one more step brings. What all later steps would bring lies between two geometric series, by the
    least and the greatest ratio of a node's last two gains; the rounds end once the series are so close that no influence
    can be off by more than ``error`` of itself. Only such ratios reach the driver: the rounds sort and merge, as each
    broadcast would pass through it.
    """
    spark = nodes.sparkSession
    degrees = links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("part"))
    links.join(degrees.hint("merge"), "src").write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    gains = nodes.select("node_id", F.lit(1.0).alias("gain"), F.lit(None).cast("double").alias("ratio"))
    schema, step, before = "node_id long, gain double, ratio double, step int", 0, 0
    while True:
        gains.write.parquet(f"{folder}/gains/step={step}")
        every = spark.read.schema(schema).parquet(f"{folder}/gains")
        last = every.where(F.col("step") == step).select("node_id", "gain").hint("merge")
        figures = F.count(F.lit(1)), F.max("gain"), F.min("ratio"), F.max("ratio")
        count, most, low, high = every.where(F.col("step") == step).agg(*figures).first()
        low = 0.0 if count < before or low is None else low
        if not count or most <= error / 2:  # later steps bring at most that share of what a node has
            later = 0.0
            break
        if high is not None and high < 1 and most * (high / (1 - high) - low / (1 - low)) <= error / 2:
            later = (high / (1 - high) + low / (1 - low)) / 2
            break
        reached = parts.join(last, parts["src"] == last["node_id"]).groupBy("dst").agg(F.sum(F.col("part") * F.col("gain")).alias("more"))
        gains = reached.join(last, reached["dst"] == last["node_id"]).select("node_id", F.col("more").alias("gain"), (F.col("more") / F.col("gain")).alias("ratio"))
        step, before = step + 1, count
    weight = F.when(F.col("step") == step, 1 + later).otherwise(1.0)
    summed = every.groupBy("node_id").agg(F.sum(F.col("gain") * weight).alias("weight"))
    total = summed.agg(F.sum("weight")).first()[0]
    return summed.select("node_id", (F.col("weight") / F.lit(total)).alias("influence"))


def fewest_steps(nodes: DataFrame, edges: DataFrame, start: DataFrame, folder: str) -> DataFrame:
    """``node_id`` and ``steps``: the fewest edges from any node of ``start`` to each node that can be reached.

    ``edges(src, dst)`` lead one way; those from or to nodes outside ``nodes`` are not used. Each round follows the edges
    of the nodes found last and writes the new ones to ``folder``, so a lost executor repeats one round at most and nothing
    but the number of new nodes reaches the driver. A round reads all edges but shuffles only what the new nodes lead to.
    """
    spark = nodes.sparkSession
    ids = nodes.select("node_id").distinct()
    links_between(nodes, edges).write.parquet(f"{folder}/edges")
    inside = spark.read.parquet(f"{folder}/edges")
    new = start.select("node_id").join(ids, "node_id", "left_semi").distinct()
    steps, schema = 0, "node_id long, steps int"
    while True:
        new.select("node_id").write.parquet(f"{folder}/found/steps={steps}")
        found = spark.read.schema(schema).parquet(f"{folder}/found")
        last = found.where(F.col("steps") == steps)
        if last.isEmpty():
            return found
        reached = inside.join(last, inside["src"] == last["node_id"], "left_semi").select(F.col("dst").alias("node_id")).distinct()
        new = reached.join(found, "node_id", "left_anti")
        steps += 1


def distinct_neighbours(lines: DataFrame, value: str = "value") -> DataFrame:
    """For every id the number of different other ids that share a line with it, as head or in the head's list."""
    ids = F.transform(F.filter(F.split(F.col(value), " +"), lambda t: t != ""), lambda t: t.try_cast("bigint"))
    listed = lines.select(ids.alias("ids")).where(F.size("ids") > 0)
    pairs = listed.select(F.get("ids", F.lit(0)).alias("a"), F.explode(F.array_distinct("ids")).alias("b"))
    both = pairs.union(pairs.select("b", "a")).where("a is not null").distinct()
    return both.groupBy(F.col("a").alias("id")).agg(F.count_if(F.col("a") != F.col("b")).cast("bigint").alias("neighbours"))


# Property graph: patterns --------------------------------------------------------------------------------------

def linked_nodes(
    nodes: DataFrame, edges: DataFrame, label: str, prop: str, value: str, edge_type: str | None = None, direction: str = "both"
) -> DataFrame:
    """One row per edge end at a node with ``label`` whose ``prop`` equals ``value``, with the node at the other end.

    ``direction`` is ``out``, ``in`` or ``both`` as seen from the anchor; an edge from an anchor to itself counts both ways.
    """
    if direction not in ("out", "in", "both"):
        raise ValueError("direction must be 'out', 'in' or 'both'")
    anchors = anchored(with_label(nodes, label).where(F.col(prop) == value).select(F.col("node_id").alias("anchor_id")))
    chosen = edges if edge_type is None else _typed(edges, edge_type)
    ends = {"out": ("src", "dst"), "in": ("dst", "src")}
    sides = [
        chosen.select("edge_id", "type", F.lit(way).alias("direction"), F.col(near).alias("anchor_id"), F.col(far).alias("node_id"))
        .join(anchors, "anchor_id")
        for way, (near, far) in ends.items()
        if direction in (way, "both")
    ]
    found = sides[0] if len(sides) == 1 else sides[0].union(sides[1])
    return found.join(nodes.select("node_id", "labels", "name", "title"), "node_id").select(
        "anchor_id", "edge_id", "type", "direction", "node_id", "labels", "name", "title"
    )


def film_cast(nodes: DataFrame, edges: DataFrame, title: str) -> DataFrame:
    """Every person with an ``ACTED_IN`` edge into a movie with ``title``: one row per edge, sorted by name."""
    movies = anchored(_movies_titled(nodes, title).select(F.col("node_id").alias("movie_id"), "title"))
    acted = _typed(edges, ACTED_IN).select(
        "edge_id", F.col("src").alias("person_id"), F.col("dst").alias("movie_id"), "roles"
    )
    persons = with_label(nodes, PERSON).select(F.col("node_id").alias("person_id"), "name")
    rows = movies.join(acted, "movie_id").join(persons, "person_id")
    return rows.select("person_id", "name", "edge_id", "roles", "movie_id", "title").orderBy("name", "edge_id")


def actor_films(nodes: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Movies that persons named ``name`` acted in: one row per ``ACTED_IN`` edge."""
    persons = anchored(_persons_named(nodes, name).select(F.col("node_id").alias("person_id"), "name"))
    acted = _typed(edges, ACTED_IN).select("edge_id", F.col("src").alias("person_id"), F.col("dst").alias("movie_id"))
    movies = with_label(nodes, MOVIE).select(F.col("node_id").alias("movie_id"), "title")
    return persons.join(acted, "person_id").join(movies, "movie_id").select(
        "person_id", "name", "edge_id", "movie_id", "title"
    )


def count_films(nodes: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Number of matches of ``actor_films`` (not distinct films); 0 when there are none."""
    return actor_films(nodes, edges, name).agg(F.count(F.lit(1)).cast("bigint").alias("movies"))


def shared_films(nodes: DataFrame, edges: DataFrame, a: str, b: str) -> DataFrame:
    """Movies that a person named ``a`` and a person named ``b`` both acted in, through different edges.

    The two sides are the ``ACTED_IN`` edges of each name (small after the name filter), joined on the movie.
    """
    acted = _typed(edges, ACTED_IN)
    side_a = anchored(_persons_named(nodes, a).select(F.col("node_id").alias("a_id"))).join(
        acted.select(F.col("src").alias("a_id"), F.col("edge_id").alias("a_edge_id"), F.col("dst").alias("movie_id")),
        "a_id",
    )
    side_b = anchored(_persons_named(nodes, b).select(F.col("node_id").alias("b_id"))).join(
        acted.select(F.col("src").alias("b_id"), F.col("edge_id").alias("b_edge_id"), F.col("dst").alias("movie_id")),
        "b_id",
    )
    movies = with_label(nodes, MOVIE).select(F.col("node_id").alias("movie_id"), "title")
    pairs = side_a.join(side_b, "movie_id").where(F.col("a_edge_id") != F.col("b_edge_id"))
    return pairs.join(movies, "movie_id").select("movie_id", "title", "a_id", "a_edge_id", "b_id", "b_edge_id")


def edge_average(nodes: DataFrame, edges: DataFrame, prop: str = "earnings") -> DataFrame:
    """Mean of ``prop`` per ``ACTED_IN`` edge from a person to a movie (not per person); nulls skipped."""
    return acted_in_edges(nodes, edges).agg(F.avg(F.col(prop).cast("double")).alias("average_earnings"))


def contacts_roles(
    nodes: DataFrame, edges: DataFrame, name: str, born_from: int = 1960, min_earnings: int = 10_000_000
) -> DataFrame:
    """Anchor person -> ``HAS_CONTACT`` -> contact born in or after ``born_from`` -> ``ACTED_IN`` earning enough.

    One row per matching pair of edges, by earnings descending. The chain starts from the anchor's edges.
    """
    anchors = anchored(_persons_named(nodes, name).select(F.col("node_id").alias("src")))
    contact_edges = _typed(edges, HAS_CONTACT).join(anchors, "src").select(F.col("dst").alias("contact_id"))
    contacts = with_label(nodes, PERSON).where(F.col("born") >= born_from).select(
        F.col("node_id").alias("contact_id"), "name", F.col("born").alias("birth_year")
    )
    roles = _typed(edges, ACTED_IN).where(F.col("earnings") >= min_earnings).select(
        F.col("src").alias("contact_id"), "edge_id", "earnings", F.col("dst").alias("movie_id")
    )
    movies = with_label(nodes, MOVIE).select(F.col("node_id").alias("movie_id"))
    rows = contact_edges.join(contacts, "contact_id").join(roles, "contact_id").join(movies, "movie_id", "left_semi")
    return rows.select("name", "birth_year", "earnings", "contact_id", "edge_id").orderBy(
        F.desc("earnings"), "edge_id", "contact_id"
    )


def edge_totals(nodes: DataFrame, edges: DataFrame, prop: str = "earnings", above: int = 50_000_000) -> DataFrame:
    """Persons whose summed ``prop`` over ``ACTED_IN`` edges to movies is strictly above ``above``.

    Grouped by node, so homonyms stay separate. Returns ``(node_id, name, total_earnings)``.
    """
    totals = acted_in_edges(nodes, edges).groupBy(F.col("src").alias("node_id")).agg(
        F.sum(prop).cast("bigint").alias("total_earnings")
    )
    rich = totals.where(F.col("total_earnings") > above)
    persons = with_label(nodes, PERSON).select("node_id", "name")
    return rich.join(persons, "node_id").select("node_id", "name", "total_earnings")


def top_earners(nodes: DataFrame, edges: DataFrame, k: int = 10, prop: str = "earnings") -> DataFrame:
    """The ``k`` persons with the largest summed ``prop`` over acting edges to movies (ties to the smaller id).

    Per-person totals are a partial-then-final aggregate; the ranking keeps the best ``k`` per task.
    """
    totals = acted_in_edges(nodes, edges).groupBy(F.col("src").alias("node_id")).agg(
        F.sum(prop).cast("bigint").alias("total_earnings"), F.count(F.lit(1)).alias("roles")
    ).where(F.col("total_earnings").isNotNull())
    persons = with_label(nodes, PERSON).select("node_id", "name")
    top = ranked_top(totals, [F.desc("total_earnings"), F.asc("node_id")], k)
    return top.join(persons, "node_id").select("rank", "node_id", "name", "total_earnings", "roles").orderBy("rank")


# Property graph: updates ---------------------------------------------------------------------------------------

def add_label(nodes: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    """Nodes whose ``node_id`` is in ``ids`` gain ``label`` once; running it again changes nothing."""
    marked = nodes.join(ids.select("node_id").distinct().withColumn("_hit", F.lit(True)), "node_id", "left")
    new_labels = F.when(
        F.col("_hit") & ~F.array_contains("labels", label), F.concat("labels", F.array(F.lit(label)))
    ).otherwise(F.col("labels"))
    return marked.withColumn("labels", new_labels).drop("_hit").select(*nodes.columns)


def set_property(
    nodes: DataFrame, label: str, name: str, prop: str, value, type_: str = "int"
) -> tuple[DataFrame, DataFrame]:
    """Nodes with ``label`` and ``name`` get ``prop = value`` of type ``type_`` (added as a column when new).

    Returns the updated nodes and the matched rows ``(node_id, name, prop)``. No match changes nothing.
    """
    lit = F.lit(value).cast(type_)
    match = F.array_contains("labels", label) & (F.col("name") == name)
    existing = F.col(prop).cast(type_) if prop in nodes.columns else F.lit(None).cast(type_)
    updated = nodes.withColumn(prop, F.when(match, lit).otherwise(existing))
    matched = updated.where(match).select("node_id", "name", prop)
    return updated, matched


def create_linked(
    nodes: DataFrame, edges: DataFrame, node_id: int, title: str, name: str, first_edge_id: int, type_: str = ACTED_IN
) -> DataFrame:
    """Records for a new movie node and an edge into it from every person named ``name``.

    The node is created even when nobody matches. Edge ids are ``first_edge_id`` plus a unique non-negative
    offset assigned inside each task (no ordering pass); the caller passes ids no existing record uses.
    Returns ``(kind, id, src, dst, title)``; applying the records is a union with the input tables.
    """
    spark = nodes.sparkSession
    node = spark.createDataFrame(
        [("node", node_id, None, None, title)], "kind string, id bigint, src bigint, dst bigint, title string"
    )
    persons = _persons_named(nodes, name).select(F.col("node_id").alias("src"))
    new_edges = persons.select(
        F.lit("edge").alias("kind"),
        (F.lit(first_edge_id) + F.monotonically_increasing_id()).cast("bigint").alias("id"),
        F.col("src").cast("bigint"),
        F.lit(node_id).cast("bigint").alias("dst"),
        F.lit(None).cast("string").alias("title"),
    )
    return node.unionByName(new_edges)


def apply_created(nodes: DataFrame, edges: DataFrame, created: DataFrame, label: str = MOVIE, type_: str = ACTED_IN):
    """The node and edge tables with the records of ``create_linked`` appended."""
    new_nodes = created.where(F.col("kind") == "node").select(
        F.col("id").alias("node_id"), F.array(F.lit(label)).alias("labels"), "title"
    )
    new_edges = created.where(F.col("kind") == "edge").select(
        F.col("id").alias("edge_id"), "src", "dst", F.lit(type_).alias("type")
    )
    return (
        nodes.unionByName(new_nodes, allowMissingColumns=True),
        edges.unionByName(new_edges, allowMissingColumns=True),
    )


def merge_edge_count(
    nodes: DataFrame, edges: DataFrame, viewer: str, movie: str, first_edge_id: int, type_: str = VIEWED,
    prop: str = "count", broadcast_limit: int = 100_000,
) -> tuple[DataFrame, DataFrame]:
    """Merge a counted edge from every person named ``viewer`` to every movie titled ``movie``.

    Existing edges of the pair get ``count + 1`` (a null count stays null); a pair without one gets a new edge
    with count 1. No pair, no change. Returns the updated edges and one row per resulting edge of those pairs:
    ``(viewer, movie, view_count, edge_id, src, dst)``.

    The pairs are the product of the two exact-match selections, which is the result itself. Both selections
    are counted first; the smaller is broadcast when it has at most ``broadcast_limit`` rows, otherwise Spark
    distributes the product over tasks.
    """
    persons = _persons_named(nodes, viewer).select(F.col("node_id").alias("src"), F.col("name").alias("viewer"))
    movies = _movies_titled(nodes, movie).select(F.col("node_id").alias("dst"), F.col("title").alias("movie"))
    n_persons, n_movies = persons.count(), movies.count()
    if min(n_persons, n_movies) <= broadcast_limit:
        if n_movies <= n_persons:
            pairs = persons.crossJoin(F.broadcast(movies))
        else:
            pairs = F.broadcast(persons).crossJoin(movies)
    else:
        pairs = persons.crossJoin(movies)
    typed = _typed(edges, type_)
    existing = typed.join(pairs.select("src", "dst"), ["src", "dst"], "left_semi")
    missing = pairs.join(existing.select("src", "dst"), ["src", "dst"], "left_anti")
    created = missing.select(
        (F.lit(first_edge_id) + F.monotonically_increasing_id()).cast("bigint").alias("edge_id"),
        "src",
        "dst",
        F.lit(type_).alias("type"),
        F.lit(1).cast("bigint").alias(prop),
    )
    hit_ids = existing.select("edge_id").withColumn("_hit", F.lit(True))
    bumped = edges.join(hit_ids, "edge_id", "left").withColumn(
        prop, F.when(F.col("_hit"), F.col(prop) + 1).otherwise(F.col(prop))
    ).drop("_hit").select(*edges.columns)
    updated = bumped.unionByName(created, allowMissingColumns=True)
    return updated, created


def merged_pairs(
    updated_edges: DataFrame, nodes: DataFrame, viewer: str, movie: str, type_: str = VIEWED, prop: str = "count"
) -> DataFrame:
    """The resulting counted edges between persons named ``viewer`` and movies titled ``movie``."""
    persons = _persons_named(nodes, viewer).select(F.col("node_id").alias("src"), F.col("name").alias("viewer"))
    movies = _movies_titled(nodes, movie).select(F.col("node_id").alias("dst"), F.col("title").alias("movie"))
    rows = _typed(updated_edges, type_).join(persons, "src").join(movies, "dst")
    return rows.select("viewer", "movie", F.col(prop).alias("view_count"), "edge_id", "src", "dst")
