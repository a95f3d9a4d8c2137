"""Influence against a direct solution of its equations, and suggested links against sets, over random graphs."""

import random

import numpy as np
import pytest

from vltava.operators import graph
from vltava.operators.tables import split_join
from vltava.session import new_output


def solved(size, links, damping=0.85):
    matrix = np.zeros((size, size))
    for node in range(size):
        to = [b for a, b in links if a == node]
        matrix[to or range(size), node] = 1 / (len(to) or size)
    return np.linalg.solve(np.eye(size) - damping * matrix, np.full(size, (1 - damping) / size))


def random_links(size, number, seed):
    draw = random.Random(seed)
    return sorted({(a, b) for a, b in ((draw.randrange(size), draw.randrange(size)) for _ in range(number)) if a != b})


STAR = [(0, i) for i in range(1, 30)] + [(i, 0) for i in range(1, 30)]


@pytest.mark.parametrize("size,links", [(3, [(0, 1), (1, 0), (2, 0)]), (3, []), (40, random_links(40, 90, 1)), (30, STAR)])
def test_influence(spark, size, links):
    nodes = spark.range(size).withColumnRenamed("id", "node_id")
    found = graph.influence(nodes, spark.createDataFrame(links, "src long, dst long"), new_output(spark, "test")).collect()
    got = np.array([row.influence for row in sorted(found)])
    assert got.sum() == pytest.approx(1) and got == pytest.approx(solved(size, links), rel=1e-3)


def test_influence_broadcasts_nothing(spark):
    """A broadcast passes through the driver, and there is one for each round and join."""
    nodes = spark.range(30).withColumnRenamed("id", "node_id")
    links = spark.createDataFrame(STAR, "src long, dst long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        assert graph.influence(nodes, links, new_output(spark, "test")).count() == 30
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_no_nodes_no_influence(spark):
    nodes = spark.createDataFrame([], "node_id long")
    assert graph.influence(nodes, spark.createDataFrame([], "src long, dst long"), new_output(spark, "test")).count() == 0


def test_suggested_links(spark):
    example = [(0, 1), (0, 2), (1, 2), (1, 3), (2, 3), (3, 0)]
    suggest = lambda links, **more: sorted(map(tuple, graph.suggested_links(spark.createDataFrame(links, "src long, dst long"), **more).collect()))
    assert suggest(example) == [(0, 1, 3, 2)]
    links = random_links(25, 140, 2)
    to = {a: {b for x, b in links if x == a} for a in range(25)}
    expected = []
    for a in range(25):
        counts = {c: sum(c in to[b] for b in to[a]) for c in range(25) if c != a and c not in to[a]}
        best = sorted((-n, c) for c, n in counts.items() if n >= 2)[:3]
        expected += [(a, rank, c, -n) for rank, (n, c) in enumerate(best, 1)]
    assert suggest(links, k=3) == expected
    for crowded in 0, 25, 40:  # every node is a hub, or some are
        assert suggest(links, k=3, crowded=crowded) == expected


def test_suggestions_through_large_hubs(spark):
    """Two hubs through which 400 million pairs meet; only the best of them are made."""
    size = 20_000
    ways = spark.range(2, size).crossJoin(spark.range(2).withColumnRenamed("id", "hub"))
    links = ways.selectExpr("id as src", "hub as dst").union(ways.selectExpr("hub", "id"))
    found = graph.suggested_links(links, k=3).where("node_id in (0, 2, 3, 9)").orderBy("node_id", "rank").collect()
    both = size - 2
    assert list(map(tuple, found)) == [
        (0, 1, 1, both), (2, 1, 3, 2), (2, 2, 4, 2), (2, 3, 5, 2), (3, 1, 2, 2), (3, 2, 4, 2), (3, 3, 5, 2), (9, 1, 2, 2), (9, 2, 3, 2), (9, 3, 4, 2)
    ]


def test_split_join_keeps_every_pair_once(spark):
    left = spark.createDataFrame([(i % 7 and 1, i) for i in range(200)] + [(None, 1), (1, 3)], "k int, a int")
    right = spark.createDataFrame([(i % 3, i) for i in range(30)] + [(None, 2)], "k int, b int")
    rows = lambda joined: sorted(map(tuple, joined.select("k", "a", "b").collect()))
    assert rows(split_join(left, right, "k", rows=9)) == rows(left.join(right, "k"))
