"""Fewest steps through a graph against a plain breadth-first search over random graphs."""

import random

from vltava.operators import graph
from vltava.session import new_output


def plain(nodes, edges, start):
    steps, last = {node: 0 for node in start if node in nodes}, start
    while last:
        last = {b for a, b in edges if a in last and b in nodes and a in steps and b not in steps}
        steps |= {node: max(steps.values()) + 1 for node in last}
    return steps


def test_equals_plain_search(spark):
    draw = random.Random(1)
    cases = [({1, 2, 3, 4}, [(1, 2), (2, 3), (3, 1), (4, 1)], {1}), (set(range(12)), [(i, i + 1) for i in range(11)], {0, 6}), ({1}, [], set())]
    for size in (10, 25):
        nodes = set(range(size))
        edges = [(draw.randrange(size + 3), draw.randrange(size + 3)) for _ in range(size + size // 2)]
        cases.append((nodes, [*edges, *edges[:4], (1, 1)], {draw.randrange(size)}))
    for nodes, edges, start in cases:
        frame = lambda rows: spark.createDataFrame([(n,) for n in rows], "node_id long")
        links = spark.createDataFrame(edges, "src long, dst long")
        found = graph.fewest_steps(frame(nodes), links, frame(start), new_output(spark, "test")).collect()
        assert {row.node_id: row.steps for row in found} == plain(nodes, edges, start)
