"""What the writing jobs leave behind: updated graph tables, fold and holdout sets, text files, rejects,
quarantine and corpus appends."""

import glob
import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vltava.operators import graph as graph_ops
from vltava.plans import feed, graph, pages, ratings, texts


def _out():
    return os.path.join(tempfile.mkdtemp(prefix="vltava-out-"), "run")


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(json.dumps(r[c], default=str) for c in cols) for r in df.select(*cols).collect())


def test_label_rich_actors_updates_once(spark, sf):
    out = _out()
    rich = {r["node_id"] for r in graph.label_rich_actors(spark, sf, out=out).collect()}
    nodes = spark.read.parquet(f"{sf}/graph_nodes.parquet")
    written = spark.read.parquet(f"{out}/nodes")
    assert written.count() == nodes.count()
    before = {r["node_id"]: r["labels"] for r in nodes.collect()}
    for r in written.collect():
        want = before[r["node_id"]] + (["Rich"] if r["node_id"] in rich and "Rich" not in before[r["node_id"]] else [])
        assert r["labels"] == want
    again = graph_ops.add_label(written, written.where(F.array_contains("labels", "Rich")), "Rich")
    assert _rows(again) == _rows(written)


def test_add_film_with_actor_appends_records(spark, sf):
    out = _out()
    created = graph.add_film_with_actor(spark, sf, out=out).collect()
    nodes = spark.read.parquet(f"{sf}/graph_nodes.parquet")
    edges = spark.read.parquet(f"{sf}/graph_edges.parquet")
    new_nodes, new_edges = spark.read.parquet(f"{out}/nodes"), spark.read.parquet(f"{out}/edges")
    node_rows = [r for r in created if r["kind"] == "node"]
    edge_rows = [r for r in created if r["kind"] == "edge"]
    assert len(node_rows) == 1 and node_rows[0]["title"] == "Noční vlak"
    persons = nodes.where(F.array_contains("labels", "Person") & (F.col("name") == "Vendela Korsák"))
    assert sorted(r["src"] for r in edge_rows) == sorted(r["node_id"] for r in persons.collect())
    assert {r["dst"] for r in edge_rows} == {node_rows[0]["id"]}
    assert new_nodes.count() == nodes.count() + 1 and new_edges.count() == edges.count() + len(edge_rows)
    assert nodes.join(new_nodes, "node_id", "left_anti").count() == 0
    assert len({r["id"] for r in edge_rows} & {r["edge_id"] for r in edges.select("edge_id").collect()}) == 0
    assert pq.read_table(f"{sf}/graph_nodes.parquet").num_rows == nodes.count()


def test_set_actor_property_adds_column(spark, sf):
    out = _out()
    matched = graph.set_actor_property(spark, sf, out=out).collect()
    written = spark.read.parquet(f"{out}/nodes")
    assert "age" in written.columns
    assert written.where(F.col("age").isNotNull()).count() == len(matched)
    assert all(r["age"] == 59 for r in matched)


def test_merge_viewed_edge_leaves_other_edges(spark, sf):
    out = _out()
    result = graph.merge_viewed_edge(spark, sf, out=out).collect()
    edges = spark.read.parquet(f"{sf}/graph_edges.parquet")
    written = spark.read.parquet(f"{out}/edges")
    touched = {r["edge_id"] for r in result}
    keep = edges.where(~F.col("edge_id").isin(list(touched)))
    assert _rows(keep) == _rows(written.where(~F.col("edge_id").isin(list(touched))), edges.columns)


def test_fold_sets_partition_the_ratings(spark, sf):
    out = _out()
    folded = ratings.contiguous_rating_folds(spark, sf, out=out)
    n = folded.count()
    for f in range(1, 6):
        test = spark.read.parquet(f"{out}/test/fold={f}")
        base = spark.read.parquet(f"{out}/base/fold={f}")
        assert test.count() + base.count() == n
        assert test.join(base, "line_no", "left_semi").count() == 0
        files = sorted(glob.glob(f"{out}/test/fold={f}/*.parquet"))
        keys = [(r["user_id"], r["item_id"]) for p in files for r in pq.read_table(p).to_pylist()]
        assert keys == sorted(keys)


def test_holdout_sets(spark, sf):
    out = _out()
    marked = ratings.holdout_ratings_per_user(spark, sf, out=out, max_test=50)
    assert marked.where("split = 'test'").count() == 50
    files = sorted(glob.glob(f"{out}/sets/split=base/*.parquet"))
    keys = [(r["user_id"], r["item_id"]) for p in files for r in pq.read_table(p).to_pylist()]
    assert keys == sorted(keys)


def test_word_count_files(spark, sf):
    out = _out()
    counts = {r["word"]: r["count"] for r in texts.word_counts_to_files(spark, sf, out=out, max_records_per_file=500).collect()}
    lines = [ln for p in glob.glob(f"{out}/text/part-*") for ln in open(p, encoding="utf-8").read().splitlines()]
    assert len(glob.glob(f"{out}/text/part-*")) > 1
    assert dict((w, int(c)) for w, c in (ln.rsplit("\t", 1) for ln in lines)) == counts


def test_json_lines_rejects_and_counts(spark, sf):
    out = _out()
    good = feed.json_lines_with_rejects(spark, sf, out=out).count()
    rejects = spark.read.parquet(f"{out}/rejects")
    total = spark.read.parquet(f"{sf}/article_feed.parquet").count()
    assert good + rejects.count() == total
    counts = {r["kind"]: r["lines"] for r in spark.read.parquet(f"{out}/counts").collect()}
    assert counts == {"good": good, "rejected": rejects.count()}


def test_extraction_quarantine_and_corpus(spark, sf):
    out = _out()
    accepted = pages.extract_articles(spark, sf, out=out).count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert set(r["reason"] for r in quarantine.collect()) <= {"error", "no_content", "no_title"}
    ok = spark.read.parquet(f"{sf}/crawled_pages.parquet").where("status = 200 AND html IS NOT NULL").count()
    assert accepted + quarantine.count() == ok
    lines = [ln for p in glob.glob(f"{out}/corpus/part-*") for ln in open(p, encoding="utf-8").read().splitlines()]
    assert len(lines) == accepted
    assert any(ch in "".join(lines) for ch in "áčěřšž")
    assert all(set(json.loads(ln)) == {"title", "content", "category", "image_count", "date_published", "comments"} for ln in lines)
