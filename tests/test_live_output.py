"""What the live jobs print on each trigger, and which inputs are spread before heavy work."""

import pytest

from vltava.operators import partitioning
from vltava.plans import feed, texts


def printed(capsys):
    return [line.split("\t") for line in capsys.readouterr().out.splitlines() if "\t" in line]


def test_live_counts_are_printed_whole_and_in_order(spark, tiny, capsys):
    rows = texts.live_word_counts(spark, tiny).count()
    lines = printed(capsys)
    starts = [i for i, line in enumerate(lines) if line[0] == "window_start"]
    last = lines[starts[-1] + 1 :]
    assert len(last) == rows > 20
    counts = [int(line[3]) for line in last]
    assert counts == sorted(counts, reverse=True)


def test_feed_view_prints_each_message_once(spark, tiny, capsys):
    rows = feed.feed_article_view(spark, tiny).collect()
    lines = [line for line in printed(capsys) if line[0] != "partition"]
    assert sorted((line[0], line[1]) for line in lines) == sorted((str(row.partition), str(row.offset)) for row in rows)


@pytest.mark.parametrize("limit,spread", [(128 << 20, True), (1, False)])
def test_only_small_inputs_are_shuffled(spark, tiny, monkeypatch, limit, spread):
    monkeypatch.setattr(partitioning, "BYTES_PER_CORE", limit)
    articles = spark.read.parquet(f"{tiny}/articles.parquet").select("content")
    plan = partitioning.spread(articles, 4)._jdf.queryExecution().executedPlan().toString()
    assert ("RoundRobin" in plan) == spread
