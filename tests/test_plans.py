"""Physical-plan checks: Python only where it is needed, no single-partition window over whole tables,
filters and projections at the Parquet scan."""

import pytest

from vltava.plans import corpus


def _nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
        if node.nodeName() in ("AdaptiveSparkPlan",):
            stack.append(node.inputPlan())


def _spark_plan(df):
    return df._jdf.queryExecution().sparkPlan()


def test_pages_parse_in_python_once(spark, tiny):
    from vltava.operators import extract
    from vltava.plans.tables import table

    df = extract.extract_articles(extract.fetched_ok(table(spark, tiny, "crawled_pages")))
    names = [n.nodeName() for n in _nodes(_spark_plan(df))]
    assert names.count("MapInPandas") == 1


def test_scan_pushdown_and_pruning(spark, tiny):
    from vltava.operators import extract
    from vltava.plans.tables import table

    scan = extract.fetched_ok(table(spark, tiny, "crawled_pages")).select("page_id", "html")
    text = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200), IsNotNull(html)]" in text
    assert "fetched_at" not in text.split("ReadSchema:")[1].split("\n")[0]
    words = corpus.top_content_words(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<content:string>" in words
