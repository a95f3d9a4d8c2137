"""Article-topic jobs against straightforward Python over the same table."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vltava.plans import feed

DATE = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})([+-])(\d{2}):?(\d{2})")
ALPHABET = set("abcdefghijklmnopqrstuvwxyzáčďéěíňóřšťůýžıſ")


def _feed(folder):
    return pq.read_table(f"{folder}/article_feed.parquet").to_pylist()


def _obj(value):
    if value is None:
        return None
    try:
        o = json.loads(value)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r" *[0-9]+ *", v):
        n = int(v)
        return n if n < 2**31 else None
    return None


def decoded_rows(folder):
    out = []
    for r in _feed(folder):
        o = _obj(r["value"])
        if o is None:
            continue
        out.append({
            "partition": r["partition"], "offset": r["offset"], "arrived_at": r["arrived_at"],
            "title": _text(o.get("title")), "content": _text(o.get("content")), "category": _text(o.get("category")),
            "image_count": _int(o.get("image_count")), "date_published": _text(o.get("date_published")),
            "comments": _int(o.get("comments")),
        })
    return out


def _key(row, cols):
    return tuple(row[c] for c in cols)


def _folders(data_root):
    return [f"{data_root}/sf0.01", f"{data_root}/odd"]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decode_article_feed(spark, data_root, which):
    folder = f"{data_root}/{which}"
    cols = ["partition", "offset", "title", "content", "category", "image_count", "date_published", "comments"]
    got = sorted(_key(r.asDict(), cols) for r in feed.decode_article_feed(spark, folder).collect())
    want = sorted(_key(r, cols) for r in decoded_rows(folder))
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_json_lines_with_rejects(spark, data_root, which):
    folder = f"{data_root}/{which}"
    cols = ["partition", "offset", "title", "image_count", "comments"]
    got = sorted(_key(r.asDict(), cols) for r in feed.json_lines_with_rejects(spark, folder).collect())
    assert got == sorted(_key(r, cols) for r in decoded_rows(folder))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_json_lines_initial_counts(spark, data_root, which):
    folder = f"{data_root}/{which}"
    counts, good, bad = {}, 0, 0
    for r in _feed(folder):
        o = _obj(r["value"] if r["value"] is not None else "")
        if o is None:
            bad += 1
            continue
        good += 1
        t = o.get("title") if isinstance(o.get("title"), str) else ""
        c = o.get("content") if isinstance(o.get("content"), str) else ""
        for w in re.findall(r"\w+", (t + " " + c).lower()):
            if w[0] in ALPHABET:
                counts[w[0]] = counts.get(w[0], 0) + 1
    want = {("letter", k): v for k, v in counts.items()}
    want[("articles", None)] = good
    want[("rejects", None)] = bad
    got = {(r["kind"], r["letter"]): r["count"] for r in feed.json_lines_initial_counts(spark, folder).collect()}
    assert got == want


def _instant(s):
    m = DATE.fullmatch(s or "")
    if not m:
        return None, None
    y, mo, d, h, mi, se, sign, oh, om = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se))
    except ValueError:
        return None, None
    off = dt.timedelta(hours=int(oh), minutes=int(om)) * (1 if sign == "+" else -1)
    return local - off, local.strftime("%Y/%m/%d %H:%M")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_out_of_order_articles(spark, data_root, which):
    folder = f"{data_root}/{which}"
    by_part = {}
    for r in decoded_rows(folder):
        by_part.setdefault(r["partition"], []).append(r)
    want = []
    for part, rows in by_part.items():
        prev = None
        for r in sorted(rows, key=lambda x: x["offset"]):
            at, local = _instant(r["date_published"])
            if prev is not None and at is not None and prev[0] is not None and at < prev[0]:
                want.append((part, r["offset"], r["title"], local, prev[1]))
            prev = (at, local)
    got = [
        (r["partition"], r["offset"], r["title"], r["date_published"], r["previous_date"])
        for r in feed.out_of_order_articles(spark, folder).collect()
    ]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feed_view_and_alerts(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows = decoded_rows(folder)
    view = sorted((r["partition"], r["offset"], r["title"], r["comments"]) for r in feed.feed_article_view(spark, folder).collect())
    assert view == sorted((r["partition"], r["offset"], r["title"], r["comments"]) for r in rows)
    alerts = sorted(tuple(r) for r in feed.high_comment_articles(spark, folder).collect())
    assert alerts == sorted(
        (r["partition"], r["offset"], r["title"], r["comments"]) for r in rows if r["comments"] is not None and r["comments"] > 100
    )


def test_article_monitor_outputs_agree(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r["output"]: r["rows"] for r in feed.article_monitor(spark, folder).collect()}
    assert got["feed_view"] == feed.feed_article_view(spark, folder).count()
    assert got["high_comments"] == feed.high_comment_articles(spark, folder).count()
    assert got["order_violations"] == feed.out_of_order_articles(spark, folder).count()
    assert got["keyword_windows"] == feed.keyword_window_counts(spark, folder).count()


def test_out_of_order_with_one_file_per_trigger(spark, data_root, tmp_path):
    import os
    import time

    # The odd-rows topic delivered as several files, in offset order, one file per micro-batch.
    table = spark.read.parquet(f"{data_root}/odd/article_feed.parquet")
    bounds = list(table.selectExpr("percentile(offset, array(0.25, 0.5, 0.75))").first()[0])
    folder = tmp_path / "topic" / "article_feed.parquet"
    edges = [-1, *bounds, float("inf")]
    for n, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = table.where((F.col("offset") > lo) & (F.col("offset") <= hi)).coalesce(1)
        part.write.parquet(str(tmp_path / f"chunk{n}"))
        produced = [f for f in os.listdir(tmp_path / f"chunk{n}") if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.replace(tmp_path / f"chunk{n}" / produced, folder / f"part-{n}.parquet")
        time.sleep(1.1)
    single = feed.out_of_order_articles(spark, f"{data_root}/odd")
    split = feed.out_of_order_articles(spark, str(tmp_path / "topic"), max_files_per_trigger=1)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, single.collect()))
