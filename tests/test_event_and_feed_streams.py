"""Unanswered sign-ins and the article table: one batch, several batches and restarts give the same rows. Rows are made up."""

import datetime as dt
import json
import random
import tempfile

from vltava.plans import events, feed

T0 = dt.datetime(2024, 12, 8, 18)
EVENTS = "event_id long, kind string, ts timestamp, uid long, name string, amount int"
MESSAGES = "partition int, offset long, arrived_at timestamp, value string"


def _in_batches(spark, run, batches, schema, restart):
    """The rows after all batches, each read on its own; with ``restart``, by a new query each."""
    source, out = (tempfile.mkdtemp(prefix="vltava-stream-") for _ in range(2))
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{source}/{number:03}")
        if restart or number == len(batches) - 1:
            found = run(spark, "", source=stream(), out=out)
    return sorted(map(repr, found.collect())), out


def test_sign_ins_without_order(spark):
    draw = random.Random(1)
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    rows = [(i, draw.choice(["user", "order", "order"]), at(20 * i), draw.randrange(12) if i % 3 else 1, None, 1) for i in range(400)]
    # Orders 1 second before and 301 after leave the first sign-in alone, one after exactly 300 answers the second.
    rows += [(1000, "order", at(999), 50, None, 1), (1001, "user", at(1000), 50, "Ana", None), (1002, "order", at(1301), 50, None, 1)]
    rows += [(1003, "user", at(1000), 51, "Ben", None), (1004, "order", at(1300), 51, None, 1)]
    rows.sort(key=lambda row: row[2])
    rows += [(2000, "user", at(20_000), 99, None, None), (2001, "order", at(20_000), 98, None, 1)]
    orders = [(row[3], row[2]) for row in rows if row[1] == "order"]
    answered = lambda row: any(uid == row[3] and row[2] <= ts <= row[2] + dt.timedelta(minutes=5) for uid, ts in orders)
    expected = sorted(row[0] for row in rows if row[1] == "user" and not answered(row) and row[0] != 2000)
    copies = [row for row in rows for _ in range(1 + (row[0] % 7 == 0))]  # redelivered records
    cuts = [copies[i : i + 60] for i in range(0, len(copies), 60)]
    whole, _ = _in_batches(spark, events.sign_ins_without_order, [copies], EVENTS, False)
    assert sorted(int(row.split("event_id=")[1].split(",")[0]) for row in whole) == expected and 1001 in expected and 1003 not in expected
    for restart in (False, True):
        assert _in_batches(spark, events.sign_ins_without_order, cuts, EVENTS, restart)[0] == whole


def test_user_visits(spark):
    draw = random.Random(5)
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    rows = [(i, draw.choice(["user", "order", "other"]), at(draw.randrange(3000)), draw.randrange(20), None, draw.choice([None, 3])) for i in range(900)]
    rows += [(1000 + i, "order", at(minute), 50, None, 7) for i, minute in enumerate((0, 30, 61))]
    rows += [(1010, "user", at(100), 51, None, None), (1011, "order", at(130) + dt.timedelta(microseconds=1), 51, None, 2)]
    rows.sort(key=lambda row: row[2])
    rows.append((2000, "user", at(4000), 99, None, None))
    expected, last = [], {}
    for _, kind, ts, uid, _, amount in rows[:-1]:
        if kind != "other":
            if uid not in last or ts - last[uid][2] > dt.timedelta(minutes=30):
                last[uid] = [uid, ts, ts, 0, 0, 0]
                expected.append(last[uid])
            visit = last[uid]
            visit[2] = ts
            visit[3] += kind == "user"
            visit[4] += kind == "order"
            visit[5] += (amount or 0) * (kind == "order")
    copies = [row for row in rows for _ in range(1 + (row[0] % 7 == 0))]  # redelivered records
    names = ("uid", "first_ts", "last_ts", "sign_ins", "orders", "spent")
    expected = sorted("Row(" + ", ".join(f"{n}={v!r}" for n, v in zip(names, visit, strict=True)) + ")" for visit in expected)
    assert _in_batches(spark, events.user_visits, [copies], EVENTS, False)[0] == expected
    cuts = [copies[i : i + 250] for i in range(0, len(copies), 250)]
    for restart in (False, True):
        assert _in_batches(spark, events.user_visits, cuts, EVENTS, restart)[0] == expected


def test_article_table(spark):
    article = {"title": "Ř", "content": "x", "category": None, "image_count": 1, "date_published": "2024-01-01T00:30:00+01:00", "comments": 2}
    other = article | {"comments": 3}
    undated = article | {"date_published": "soon", "extra": 1}
    texts = [json.dumps(article), json.dumps(article, ensure_ascii=False), json.dumps(other), json.dumps(undated), "{}", '{"title": null}']
    bad = ["[1]", "", None, '{"title": "a"', '{"title": "a", "comments": NaN}', '{"comments": Infinity}', '{"comments": 1} 2']
    rows = [(i % 2, i // 2, T0, text) for i, text in enumerate([*texts, *bad, *texts * 5])]
    whole, out = _in_batches(spark, feed.ingest_article_feed, [rows], MESSAGES, False)
    assert len(whole) == 4
    assert {row.published_year for row in spark.read.parquet(f"{out}/articles").collect()} == {2024, None}
    for restart in (False, True):
        found, out = _in_batches(spark, feed.ingest_article_feed, [rows[i : i + 9] for i in range(0, len(rows), 9)], MESSAGES, restart)
        refused = [tuple(row) for row in spark.read.parquet(f"{out}/quarantine").collect()]
        assert found == whole and sorted(refused, key=str) == sorted(((p, o, v) for p, o, _, v in rows[6:13]), key=str)
