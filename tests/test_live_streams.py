"""The event table that streams write: the same rows however the input is cut, and after batches that ran twice."""

import datetime as dt
import json

from trailhead.operators.io import read_events
from trailhead.session import new_run_dir
from trailhead.streaming.feeds import stream_feed
from trailhead.streaming.store import SCHEMA, append_events, stored_events

MARCH = dt.datetime(2024, 3, 1)


def event(name, landed, actor="a", day=0):
    return name, "okta", "login", actor, MARCH + dt.timedelta(days=day), "org", "{}", MARCH + dt.timedelta(hours=landed)


def result(spark, batches):
    out = new_run_dir(spark, "test_store")
    for number, rows in batches:
        append_events(spark.createDataFrame(rows, SCHEMA), out, "okta", number)
    lines = read_events(spark, f"{out}/lines/*/*").count()
    return sorted((r["id"], r["actor"], r["ingested_at"]) for r in stored_events(spark, out).collect()), lines


def test_first_landed_version_stays_however_the_input_is_cut(spark):
    rows = [event("x", 5, "late"), event("x", 1, "first"), event("y", 2), event("x", 9, "later"), event("z", 9, day=-40),
            event("y", 2, "b"), event("y", 2)]
    whole, _ = result(spark, [(0, rows)])
    assert [(i, a) for i, a, _ in whole] == [("x", "first"), ("y", "a"), ("z", "a")]
    assert result(spark, [(k, [row]) for k, row in enumerate(rows)])[0] == whole
    assert result(spark, [(0, rows[:3]), (1, rows[3:]), (1, rows[3:])])[0] == whole


def test_lines_hold_new_events_only(spark):
    _, lines = result(spark, [(0, [event("x", 1), event("y", 1)]), (1, [event("x", 2), event("z", 2)]), (2, [])])
    assert lines == 3


def test_stream_restarts_and_writes_rejects(spark):
    """Made-up payments: the second has no usable time."""
    base = new_run_dir(spark, "test_feed")
    schema = "source string, account_id string, landed_at timestamp, record string"
    accounts = spark.createDataFrame([("mercury", "a1", '{"id": "a1"}')], "source string, account_id string, record string")
    pay = lambda i, posted, landed: ("mercury", "a1", MARCH + dt.timedelta(days=landed), json.dumps({"id": i, "postedAt": posted}))
    parts = [[pay("p", "2024-03-01T00:00:00Z", 1), pay("q", "soon", 1)], [pay("p", "2024-03-02T00:00:00Z", 2), pay("r", "2024-03-02T00:00:00Z", 2)]]
    for k, rows in enumerate([*parts, None]):
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/landing/{k}")
        stream_feed(spark, "mercury", f"{base}/landing/*", schema, f"{base}/out", f"{base}/check", "2024-04-01T00:00:00Z",
                    accounts).awaitTermination()
    assert sorted(r["timestamp"].day for r in stored_events(spark, f"{base}/out").collect()) == [1, 2]
    assert [r["locator"] for r in spark.read.parquet(f"{base}/out/rejects").collect()] == ["q"]
