"""Silence alerts from a stream against a plain loop, however the stream is cut. All landings are made up."""

import datetime as dt
import random

import pytest

from trailhead.session import new_run_dir
from trailhead.streaming.archive import file_stream
from trailhead.streaming.silence import silence_alerts, watch_silence

SCHEMA = "source string, scope string, landed_at timestamp"
MARCH = dt.datetime(2024, 3, 1)
HOUR = dt.timedelta(hours=1)
END = MARCH + 200 * HOUR


def made_up():
    rng, rows = random.Random(3), []
    for scope in ("a", "b", "c", "quiet"):
        at = 0
        while at < (60 if scope == "quiet" else 190):
            rows += [("okta", scope, MARCH + at * HOUR)] * rng.choice([1, 2])
            at += rng.choice([1, 5, 23, 24, 24, 25, 40])
    return sorted(rows, key=lambda r: r[2])


def expected(rows, gap):
    want = set()
    for scope in {r[1] for r in rows}:
        times = sorted({r[2] for r in rows if r[1] == scope})
        want |= {("okta", scope, a, b) for a, b in zip(times, times[1:]) if b - a > gap}
        if END - times[-1] > gap:
            want.add(("okta", scope, times[-1], None))
    return want


@pytest.mark.parametrize("cuts", [1, 4])
def test_equals_a_plain_loop(spark, cuts):
    rows, base = made_up(), new_run_dir(spark, "test_silence")
    size = -(-len(rows) // cuts)
    parts = [rows[k : k + size] for k in range(0, len(rows), size)]
    for number, part in enumerate([*parts, [("", "", END)]]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{base}/landing/{number}")
        landings = file_stream(spark, None).schema(SCHEMA).parquet(f"{base}/landing/*")
        watch_silence(landings, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    assert set(map(tuple, silence_alerts(spark, f"{base}/alerts").collect())) == expected(rows, 24 * HOUR)
    raised = spark.read.parquet(f"{base}/alerts").groupBy("scope", "silent_from", "resumed_at").count()
    assert raised.where("count > 1").count() == 0


def test_silence_of_exactly_the_gap_is_none_and_equal_times_may_be_cut_apart(spark):
    base, at = new_run_dir(spark, "test_silence"), MARCH + 30 * HOUR
    tick = dt.timedelta(milliseconds=1)
    parts = [[("okta", "a", MARCH), ("okta", "b", at)], [("okta", "a", at), ("okta", "c", at + tick)],
             [("", "", at + 24 * HOUR)], [("", "", at + 24 * HOUR + tick)]]
    open_alerts = []
    for number, part in enumerate(parts):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{base}/landing/{number}")
        landings = file_stream(spark, None).schema(SCHEMA).parquet(f"{base}/landing/*")
        watch_silence(landings, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
        alerts = silence_alerts(spark, f"{base}/alerts").collect()
        open_alerts.append(sorted(r["scope"] for r in alerts if r["resumed_at"] is None))
    assert ("okta", "a", MARCH, at) in set(map(tuple, alerts))
    assert open_alerts == [["a"], [], [], ["a", "b"]]
