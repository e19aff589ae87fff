"""Distributed ranking and dedupe, checked against a brute-force ordering of small rows that include ties."""

import datetime as dt

from pyspark.sql import functions as F

from trailhead.functions.time import time_problem
from trailhead.operators.sets import dedupe_events, with_rank


def rows(spark):
    base = dt.datetime(2024, 3, 1)
    data = [(f"id{i:03d}", base + dt.timedelta(minutes=(i * 7) % 13)) for i in range(60)]
    return spark.createDataFrame(data, "id string, timestamp timestamp").repartition(5), data


def test_rank_ascending_and_descending(spark):
    df, data = rows(spark)
    for descending in (False, True):
        got = sorted((r["rank"], r["id"]) for r in with_rank(df, descending=descending).collect())
        order = sorted(data, key=lambda x: (-x[1].timestamp() if descending else x[1].timestamp(), x[0]))
        assert got == [(i + 1, ident) for i, (ident, _) in enumerate(order)]


def test_dedupe_keeps_first_or_last_arrival_and_drops_seen(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [("a", t(2024, 3, 2), t(2024, 3, 1), "late"), ("a", t(2024, 3, 1), t(2024, 3, 1), "early"),
         ("b", t(2024, 3, 1), t(2024, 3, 1), "only"), ("c", t(2024, 3, 1), t(2024, 3, 1), "seen")],
        "id string, ingested_at timestamp, timestamp timestamp, tag string")
    seen = spark.createDataFrame([("c",)], "id string")
    first = {r["id"]: r["tag"] for r in dedupe_events(df, seen=seen).collect()}
    last = {r["id"]: r["tag"] for r in dedupe_events(df, keep="last").collect()}
    assert first == {"a": "early", "b": "only"}
    assert last == {"a": "late", "b": "only", "c": "seen"}


def test_a_tie_is_broken_alike_however_the_rows_are_dealt(spark):
    at = dt.datetime(2024, 3, 1)
    data = [("a", at, at, f"payload {i}") for i in range(20)]
    frame = spark.createDataFrame(data, "id string, ingested_at timestamp, timestamp timestamp, payload string")
    kept = {dedupe_events(frame.repartition(n, "payload")).first()["payload"] for n in (1, 3, 7)}
    assert len(kept) == 1


def test_time_problem_is_missing_only_if_every_text_is_empty(spark):
    data = [(None, None), ("", None), ("", "junk"), ("junk", None)]
    found = spark.createDataFrame(data, "posted string, created string").select(time_problem(F.col("posted"), F.col("created")))
    assert [r[0] for r in found.collect()] == ["missing_time", "missing_time", "bad_time", "bad_time"]
