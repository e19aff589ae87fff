"""Reports over events in time order against plain loops. All events are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trailhead.operators.timeline import latest_before, sessions, window_counts
from trailhead.plans.activity import ACTOR, actors_in_ranges, logins_after_failures, totals, write_actor_summaries
from trailhead.session import new_run_dir

SCHEMA = "id string, source string, type string, actor string, timestamp timestamp, org string, action string"
MARCH = dt.datetime(2024, 3, 1)
MINUTE = dt.timedelta(minutes=1)


def made_up(n=900, seed=2):
    """Three actors, one with two thirds of the events; many events share a minute, and some lie in bursts."""
    rng, rows, at = random.Random(seed), [], 0
    for i in range(n):
        at += rng.choice([0, 0, 1, 2, 5, 29, 30, 31, 700] if i % 9 == 0 else [0, 1, 3])
        kind = rng.choice(["login_failure", "login_success", "login", "object_get", "x"])
        actor = rng.choice(["hot"] * 4 + ["a", ""])
        action = "user.session.end" if kind == "login" and rng.random() < 0.3 else None
        rows.append((f"{i * 7919 % 10007:05d}", "okta", kind, actor, MARCH + at * MINUTE, rng.choice(["o", ""]) if actor != "hot" else "o", action))
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("strictly", [False, True])
def test_latest_earlier_row(events, rows, strictly):
    marks = events.where("type = 'x'").select(*ACTOR, "timestamp", "id", "action")
    asked = events.where("type = 'object_get'")
    got = {r["id"]: r["mark"] and r["mark"]["id"] for r in latest_before(asked, marks, ACTOR, "mark", strictly).collect()}
    want = {}
    for r in rows:
        if r[2] == "object_get":
            earlier = [(m[4], m[0]) for m in rows if m[2] == "x" and (m[3], m[5]) == (r[3], r[5])
                       and (m[4] < r[4] or m[4] == r[4] and not strictly)]
            want[r[0]] = max(earlier)[1] if earlier else None
    assert got == want and None in want.values()


@pytest.mark.parametrize("minutes", [5, 1440])
def test_logins_after_failures(events, rows, minutes):
    window, want = minutes * MINUTE, set()
    for r in rows:
        if r[3] and (r[2] == "login_success" or r[2] == "login" and r[6] is None):
            failed = [m[4] for m in rows if m[2] == "login_failure" and (m[3], m[5]) == (r[3], r[5]) and r[4] - window <= m[4] < r[4]]
            if failed:
                want.add((r[0], r[4], len(failed), min(failed), max(failed)))
    found = logins_after_failures(events, window)
    assert {(r["id"], r["success_ts"], r["failures"], r["first_failure_ts"], r["last_failure_ts"]) for r in found.collect()} == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("slice_minutes", [7, 60, 100000])
def test_sessions(events, rows, slice_minutes):
    by_actor = defaultdict(list)
    for r in rows:
        by_actor[(r[1], r[5], r[3])].append((r[4], r[2]))
    want = []
    for key, own in by_actor.items():
        own.sort()
        held = []
        for e in [*own, None]:
            if held and (e is None or e[0] - held[-1][0] >= 30 * MINUTE):
                want.append((*key, held[0][0], held[-1][0], len(held), len({t for _, t in held}), sum(t == "login_failure" for _, t in held)))
                held = []
            held.append(e)
    got = sessions(events, ACTOR, 30 * MINUTE, slice_minutes * MINUTE)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_overlapping_windows(events, rows):
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        last = (r[4] - dt.datetime(1970, 1, 1)) // (10 * MINUTE)
        for k in range(last - 5, last + 1):
            held = want[(r[1], r[5], dt.datetime(1970, 1, 1) + k * 10 * MINUTE)]
            held[0] += 1
            held[1] += r[2] == "login_failure"
    got = window_counts(events, ["source", "org"], 60 * MINUTE, 10 * MINUTE).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want
    with pytest.raises(ValueError):
        window_counts(events, ["source"], 15 * MINUTE, 10 * MINUTE)


def test_totals_at_every_level(events, rows):
    levels = {"type": (1, 5, 2), "org": (1, 5), "source": (1,), "type_overall": (2,), "total": ()}
    want = {}
    for level, columns in levels.items():
        groups = defaultdict(list)
        for r in rows:
            groups[tuple(r[c] if c in columns else None for c in (1, 5, 2))].append(r)
        for key, own in groups.items():
            actors = len({(r[1], r[5], r[3]) for r in own if r[3]})
            want[(level, *key)] = (len(own), actors, min(r[4] for r in own), max(r[4] for r in own))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in totals(events).collect()} == want
    assert totals(events.limit(0)).count() == 0


def test_actors_from_daily_summaries(spark):
    """3,000 made-up actors, each active on several days."""
    events = spark.range(12000).select(
        F.lit("okta").alias("source"), F.lit("o").alias("org"), F.concat(F.lit("a"), F.col("id") % 3000).alias("actor"),
        (F.lit(MARCH) + F.make_dt_interval(days=(F.col("id") % 4).cast("int"))).alias("timestamp"),
    )
    out = new_run_dir(spark, "test_actors")
    write_actor_summaries(events, out)
    ranges = [("2024-03-01", "2024-03-04"), ("2024-03-02", "2024-03-02"), ("2024-03-02", "2024-03-03"), ("2024-04-01", "2024-04-02")]
    got = {str(r["first_day"]) + str(r["last_day"]): r["actors"] for r in actors_in_ranges(spark.read.parquet(out), ranges).collect()}
    exact = {a + b: events.where(F.col("timestamp").between(a, f"{b} 23:59:59")).select("actor").distinct().count() for a, b in ranges[:3]}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
