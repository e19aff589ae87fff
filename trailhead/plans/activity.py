"""Reports on who did what and when, over the events of every feed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.functions.json import jstr, parse_object
from trailhead.functions.time import utc_day
from trailhead.operators.io import materialize
from trailhead.operators.sets import union_sources
from trailhead.operators.timeline import latest_before, number_rows, sessions, window_counts
from trailhead.plans.common import one_per_id, run_folder
from trailhead.plans.ingest import cloudtrail_events, feed_events, github_events

RUN_TIME = "2024-04-01T00:00:00Z"
ACTOR = ("source", "org", "actor")
DATA_ACCESS = ("object_get", "list_objects", "secret_access")
# Estimates by sketches of 2^14 counters are off by 0.8 % on average.
SKETCH_BITS = 14
MARCH = (("2024-03-01", "2024-03-31"), ("2024-03-11", "2024-03-17"), ("2024-03-12", "2024-03-12"))


def all_events(spark: SparkSession, folder: str, as_of=RUN_TIME) -> DataFrame:
    """The events of every feed, one per id, written once: ``id, source, type, actor, timestamp, org, action, ts_reliable``.

    ``action`` is the payload's; ``as_of`` stands in for missing times, which ``ts_reliable`` tells apart.
    """
    feeds = [*feed_events(spark, folder, as_of, dedupe=False, all_blobs=True), github_events(spark, folder, as_of=as_of)]
    action = F.when(F.col("type") == "login", jstr(parse_object(F.col("payload")), "action")).alias("action")
    columns = ["id", "source", "type", "actor", "timestamp", "org", action, "ts_reliable", "ingested_at"]
    return materialize(one_per_id(union_sources(*[f.select(*columns) for f in feeds])), "events")


def timed_events(spark: SparkSession, folder: str, as_of=RUN_TIME) -> DataFrame:
    """Those of ``all_events`` that have a usable time of their own."""
    return all_events(spark, folder, as_of).where("ts_reliable")


def role_at_data_access(spark: SparkSession, folder: str) -> DataFrame:
    """Each read of stored data or secrets, with the role that its actor had last assumed.

    Roles don't expire: ``assumed_at`` tells how old the assumption was. Reads without one have an empty role.
    """
    payload = parse_object(F.col("payload"))
    events = cloudtrail_events(spark, folder, as_of=RUN_TIME).select(
        "id", "org", "actor", "type", "timestamp", jstr(payload, "action").alias("action"), jstr(payload, "target").alias("target")
    )
    events = materialize(events, "events")
    assumed = events.where("action = 'AssumeRole' and target != '' and actor != ''").select("org", "actor", "timestamp", "id", "target")
    reads = events.where(F.col("type").isin(*DATA_ACCESS)).select("id", "org", "actor", "type", "timestamp")
    return latest_before(reads, assumed, ["org", "actor"], "role").select(
        *reads.columns, F.coalesce("role.target", F.lit("")).alias("role"), F.col("role.timestamp").alias("assumed_at"),
        F.coalesce("role.id", F.lit("")).alias("assumption_id"),
    )


def logins_after_failures(events: DataFrame, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Successful logins with failed ones by the same actor in the ``window`` before them.

    Failures are numbered in time order per actor. The latest one before the login and the latest one before the window
    then tell how many lie between, and which is the first, without pairing logins with failures.
    """
    acting = events.where("actor != ''")
    failures = number_rows(acting.where("type = 'login_failure'").select(*ACTOR, "timestamp", "id"), ACTOR, "number")
    ended = F.coalesce(F.col("action") == "user.session.end", F.lit(False))
    success = acting.where((F.col("type") == "login_success") | ((F.col("type") == "login") & ~ended))
    success = success.select("id", *ACTOR, "timestamp", (F.col("timestamp") - F.lit(window)).alias("begin"))
    known = latest_before(success, failures, ACTOR, "last", strictly=True)
    known = latest_before(known, failures, ACTOR, "before", strictly=True, time="begin")
    passed = F.coalesce("before.number", F.lit(0))
    hits = known.withColumns({"failures": F.col("last.number") - passed, "number": passed + 1}).where("failures > 0")
    first = failures.select(*ACTOR, "number", F.col("timestamp").alias("first_failure_ts"))
    return hits.join(first, [*ACTOR, "number"]).select(
        "id", *ACTOR, F.col("timestamp").alias("success_ts"), "failures", "first_failure_ts",
        F.col("last.timestamp").alias("last_failure_ts"),
    )


def login_after_failures(spark: SparkSession, folder: str, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Sign-ins that succeeded soon after failed ones by the same actor, a sign of a guessed password."""
    return logins_after_failures(timed_events(spark, folder), window)


def actor_sessions(spark: SparkSession, folder: str, idle: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each actor's events as sessions of activity, which end when the actor is idle."""
    return sessions(timed_events(spark, folder).where("actor != ''"), ACTOR, idle)


def request_rate_windows(spark: SparkSession, folder: str, length: dt.timedelta = dt.timedelta(hours=1),
                         step: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Events per source and tenant in overlapping windows, so that bursts show wherever they begin."""
    return window_counts(timed_events(spark, folder), ["source", "org"], length, step)


def write_actor_summaries(events: DataFrame, out: str) -> None:
    """One mergeable sketch of the acting (org, actor) pairs per source and day, as a table in ``out``."""
    pair = F.to_json(F.struct("org", "actor"))
    daily = events.where("actor != ''").groupBy("source", utc_day(F.col("timestamp")).alias("day"))
    daily.agg(F.hll_sketch_agg(pair, F.lit(SKETCH_BITS)).alias("actors")).write.parquet(out)


def actors_in_ranges(summaries: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """About how many actors each source saw in each range of days, both ends included, from the summaries alone."""
    days = F.array(*[F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day")) for a, b in ranges])
    held = F.filter(days, lambda r: F.col("day").between(r["first_day"], r["last_day"]))
    asked = summaries.select("source", "actors", F.explode(F.array_distinct(held)).alias("range"))
    merged = asked.groupBy("source", "range").agg(F.hll_sketch_estimate(F.hll_union_agg("actors")).cast("double").alias("actors"))
    return merged.select("source", "range.first_day", "range.last_day", "actors")


def distinct_actors_by_range(spark: SparkSession, folder: str, ranges: Sequence[tuple[str, str]] = MARCH) -> DataFrame:
    """About how many different actors each source saw in any range of days, from stored daily summaries."""
    out = f"{run_folder(spark, 'actor_summaries')}/daily"
    write_actor_summaries(timed_events(spark, folder), out)
    return actors_in_ranges(spark.read.parquet(out), ranges)


def totals(events: DataFrame) -> DataFrame:
    """Events, distinct actors, and first and last times by source, org and type, with subtotals named in ``level``.

    Rows that differ only in time are counted together first, so that little is repeated for the five levels.
    """
    levels = {"type": ["source", "org", "type"], "org": ["source", "org"], "source": ["source"], "type_overall": ["type"], "total": []}
    alike = events.groupBy("source", "org", "type", "actor").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    ).withColumn("who", F.when(F.col("actor") != "", F.struct("source", "org", "actor")))
    level = F.lit(None)
    for name, columns in levels.items():
        absent = sum(4 >> k for k, c in enumerate(("source", "org", "type")) if c not in columns)
        level = F.when(F.grouping_id() == absent, name).otherwise(level)
    summed = alike.groupingSets(list(levels.values()), "source", "org", "type").agg(
        level.alias("level"), F.sum("n").alias("events"), F.count_distinct("who").alias("actors"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )
    return summed.where("events > 0").select("level", "source", "org", "type", "events", "actors", "first_ts", "last_ts")


def event_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All events totalled by source, tenant and type with subtotals, for a usage report. Filled-in times count."""
    return totals(all_events(spark, folder))
