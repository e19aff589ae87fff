"""Resumable runs: read from the stored mark (less an overlap), drop ids already written, append, then publish.

A run's output folder holds ``events/`` (Parquet, one sub-folder per run), ``rejects/`` (rows skipped, with a reason)
and ``marks/`` (where the next run starts, one sub-folder per run). Events are written before marks, so a run that
fails leaves the marks as they were; a rerun over the same input finds every id already stored and appends nothing.
The folder is all that the next run needs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.functions.json import jstr, parse_object
from trailhead.functions.time import as_of_col, parse_rfc3339, utc_day
from trailhead.operators.io import materialize, read_if_exists
from trailhead.operators.marks import event_high_water, file_high_water, filter_since, resolve_floors
from trailhead.operators.sets import dedupe_events, keep_one
from trailhead.plans import ingest
from trailhead.plans.common import run_folder, table
from trailhead.plans.rejects import SKIPPED
from trailhead.sources.archive import list_trail_files, read_trail_archive, select_trail_entries
from trailhead.sources.azure import normalize_azure
from trailhead.sources.cloudtrail import normalize_cloudtrail, normalize_cloudtrail_lookup
from trailhead.sources.cloudwatch import normalize_cloudwatch
from trailhead.sources.gcp import normalize_gcp
from trailhead.sources.github import entry_time, normalize_github
from trailhead.sources.guardduty import normalize_guardduty
from trailhead.sources.ledger import normalize_coinbase, normalize_mercury, select_wallets
from trailhead.sources.m365 import AUDIT_CONTENT_TYPES
from trailhead.sources.okta import normalize_okta
from trailhead.sources.registry import normalize_registry
from trailhead.sources.security_log import decision_lines, normalize_security_log

STORED_COLUMNS = ["id", "source", "type", "actor", "timestamp", "org", "payload", "scope", "ordinal", "ts_reliable",
                  "ingested_at"]
# How far a run has read the listing of office audit blobs.
READ_TO = "struct<created: timestamp, seq: bigint>"
MARKS_SCHEMA = ("source string, scope string, kind string, stream string, mark_ts timestamp, mark_id string, seq bigint, "
                f"read_to {READ_TO}")
MARK_COLUMNS = ["source", "scope", "kind", "stream", "mark_ts", "mark_id"]
# Stands in for missing event times in backfills, and dates the quiet-scope report, unless the caller names a time.
RUN_TIME = "2024-04-01T00:00:00Z"
REPORT_TIME = "2024-03-31T00:00:00Z"


# ``place`` is the listing position of an office audit record; other feeds store none.
STORED_SCHEMA = ("id string, source string, type string, actor string, timestamp timestamp, org string, payload string, "
                 "scope string, ordinal int, ts_reliable boolean, ingested_at timestamp, place array<bigint>")


def stored_events(spark: SparkSession, out: str) -> DataFrame | None:
    """Events of all runs into ``out``, or None before the first."""
    return read_if_exists(spark, f"{out}/events", STORED_SCHEMA)


def published_marks(spark: SparkSession, out: str) -> DataFrame | None:
    """Where the next run starts, from the output folder alone: ``source, scope, kind, stream, mark_ts, mark_id``.

    ``event_time`` marks hold the latest reliable event time of a scope, ``file_time`` marks the latest modification
    time of an account's archive files, and ``blob`` marks the last blob read of a tenant's content type (``stream``).
    Marks never go back, so the largest is the latest.
    """
    marks = read_if_exists(spark, f"{out}/marks", MARKS_SCHEMA)
    if marks is None:
        return None
    latest = marks.where("kind != 'run'").groupBy("source", "scope", "kind", "stream").agg(
        F.max("mark_ts").alias("mark_ts"), F.coalesce(F.max_by("mark_id", "seq"), F.lit("")).alias("mark_id")
    )
    return latest.select(*MARK_COLUMNS)


def _marks_of(spark: SparkSession, out: str, source: str, kind: str) -> DataFrame | None:
    marks = published_marks(spark, out)
    return None if marks is None else marks.where((F.col("source") == source) & (F.col("kind") == kind))


def _has_run(spark: SparkSession, out: str, source: str) -> bool:
    marks = read_if_exists(spark, f"{out}/marks", MARKS_SCHEMA)
    return marks is not None and not marks.where(F.col("source") == source).isEmpty()


def _publish(spark: SparkSession, out: str, run_id: str, source: str, appended: DataFrame, marks: DataFrame,
             kind: str = "event_time") -> DataFrame:
    """Append a run's events, then its marks and a row that says that the source has run."""
    run = f"run={source}-{run_id}"
    appended.write.mode("overwrite").parquet(f"{out}/events/{run}")
    written = spark.read.parquet(f"{out}/events/{run}")
    default = {"stream": F.lit(""), "mark_ts": F.lit(None).cast("timestamp"), "mark_id": F.lit(""),
               "seq": F.lit(None).cast("long"), "read_to": F.lit(None).cast(READ_TO)}
    full = marks.withColumns({n: c for n, c in default.items() if n not in marks.columns}).select(
        F.lit(source).alias("source"), "scope", F.lit(kind).alias("kind"), *default
    )
    ran = spark.range(1).select(F.lit(source).alias("source"), F.lit("").alias("scope"), F.lit("run").alias("kind"),
                                *[c.alias(n) for n, c in default.items()])
    full.unionByName(ran).write.mode("overwrite").parquet(f"{out}/marks/{run}")
    return written


def _stored_ids(spark: SparkSession, out: str, source: str) -> DataFrame | None:
    stored = stored_events(spark, out)
    return None if stored is None else stored.where(F.col("source") == source).select("id")


def _time(text: str, *fields: str) -> Callable[[], Column]:
    """The first parseable of some fields of a landed record."""
    return lambda: F.coalesce(*[parse_rfc3339(jstr(parse_object(F.col(text)), f)) for f in fields])


@dataclass(frozen=True)
class Feed:
    """How a resumable run reads a feed.

    ``events(landed, as_of, other, resumed)`` normalizes landed rows; ``other`` is a second table the feed needs.
    ``scope`` names a landed row's mark. ``time`` is a landed row's event time, by which rows are chosen before they
    are normalized; None where a landed row is a page of many records. ``read`` gives the scopes and times of
    records that the feed keeps although they may yield no event.
    """

    table: str
    scope: Callable[[], Column]
    time: Callable[[], Column] | None
    events: Callable[[DataFrame, object, DataFrame | None, bool], DataFrame]
    other: str | None = None
    read: Callable[[DataFrame], DataFrame] | None = None


def _decisions(pages: DataFrame) -> DataFrame:
    lines = decision_lines(pages).where("_ts is not null")
    return lines.select(F.lit("loganalytics").alias("source"), F.col("workspace").alias("scope"),
                        F.col("_ts").alias("timestamp"), F.lit(True).alias("ts_reliable"))


def _lookup(rows: DataFrame, as_of) -> DataFrame:
    wrappers = rows.select("region", F.col("event").alias("record"), F.col("landed_at").alias("ingested_at"))
    return normalize_cloudtrail_lookup(wrappers, F.col("region"), as_of)


def _github(rows: DataFrame, as_of) -> DataFrame:
    return normalize_github(rows.withColumnRenamed("landed_at", "ingested_at"), F.col("org"), as_of)


# "aws" is the polled lookup form; the archive of the same source has a run of its own (archive_run).
FEEDS = {
    "okta": Feed("okta_logs", lambda: F.col("org_domain"), _time("record", "published"),
                 lambda rows, as_of, other, resumed: normalize_okta(rows, as_of)),
    "azure": Feed("azure_activity", lambda: F.col("subscription_id"), _time("record", "eventTimestamp"),
                  lambda rows, as_of, other, resumed: normalize_azure(rows, as_of)),
    "gcp": Feed("gcp_entries", lambda: F.col("project_id"), _time("entry", "timestamp"),
                lambda rows, as_of, other, resumed: normalize_gcp(rows, as_of)),
    "github": Feed("github_audit", lambda: F.col("org"), lambda: entry_time(parse_object(F.col("entry"))),
                   lambda rows, as_of, other, resumed: _github(rows, as_of)),
    "aws": Feed("lookup_events", lambda: F.col("region"), _time("event", "EventTime"),
                lambda rows, as_of, other, resumed: _lookup(rows, as_of)),
    "guardduty": Feed("guardduty_findings",
                      lambda: F.coalesce(jstr(parse_object(F.col("finding")), "AccountId"), F.lit("")),
                      _time("finding", "UpdatedAt"),
                      lambda rows, as_of, other, resumed: normalize_guardduty(rows, as_of)),
    "cloudwatch": Feed("alarm_history", lambda: F.col("region"), _time("item", "Timestamp"),
                       lambda rows, as_of, other, resumed: normalize_cloudwatch(rows, other, as_of), "alarm_defs"),
    "loganalytics": Feed("workspace_pages", lambda: F.col("workspace"), None,
                         lambda rows, as_of, other, resumed: normalize_security_log(rows), read=_decisions),
    "acrpush": Feed("workspace_pages", lambda: F.col("workspace"), None,
                    lambda rows, as_of, other, resumed: normalize_registry(rows)),
    # One run covers all accounts of a ledger, so each ledger has one mark. A first run skips empty wallets.
    "mercury": Feed("ledger_txns", lambda: F.lit(""), _time("record", "postedAt", "createdAt"),
                    lambda rows, as_of, other, resumed: normalize_mercury(rows, other), "ledger_accounts"),
    "coinbase": Feed("ledger_txns", lambda: F.lit(""), _time("record", "created_at"),
                     lambda rows, as_of, other, resumed: normalize_coinbase(rows, select_wallets(other, resumed)),
                     "ledger_accounts"),
}
LEDGERS = ("mercury", "coinbase")


def run_incremental(spark: SparkSession, source: str, landed: DataFrame, out: str, as_of, since=None,
                    overlap: dt.timedelta = dt.timedelta(0), run_id: str | None = None,
                    other: DataFrame | None = None) -> DataFrame:
    """One resumable batch of a feed; returns the rows it appended.

    The floor per scope follows the feed's resume rule (the later of ``since`` and the published mark, inclusive,
    for the audit feeds; strictly after the mark for findings and ledgers), less ``overlap``. Rows past the floor, or
    with an unreliable time, are chosen by that time alone and only then normalized; ids already stored or earlier in
    the batch are dropped. The next mark per scope is the latest reliable time of the records read, kept when there is
    none. A first run without ``since`` has no floor and takes every row as it is. ``other`` is the alarm definitions or
    ledger accounts, for the feeds that need them.
    """
    run_id, feed = run_id or uuid.uuid4().hex[:12], FEEDS[source]
    mine = _marks_of(spark, out, source, "event_time")
    resumed = since is not None or _has_run(spark, out, source)
    recent, floors = landed, None
    if resumed:
        floors = resolve_floors(landed.select(F.lit(source).alias("source"), feed.scope().alias("scope")), mine, since)
        secs = int(overlap.total_seconds())
        floors = floors.withColumn("floor", F.col("floor") - F.expr(f"make_dt_interval(0, 0, 0, {secs})"))
    if resumed and feed.time is not None:
        timed = landed.withColumns({"timestamp": feed.time(), "_scope": feed.scope()})
        timed = timed.withColumn("ts_reliable", F.col("timestamp").isNotNull())
        recent = filter_since(timed, floors, scope_col="_scope").select(landed.columns)
    events = feed.events(recent, as_of, other, resumed)
    events = events.withColumn("scope", F.lit("") if source in LEDGERS else F.col("org"))
    events = filter_since(events, floors) if resumed else events
    # The batch gives the appended rows, the ids to compare and the next marks, so it is written before they are.
    batch = materialize(events.select(*STORED_COLUMNS), "batch")
    if source in SKIPPED:
        SKIPPED[source](recent).write.mode("overwrite").parquet(f"{out}/rejects/run={source}-{run_id}")
    appended = dedupe_events(batch, seen=_stored_ids(spark, out, source))
    next_marks = event_high_water(batch if feed.read is None else feed.read(recent), mine)
    return _publish(spark, out, run_id, source, appended, next_marks.drop("source"))


def archive_run(spark: SparkSession, trail: DataFrame, out: str, as_of, since=None,
                run_id: str | None = None) -> DataFrame:
    """One resumable run of the audit-trail archive; returns the rows it appended.

    Files are chosen by modification time alone, per account after its published file mark, so a late file is found
    in however old a day folder, and an account without a mark is read in full. Ids already written are dropped;
    the file mark, including files whose rows were all filtered out, is published after the write.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    file_marks = _marks_of(spark, out, "aws", "file_time")
    if file_marks is not None:
        file_marks = file_marks.select(F.col("scope").alias("account"), "mark_ts")
    days_from = since if since is not None else "0001-01-01T00:00:00Z"
    manifest = list_trail_files(trail, as_of=as_of, since=days_from, mark=file_marks)
    entries = read_trail_archive(trail, selected=select_trail_entries(trail, as_of=as_of, since=days_from,
                                                                      mark=file_marks))
    events = materialize(normalize_cloudtrail(entries, since=since, as_of=as_of).select(*STORED_COLUMNS), "batch")
    appended = dedupe_events(events, seen=_stored_ids(spark, out, "aws"))
    nxt = file_high_water(manifest, file_marks).select(F.col("account").alias("scope"), "mark_ts")
    return _publish(spark, out, run_id, "aws", appended, nxt, kind="file_time")


def office_audit_run(spark: SparkSession, folder: str, out: str, end: dt.date, as_of) -> DataFrame:
    """One run over the office audit blobs that were listed after those of the last run and before day ``end``.

    Blobs are read in order of their listing time and position, from where the last run stopped for their tenant and
    content type. Of records that share an id, the one whose blob is listed first stays, also across runs: a run appends a
    record unless the same or an earlier one is stored. The last blob read is published afterwards.
    """
    stream = [F.col("tenant_id").alias("scope"), F.col("content_type").alias("stream")]
    listing = table(spark, folder, "m365_blobs").where(F.col("content_type").isin(*AUDIT_CONTENT_TYPES))
    selected = listing.where(F.col("created") < F.lit(end).cast("timestamp")).withColumn("_place", F.struct("created", "seq"))
    marks = read_if_exists(spark, f"{out}/marks", MARKS_SCHEMA)
    if marks is not None:
        read = marks.where("source = 'm365' and read_to is not null").groupBy(
            F.col("scope").alias("tenant_id"), F.col("stream").alias("content_type")
        ).agg(F.max("read_to").alias("_read"))
        selected = selected.join(read, ["tenant_id", "content_type"], "left").where("_read is null or _place > _read").drop("_read")
    events = ingest.office_audit_events(spark, folder, selected, as_of)
    stored = stored_events(spark, out)
    if stored is not None:
        known = stored.where("source = 'm365'").groupBy("id").agg(F.min("place").alias("_known"))
        events = events.join(known, "id", "left").where("_known is null or place < _known").drop("_known")
    marks = selected.groupBy(*stream).agg(
        F.max_by("content_id", "seq").alias("mark_id"), F.max("seq").cast("long").alias("seq"), F.max("_place").alias("read_to")
    )
    return _publish(spark, out, uuid.uuid4().hex[:12], "m365", events.select(*STORED_COLUMNS, "place"), marks, "blob")


def office_audit_backfill(spark: SparkSession, folder: str, out: str | None = None, as_of=RUN_TIME,
                          blobs_per_run: int = 20_000) -> DataFrame:
    """Office audit events of every listed audit blob, by runs of whole days that carry their marks on.

    The feed's regular run only reaches back 24 hours. Days with few blobs share a run, as each run reads the table of
    records. A stopped backfill can be run again into the same ``out``: it goes on after the last finished run. ``as_of``
    fills in missing times.
    """
    out = out or run_folder(spark, "office_audit_backfill")
    listing = table(spark, folder, "m365_blobs").where(F.col("content_type").isin(*AUDIT_CONTENT_TYPES))
    held, ends = 0, []
    for day, blobs in listing.groupBy(utc_day(F.col("created")).alias("day")).count().orderBy("day").collect():
        if ends and held + blobs <= blobs_per_run:
            ends.pop()
        else:
            held = 0
        held += blobs
        ends.append(day + dt.timedelta(days=1))
    for end in ends or [dt.date(1970, 1, 1)]:
        office_audit_run(spark, folder, out, end, as_of)
    every = stored_events(spark, out).where("source = 'm365'")
    return keep_one(every, "id", [F.col("place")]).select(*ingest.EVENT_COLUMNS)


# How many feeds run at the same time: enough that one's tasks fill the cores that another leaves idle.
FEEDS_AT_ONCE = 4


def first_run(spark: SparkSession, folder: str, sources: tuple[str, ...], as_of=RUN_TIME,
              others: tuple[Callable[[str], DataFrame], ...] = ()) -> str:
    """A first resumable run of some feeds over everything landed; returns the output folder.

    ``others`` are further runs into that folder. Feeds share no events or marks, so several run at the same time. If one
    fails, so does this, once the rest are done; each publishes its own marks only after its events.
    """
    out = run_folder(spark, "first_run")

    def run(source: str) -> DataFrame:
        other = FEEDS[source].other
        return run_incremental(spark, source, table(spark, folder, FEEDS[source].table), out, as_of,
                               other=None if other is None else table(spark, folder, other))

    with ThreadPoolExecutor(FEEDS_AT_ONCE) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(job), out) for job in others]
        runs += [pool.submit(inheritable_thread_target(spark)(run), source) for source in sources]
    for done in runs:
        done.result()
    return out


POLLED = tuple(s for s in FEEDS if s != "aws")


def next_starting_points(spark: SparkSession, folder: str) -> DataFrame:
    """The marks of every feed after a complete first run, read back from its output folder."""
    out = first_run(spark, folder, POLLED, others=(
        lambda out: archive_run(spark, table(spark, folder, "trail_records"), out, as_of="9999-12-31T00:00:00Z"),
        lambda out: office_audit_run(spark, folder, out, dt.date(9999, 12, 31), RUN_TIME),
    ))
    return published_marks(spark, out)


def quiet_scopes(spark: SparkSession, folder: str, as_of=REPORT_TIME,
                 max_age: dt.timedelta = dt.timedelta(hours=3)) -> DataFrame:
    """Scopes whose latest reliable event lies more than ``max_age`` before ``as_of``, a sign that a feed has stopped."""
    marks = published_marks(spark, first_run(spark, folder, POLLED))
    lag = F.unix_micros(as_of_col(as_of)) - F.unix_micros("mark_ts")
    late = marks.where(F.col("kind") == "event_time").where(lag > int(max_age.total_seconds() * 1_000_000))
    return late.select("source", "scope", "mark_ts", F.floor(lag / 1_000_000).cast("long").alias("lag_seconds"))


def mercury_run(txns: DataFrame, accounts: DataFrame, since=None, mark=None) -> DataFrame:
    """Bank events after the resume floor: ``> mark`` unless ``since`` is strictly later (then ``>= since``)."""
    events = dedupe_events(normalize_mercury(txns, accounts))
    return _resume_filter(events, "mercury", since, mark)


def coinbase_run(txns: DataFrame, accounts: DataFrame, since=None, mark=None) -> DataFrame:
    """Wallet events after the resume floor (always strict); a first run reads only wallets with a balance."""
    wallets = select_wallets(accounts, has_floor=since is not None or mark is not None)
    events = dedupe_events(normalize_coinbase(txns, wallets))
    return _resume_filter(events, "coinbase", since, mark)


def _resume_filter(events: DataFrame, source: str, since, mark) -> DataFrame:
    if since is None and mark is None:
        return events
    spark = events.sparkSession
    m = None
    if mark is not None:
        m = spark.range(1).select(F.lit(source).alias("source"), F.lit(source).alias("scope"),
                                  as_of_col(mark).alias("mark_ts"))
    scopes = spark.range(1).select(F.lit(source).alias("source"), F.lit(source).alias("scope"))
    floors = resolve_floors(scopes, m, since)
    return filter_since(events.withColumn("_feed", F.lit(source)), floors, scope_col="_feed").drop("_feed")
