"""Per-feed ingest jobs over a folder of landed tables, and the unified event table.

Each job reads its landed tables, normalizes them with its feed's source module, keeps one row per event id and
returns the events. Jobs that publish progress write their events first (JSON lines in a new run folder) and only
then write the next marks next to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.functions.json import parse_object
from trailhead.operators.envelope import fail_when
from trailhead.operators.io import read_events, write_event_table, write_events
from trailhead.operators.marks import blob_high_water, event_high_water, file_high_water, select_new_blobs
from trailhead.operators.sets import keep_one, union_sources
from trailhead.plans.common import one_per_id, run_folder, run_time, table
from trailhead.plans.rejects import SKIPPED
from trailhead.sources.archive import list_trail_files, read_trail_archive
from trailhead.sources.azure import normalize_azure
from trailhead.sources.cloudtrail import normalize_cloudtrail, trail_log_entries
from trailhead.sources.cloudwatch import normalize_cloudwatch
from trailhead.sources.gcp import normalize_gcp
from trailhead.sources.github import normalize_github
from trailhead.sources.guardduty import normalize_guardduty
from trailhead.sources.ledger import normalize_coinbase, normalize_mercury, select_wallets
from trailhead.sources.m365 import AUDIT_CONTENT_TYPES, normalize_m365
from trailhead.sources.okta import OWN_RULE, OwnRule, normalize_okta
from trailhead.sources.registry import normalize_registry
from trailhead.sources.security_log import normalize_security_log
from trailhead.plans.sql_text import FINDING_VERSIONS_SQL, sql_string, sql_time

EVENT_COLUMNS = ["id", "source", "type", "actor", "timestamp", "org", "payload"]


def all_log_files(trail: DataFrame) -> DataFrame:
    """Every log file of the archive, whatever its day (a full backfill)."""
    return list_trail_files(trail, as_of="9999-12-31T00:00:00Z", since="0001-01-01T00:00:00Z")


def cloudtrail_events(spark: SparkSession, folder: str, since=None, as_of=None, manifest=None,
                      dedupe: bool = True) -> DataFrame:
    """Archive events (with bookkeeping columns) of the manifest's files (all log files by default), one per id
    unless ``dedupe`` is off."""
    trail = table(spark, folder, "trail_records")
    if manifest is None:
        # A full backfill needs no manifest join: the path filter reaches the scan, and copies of a file landed
        # twice collapse in the dedupe by event id, so the archive is shuffled once, not twice.
        entries = trail_log_entries(trail, dedupe=False)
    else:
        entries = read_trail_archive(trail, manifest)
    return _maybe_one(normalize_cloudtrail(entries, since=since, as_of=as_of), dedupe)


def _maybe_one(events: DataFrame, dedupe: bool) -> DataFrame:
    return one_per_id(events) if dedupe else events


def publish_run(spark: SparkSession, job: str, events: DataFrame, marks: DataFrame | None = None,
                extra_cols=()) -> tuple[DataFrame, str]:
    """Write a run: events (Parquet with bookkeeping), their JSON lines, then the marks, in that order.

    Returns the written events read back, which cuts the lineage of the computation, and the run folder.
    """
    out = run_folder(spark, job)
    events.write.mode("error").parquet(f"{out}/events")
    written = spark.read.parquet(f"{out}/events")
    write_events(written, f"{out}/lines")
    if marks is not None:
        marks.write.mode("error").parquet(f"{out}/marks")
    return written, out


def cloudtrail_archive_ingest(spark: SparkSession, folder: str, since=None, as_of=None,
                              previous_marks: DataFrame | None = None) -> DataFrame:
    """Audit-trail archive to canonical events, one per distinct event id, written as event lines.

    Digest and insight files are skipped by path; an unreadable entry fails the run; credentials are redacted
    before anything is written; the next file mark per account is published after the write.
    """
    trail = table(spark, folder, "trail_records")
    events = cloudtrail_events(spark, folder, since=since, as_of=as_of)
    marks = file_high_water(all_log_files(trail), previous_marks)
    written, _ = publish_run(spark, "cloudtrail_archive", events.select(*EVENT_COLUMNS), marks)
    return written.select(*EVENT_COLUMNS)


def azure_events(spark: SparkSession, folder: str, since=None, as_of=None, dedupe: bool = True) -> DataFrame:
    as_of = run_time(spark, folder, as_of, "azure_activity")
    return _maybe_one(normalize_azure(table(spark, folder, "azure_activity"), as_of=as_of, since=since), dedupe)


def azure_activity_ingest(spark: SparkSession, folder: str, since=None, as_of=None) -> DataFrame:
    """Activity log entries of all subscriptions to canonical events; publishes the next mark per subscription."""
    events = azure_events(spark, folder, since, as_of)
    written, out = publish_run(spark, "azure_activity", events)
    marks = event_high_water(written)
    marks.write.mode("error").parquet(f"{out}/marks")
    return written.select(*EVENT_COLUMNS, "ordinal")


def gcp_events(spark: SparkSession, folder: str, since=None, as_of=None, dedupe: bool = True) -> DataFrame:
    as_of = run_time(spark, folder, as_of, "gcp_entries")
    return _maybe_one(normalize_gcp(table(spark, folder, "gcp_entries"), as_of=as_of, since=since), dedupe)


def gcp_audit_ingest(spark: SparkSession, folder: str, since=None, as_of=None) -> DataFrame:
    """Admin-activity and data-access audit entries to events, with a second event for privileged bindings."""
    return gcp_events(spark, folder, since, as_of).select(*EVENT_COLUMNS, "ordinal")


def m365_records_of(spark: SparkSession, folder: str, selected: DataFrame) -> DataFrame:
    """Records of the selected blobs, each once, with the blob's listing time as ``ingested_at``.

    The selected listing is reduced to one row per blob (a blob may be listed twice) before the join, and copies of a
    record are dropped after it, so only records of selected blobs are shuffled. A record that is not a JSON object
    fails the run.
    """
    blobs = selected.groupBy("tenant_id", "content_id").agg(
        F.min("created").alias("ingested_at"), F.min("seq").cast("long").alias("seq")
    )
    records = table(spark, folder, "m365_records").join(blobs, ["tenant_id", "content_id"])
    unread = parse_object(F.col("record")).isNull()
    checked = fail_when(unread, "office audit record is not a JSON object", F.col("record"))
    return records.dropDuplicates(["tenant_id", "content_id", "pos"]).withColumn("record", checked)


def office_audit_events(spark: SparkSession, folder: str, selected: DataFrame, as_of, landed: bool = False) -> DataFrame:
    """Events of the selected blobs, one per id: of the blob listed first (``place`` is the listing position).

    With ``landed``, each has its record as it landed (``landed_record``), credentials included.
    """
    records = m365_records_of(spark, folder, selected).withColumn("landed_record", F.col("record"))
    events = normalize_m365(records, as_of=as_of, keep=["landed_record"] if landed else [])
    placed = events.withColumn("place", F.array("seq", F.col("pos").cast("long")))
    return keep_one(placed, "id", [F.col("place")])


def m365_events(spark: SparkSession, folder: str, since=None, as_of=None, marks: DataFrame | None = None,
                dedupe: bool = True):
    """(events, selected blobs) of one office-audit run."""
    as_of = run_time(spark, folder, as_of, "m365_blobs")
    listing = table(spark, folder, "m365_blobs")
    selected = select_new_blobs(listing, marks, as_of=as_of, since=since, content_types=AUDIT_CONTENT_TYPES)
    events = _maybe_one(normalize_m365(m365_records_of(spark, folder, selected), as_of=as_of), dedupe)
    return events, selected


def m365_audit_ingest(spark: SparkSession, folder: str, since=None, as_of=None,
                      marks: DataFrame | None = None) -> DataFrame:
    """Office audit records of newly listed blobs to events; publishes the last blob read per content type."""
    events, selected = m365_events(spark, folder, since, as_of, marks)
    next_marks = blob_high_water(selected, marks)
    written, _ = publish_run(spark, "m365_audit", events, next_marks)
    return written.select(*EVENT_COLUMNS)


def okta_events(spark: SparkSession, folder: str, since=None, as_of=None, dedupe: bool = True) -> DataFrame:
    as_of = run_time(spark, folder, as_of, "okta_logs")
    return _maybe_one(normalize_okta(table(spark, folder, "okta_logs"), as_of=as_of, since=since), dedupe)


def okta_log_ingest(spark: SparkSession, folder: str, since=None, as_of=None) -> DataFrame:
    """Identity provider system log records to canonical events."""
    return okta_events(spark, folder, since, as_of).select(*EVENT_COLUMNS)


# Successful sign-ons and push responses count as failures by the built-in rules; policy updates as disabled MFA.
SIGN_ON_RULES = (
    OwnRule("user.authentication.sso", "SUCCESS", "login_success"),
    OwnRule("user.authentication.verify_push_response", "SUCCESS", "login_success"),
    OwnRule("policy.lifecycle.update", "", "setting_update"),
)


def own_rules_ingest(spark: SparkSession, folder: str, rules: tuple[OwnRule, ...] = SIGN_ON_RULES,
                     as_of="2024-04-01T00:00:00Z") -> DataFrame:
    """Identity provider events by an organization's own mapping rules where they match, else by the built-in ones.

    ``own_rule`` tells which decided. A rule changes an event's type and payload, never its id, actor, org or time.
    """
    events = one_per_id(normalize_okta(table(spark, folder, "okta_logs"), as_of=as_of, own_rules=tuple(rules)))
    return events.select("id", "type", "actor", "org", "timestamp", F.col("rule_id").startswith(OWN_RULE).alias("own_rule"))


def github_events(spark: SparkSession, folder: str, since=None, as_of=None, dedupe: bool = True) -> DataFrame:
    as_of = run_time(spark, folder, as_of, "github_audit")
    entries = table(spark, folder, "github_audit").withColumnRenamed("landed_at", "ingested_at")
    return _maybe_one(normalize_github(entries, F.col("org"), as_of, since), dedupe)


def github_feed_ingest(spark: SparkSession, folder: str, since=None, as_of="2024-04-01T00:00:00Z") -> DataFrame:
    """Code-hosting audit entries of all organizations to events; publishes the next mark per organization.

    ``as_of`` stands in for missing times.
    """
    written, out = publish_run(spark, "github_audit", github_events(spark, folder, since, as_of))
    event_high_water(written).write.mode("error").parquet(f"{out}/marks")
    return written.select(*EVENT_COLUMNS)


def cloudwatch_events(spark: SparkSession, folder: str, as_of=None, dedupe: bool = True) -> DataFrame:
    as_of = run_time(spark, folder, as_of, "alarm_history")
    history = table(spark, folder, "alarm_history")
    alarms = table(spark, folder, "alarm_defs")
    return _maybe_one(normalize_cloudwatch(history, alarms, as_of=as_of), dedupe)


def cloudwatch_alarm_ingest(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Alarm state transitions to alert events enriched with the alarm's namespace and metric."""
    return cloudwatch_events(spark, folder, as_of).select(
        "id", "org", "alarm_name", "timestamp", "namespace", "metric_name", "old_state", "new_state", "reason",
        "severity",
    )


def guardduty_events(spark: SparkSession, folder: str, as_of=None, keep: str = "first", dedupe: bool = True) -> DataFrame:
    as_of = run_time(spark, folder, as_of, "guardduty_findings")
    events = normalize_guardduty(table(spark, folder, "guardduty_findings"), as_of=as_of)
    return one_per_id(events, keep=keep) if dedupe else events


def guardduty_finding_ingest(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Threat findings to alert events with severity bands, keeping each finding's earliest landed version."""
    return guardduty_events(spark, folder, as_of).select(
        "id", "org", "actor", "timestamp", "finding_type", "severity", "severity_label", "archived", "count"
    )


def security_events(spark: SparkSession, folder: str, since=None, dedupe: bool = True) -> DataFrame:
    return _maybe_one(normalize_security_log(table(spark, folder, "workspace_pages"), since=since), dedupe)


def security_log_ingest(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """Application authorization decisions from workspace pages to events; routine decisions dropped."""
    return security_events(spark, folder, since).select(
        "id", "org", "actor", "timestamp", "type", "decision", "ordinal"
    )


def registry_events(spark: SparkSession, folder: str, since=None, dedupe: bool = True) -> DataFrame:
    return _maybe_one(normalize_registry(table(spark, folder, "workspace_pages"), since=since), dedupe)


def registry_ingest(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """Container image pushes and deletes to supply-chain events."""
    return registry_events(spark, folder, since).select(
        "id", "org", "actor", "timestamp", "action", "package", "new_version", "actual_hash", "registry", "direct"
    )


def mercury_events(spark: SparkSession, folder: str, keep: str = "first", dedupe: bool = True) -> DataFrame:
    txns = table(spark, folder, "ledger_txns")
    accounts = table(spark, folder, "ledger_accounts")
    events = normalize_mercury(txns, accounts)
    return one_per_id(events, keep=keep) if dedupe else events


def coinbase_events(spark: SparkSession, folder: str, wallets: DataFrame | None = None,
                    dedupe: bool = True) -> DataFrame:
    """Wallet events of ``wallets`` (every listed wallet by default)."""
    txns = table(spark, folder, "ledger_txns")
    if wallets is None:
        wallets = select_wallets(table(spark, folder, "ledger_accounts"), has_floor=True)
    return _maybe_one(normalize_coinbase(txns, wallets), dedupe)


def mercury_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bank transactions of listed accounts to ledger events; rows without a time go to a rejects table.

    A transaction seen pending and later posted keeps one id; the earliest landed version is kept.
    """
    rejects = SKIPPED["mercury"](table(spark, folder, "ledger_txns"))
    rejects.write.mode("error").parquet(f"{run_folder(spark, 'mercury')}/rejects")
    return mercury_events(spark, folder).select(
        "id", "org", "actor", "timestamp", "amount", "direction", "status", "kind"
    )


def coinbase_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Wallet transactions of listed wallets to ledger events with the counterparty or destination as actor."""
    return coinbase_events(spark, folder).select(
        "id", "org", "actor", "timestamp", "tx_type", "amount", "currency", "native_amount", "status"
    )


def feed_events(spark: SparkSession, folder: str, as_of=None, dedupe: bool = True,
                all_blobs: bool = False) -> list[DataFrame]:
    """Every feed's events (envelope plus bookkeeping), one DataFrame per feed, each one per id unless ``dedupe``
    is off. Office audit events are those of the last day's blobs, or of every listed one with ``all_blobs``."""
    as_of = run_time(
        spark, folder, as_of, "trail_records", "azure_activity", "gcp_entries", "m365_blobs", "okta_logs",
        "guardduty_findings", "alarm_history", "workspace_pages", "ledger_txns",
    )
    d = dedupe
    if all_blobs:
        listed = table(spark, folder, "m365_blobs").where(F.col("content_type").isin(*AUDIT_CONTENT_TYPES))
        office = office_audit_events(spark, folder, listed, as_of)
    else:
        office = m365_events(spark, folder, as_of=as_of, dedupe=d)[0]
    return [
        cloudtrail_events(spark, folder, as_of=as_of, dedupe=d),
        azure_events(spark, folder, as_of=as_of, dedupe=d),
        gcp_events(spark, folder, as_of=as_of, dedupe=d),
        office,
        okta_events(spark, folder, as_of=as_of, dedupe=d),
        guardduty_events(spark, folder, as_of=as_of, dedupe=d),
        cloudwatch_events(spark, folder, as_of=as_of, dedupe=d),
        security_events(spark, folder, dedupe=d),
        registry_events(spark, folder, dedupe=d),
        mercury_events(spark, folder, dedupe=d),
        coinbase_events(spark, folder, dedupe=d),
    ]


def unified_events(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Bag union of every feed's events by column name, then one row per id (the first arrival).

    Ids carry their feed's prefix in the hashed seed, so one dedupe over the union picks the same rows as a
    dedupe per feed followed by one over the union, with one shuffle instead of twelve.
    """
    frames = [f.select(*EVENT_COLUMNS, "ingested_at") for f in feed_events(spark, folder, as_of, dedupe=False)]
    return one_per_id(union_sources(*frames)).select(*EVENT_COLUMNS)


def unified_event_table(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One event table from every feed, written as Parquet partitioned by source and event day."""
    out = run_folder(spark, "unified_events")
    write_event_table(unified_events(spark, folder, as_of), f"{out}/events", mode="error")
    return spark.read.parquet(f"{out}/events").select(*EVENT_COLUMNS)


def events_jsonl_roundtrip(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Identity provider events written as JSON lines with exactly seven fields, then read back."""
    out = run_folder(spark, "events_jsonl")
    write_events(okta_events(spark, folder, as_of=as_of), f"{out}/lines")
    return read_events(spark, f"{out}/lines")


# DuckDB statements of this module's results, used by the tests.
FINDING_EVENTS_SQL = f"""
SELECT id, v.org AS org, v.actor AS actor, v.timestamp AS timestamp, v.finding_type AS finding_type,
       v.severity AS severity,
       CASE WHEN v.severity >= 7 THEN 'high' WHEN v.severity >= 4 THEN 'medium'
            WHEN v.severity IS NOT NULL THEN 'low' END AS severity_label,
       v.archived AS archived, v.count AS count
FROM (SELECT id, arg_min(v, (landed_at, timestamp)) AS v FROM ({FINDING_VERSIONS_SQL}) v GROUP BY id)
"""

BANK_EVENTS_SQL = f"""
WITH accounts AS (SELECT account_id FROM ledger_accounts WHERE source = 'mercury'),
txns AS (
  SELECT t.account_id, t.landed_at, t.record,
         {sql_string('t.record', '$.id')} AS tx_id,
         coalesce({sql_time(sql_string('t.record', '$.postedAt'))}, {sql_time(sql_string('t.record', '$.createdAt'))}) AS ts,
         CASE WHEN json_type(t.record, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(t.record, '$.amount') AS DOUBLE) ELSE 0.0 END AS amount,
         coalesce({sql_string('t.record', '$.counterpartyName')}, '') AS actor,
         {sql_string('t.record', '$.status')} AS status, {sql_string('t.record', '$.kind')} AS kind
  FROM ledger_txns t JOIN accounts a ON t.account_id = a.account_id
  WHERE t.source = 'mercury' AND json_valid(t.record) AND starts_with(ltrim(t.record), '{{')
), ided AS (
  SELECT *, sha256(CASE WHEN coalesce(tx_id, '') <> '' THEN 'mercury:' || tx_id
                        ELSE 'mercury:' || account_id || ':' || record END) AS id
  FROM txns WHERE ts IS NOT NULL
)
SELECT id, v.org AS org, v.actor AS actor, v.timestamp AS timestamp, v.amount AS amount,
       CASE WHEN v.amount < 0 THEN 'outgoing' ELSE 'incoming' END AS direction, v.status AS status, v.kind AS kind
FROM (SELECT id, arg_min(struct_pack(org := account_id, actor := actor, timestamp := ts, amount := amount,
                                     status := status, kind := kind), (landed_at, ts, actor, account_id)) AS v
      FROM ided GROUP BY id)
"""

WALLET_EVENTS_SQL = f"""
WITH wallets AS (
  SELECT account_id, coalesce({sql_string('record', '$.currency')}, {sql_string('record', '$.currency.code')}) AS currency
  FROM ledger_accounts WHERE source = 'coinbase' AND coalesce({sql_string('record', '$.id')}, '') <> ''
), txns AS (
  SELECT t.account_id, t.landed_at, t.record, w.currency AS wallet_currency,
         {sql_string('t.record', '$.id')} AS tx_id, {sql_string('t.record', '$.type')} AS tx_type,
         {sql_string('t.record', '$.status')} AS status,
         {sql_string('t.record', '$.amount.amount')} AS amount, {sql_string('t.record', '$.amount.currency')} AS currency,
         {sql_string('t.record', '$.native_amount.amount')} AS native_amount,
         {sql_time(sql_string('t.record', '$.created_at'))} AS ts,
         nullif({sql_string('t.record', '$.to.address')}, '') AS to_address,
         nullif({sql_string('t.record', '$.to.resource')}, '') AS to_resource,
         nullif({sql_string('t.record', '$.details.subtitle')}, '') AS subtitle,
         nullif({sql_string('t.record', '$.from.id')}, '') AS from_id,
         nullif({sql_string('t.record', '$.from.resource')}, '') AS from_resource
  FROM ledger_txns t JOIN wallets w ON t.account_id = w.account_id
  WHERE t.source = 'coinbase' AND json_valid(t.record) AND starts_with(ltrim(t.record), '{{')
), ided AS (
  SELECT *,
         sha256(CASE WHEN coalesce(tx_id, '') <> '' THEN 'coinbase:' || tx_id
                     ELSE 'coinbase:' || account_id || ':' || coalesce(tx_type, '') || ':' || record END) AS id,
         coalesce(CASE WHEN tx_type = 'send' THEN coalesce(to_address, to_resource) END,
                  subtitle, from_id, from_resource, 'coinbase:' || coalesce(wallet_currency, '')) AS actor
  FROM txns WHERE ts IS NOT NULL
)
SELECT id, v.org AS org, v.actor AS actor, v.timestamp AS timestamp, v.tx_type AS tx_type, v.amount AS amount,
       v.currency AS currency, v.native_amount AS native_amount, v.status AS status
FROM (SELECT id, arg_min(struct_pack(org := account_id, actor := actor, timestamp := ts, tx_type := tx_type,
                                     amount := amount, currency := currency, native_amount := native_amount,
                                     status := status), (landed_at, ts, actor, account_id)) AS v
      FROM ided GROUP BY id)
"""
