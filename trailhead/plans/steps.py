"""Jobs that expose one pipeline step over the landed tables: listing, binding, filtering, time stamping, actor
resolution, ids, redaction, classification and fan-out.

They are the building blocks of the ingest jobs, run on their own for inspection and checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.time import parse_rfc3339, parse_rfc3339_or_zoneless
from trailhead.operators import filters as FL
from trailhead.operators.classify import classify
from trailhead.operators.envelope import event_id, seed_or, seed_text
from trailhead.operators.marks import select_new_blobs as pick_blobs
from trailhead.operators.redact import redact_column
from trailhead.operators.tabular import read_query_tables as bind
from trailhead.operators.sets import union_sources
from trailhead.plans.common import run_folder, run_time, table
from trailhead.plans.rejects import SKIPPED
from trailhead.sources import azure as AZ
from trailhead.sources import gcp as GC
from trailhead.sources import okta as OK
from trailhead.sources import security_log as SL
from trailhead.sources.archive import list_trail_files as list_files
from trailhead.sources.archive import read_trail_archive as read_archive
from trailhead.sources.archive import select_trail_entries
from trailhead.sources.cloudtrail import actor_of, path_account, trail_log_entries
from trailhead.sources.ledger import select_wallets as pick_wallets
from trailhead.sources.m365 import AUDIT_CONTENT_TYPES
from trailhead.sources.registry import REGISTRY_OPTIONAL, REGISTRY_REQUIRED, registry_rows
from trailhead.plans.sql_text import (
    BLOB_WINDOW_SQL,
    LISTED_ACCOUNTS_SQL,
    TRAIL_LOG_REGEX,
    sql_string,
    sql_time,
    time_counts_sql,
)


def list_trail_files(spark: SparkSession, folder: str, since=None, mark=None, as_of=None) -> DataFrame:
    """Manifest of archive log files to read: account, region, day and modification time.

    Day folders are listed from ``since``, else from the day of ``mark``, else from ``as_of``'s own day as a first
    scheduled run does, up to ``as_of``.
    """
    trail = table(spark, folder, "trail_records")
    as_of = run_time(spark, folder, as_of, "trail_records")
    return list_files(trail, as_of=as_of, since=since, mark=mark).select(
        "path", "account", "region", "day", "file_modified"
    )


def read_trail_archive(spark: SparkSession, folder: str, since=None, mark=None, as_of=None) -> DataFrame:
    """One row per entry of each archive log file that ``list_trail_files`` lists, with the account taken from the path."""
    trail = table(spark, folder, "trail_records")
    as_of = run_time(spark, folder, as_of, "trail_records")
    selected = select_trail_entries(trail, as_of=as_of, since=since, mark=mark)
    return read_archive(trail, since=since, selected=selected).select(
        "path", "pos", "account", "event_id", "event_time", "record"
    )


def resolve_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Each audit-trail log entry attributed to a principal (actor) and a tenant (org)."""
    entries = trail_log_entries(table(spark, folder, "trail_records"), dedupe=False)
    v = J.parse_object(F.col("record"))
    ui = J.jobj(v, "userIdentity")
    actor = actor_of(J.jstr(ui, "userName"), J.jstr(ui, "arn"), J.jstr(ui, "principalId"), J.jstr(ui, "type"))
    org = F.coalesce(F.nullif(J.jstr(v, "recipientAccountId"), F.lit("")), path_account(F.col("path")))
    # Copies go last, so that only these short columns are shuffled, not whole records.
    return entries.select("path", "pos", actor.alias("actor"), org.alias("org")).dropDuplicates(["path", "pos"])


def assign_event_ids(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Replay-stable ids of identity-provider and cloud-audit events: the seed, its ordinal and the SHA-256 id."""
    okta = OK.stage_okta(table(spark, folder, "okta_logs"))
    org = F.col("org_domain")
    okta_seed = seed_or("okta:uuid:", F.col("o_uuid"), seed_text("okta:", org, ":", F.col("o_op"), ":", F.col("record")))
    a = okta.select(F.lit("okta").alias("source"), okta_seed.alias("seed"), F.lit(0).alias("ordinal"))
    gcp = GC.stage_gcp(table(spark, folder, "gcp_entries"))
    gcp = gcp.where(GC.in_scope(F.col("g_log")))
    classified = classify(gcp, GC.rules(), GC.default_emit())
    porg = F.col("project_id")
    gseed = seed_or("gcp:insertid:", F.col("g_insert"), seed_text("gcp:", porg, ":", F.col("g_log"), ":", F.col("entry")))
    b = classified.select(
        F.lit("gcp").alias("source"), gseed.alias("seed"),
        F.posexplode_outer("results").alias("ordinal", "_r"),
    ).where(F.col("ordinal").isNotNull()).select("source", "seed", F.col("ordinal").cast("int").alias("ordinal"))
    both = a.unionByName(b).dropDuplicates(["source", "seed", "ordinal"])
    return both.select("source", "seed", "ordinal", event_id(F.col("seed"), F.col("ordinal")).alias("id"))


def redact_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of five feeds with credentials scrubbed at any depth, and the number of values replaced.

    The locator is the scope followed by the vendor's record id where the feed has one (the path and position for
    the archive, the blob and position for office audit records).
    """
    def scrub(name: str, source: str, text: str, locator) -> DataFrame:
        red = redact_column(F.col(text))
        return table(spark, folder, name).select(
            F.lit(source).alias("source"), locator.alias("locator"),
            red["text"].alias("record"), red["hits"].alias("hits"),
        )

    return (
        scrub("trail_records", "aws", "record", F.concat_ws(":", "path", F.col("pos").cast("string")))
        .unionByName(scrub("azure_activity", "azure", "record",
                           F.concat_ws(":", "subscription_id", F.get_json_object("record", "$.id"))))
        .unionByName(scrub("gcp_entries", "gcp", "entry",
                           F.concat_ws(":", "project_id", F.get_json_object("entry", "$.insertId"))))
        .unionByName(scrub("m365_records", "m365", "record",
                           F.concat_ws(":", "content_id", F.col("pos").cast("string"))))
        .unionByName(scrub("guardduty_findings", "guardduty", "finding",
                           F.concat_ws(":", "detector_id", F.get_json_object("finding", "$.Id"))))
    )


def classify_records(spark: SparkSession, folder: str) -> DataFrame:
    """Activity log entries labelled with the first matching rule and its type, counted per subscription."""
    classified = AZ.classify_azure(table(spark, folder, "azure_activity"))
    first_type = F.coalesce(F.try_element_at(F.col("results"), F.lit(1))["type"], F.lit("cloud_other"))
    return classified.select("subscription_id", "rule_id", first_type.alias("type")).groupBy(
        "subscription_id", "rule_id", "type"
    ).agg(F.count(F.lit(1)).alias("n"))


def fan_out_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct records of each feed yield no, one or two events."""
    gcp_rows = table(spark, folder, "gcp_entries").dropDuplicates(["project_id", "entry"])
    gcp = GC.stage_gcp(gcp_rows).where(GC.in_scope(F.col("g_log")))
    g = classify(gcp, GC.rules(), GC.default_emit()).select(F.lit("gcp").alias("feed"), F.size("results").alias("k"))
    az_rows = table(spark, folder, "azure_activity").dropDuplicates(["subscription_id", "record"])
    z = AZ.classify_azure(az_rows).select(F.lit("azure").alias("feed"), F.size("results").alias("k"))
    lines = SL.decision_lines(table(spark, folder, "workspace_pages")).where(F.col("_ts").isNotNull())
    lines = lines.dropDuplicates(["workspace", "TimeGenerated", "Log_s"])
    s = classify(lines, SL.rules(), SL.default_emit()).select(
        F.lit("loganalytics").alias("feed"), F.size("results").alias("k")
    )
    return g.unionByName(z).unionByName(s).groupBy("feed", F.col("k").cast("int").alias("events_per_record")).agg(
        F.count(F.lit(1)).alias("records")
    )


def stamp_event_time(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per feed and scope: rows with a reliable time, rows without, and the latest reliable time."""
    def parsed(name: str, scope: str, text: str, path: str, zoneless: bool = False) -> DataFrame:
        v = J.parse_object(F.col(text))
        t = J.jstr(v, path)
        ts = parse_rfc3339_or_zoneless(t) if zoneless else parse_rfc3339(t)
        return table(spark, folder, name).select(F.col(scope).alias("scope"), ts.alias("_ts"))

    frames = {
        "okta": parsed("okta_logs", "org_domain", "record", "published"),
        "m365": parsed("m365_records", "tenant_id", "record", "CreationTime", zoneless=True),
        "azure": parsed("azure_activity", "subscription_id", "record", "eventTimestamp"),
        "gcp": parsed("gcp_entries", "project_id", "entry", "timestamp"),
    }
    out = None
    for feed, df in frames.items():
        agg = df.groupBy("scope").agg(
            F.count("_ts").alias("reliable"),
            F.sum(F.when(F.col("_ts").isNull(), 1).otherwise(0)).cast("bigint").alias("unreliable"),
            F.max("_ts").alias("max_ts"),
        ).select(F.lit(feed).alias("feed"), "scope", "reliable", "unreliable", "max_ts")
        out = agg if out is None else out.unionByName(agg)
    return out


def filter_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and scope, how many landed rows belong to the record families the feed ingests."""
    gcp = table(spark, folder, "gcp_entries")
    g = gcp.where(GC.in_scope(J.jstr(J.parse_object(F.col("entry")), "logName"))).select(
        F.lit("gcp").alias("feed"), F.col("project_id").alias("scope")
    )
    hist = table(spark, folder, "alarm_history")
    h = hist.where(J.jstr(J.parse_object(F.col("item")), "HistoryItemType") == F.lit("StateUpdate")).select(
        F.lit("cloudwatch").alias("feed"), F.col("region").alias("scope")
    )
    reg = registry_rows(table(spark, folder, "workspace_pages"))
    r = FL.filter_scope(reg, "acrpush").select(F.lit("acrpush").alias("feed"), F.col("workspace").alias("scope"))
    blobs = FL.filter_scope(table(spark, folder, "m365_blobs"), "m365").select(
        F.lit("m365").alias("feed"), F.col("tenant_id").alias("scope")
    )
    return g.unionByName(h).unionByName(r).unionByName(blobs).groupBy("feed", "scope").agg(
        F.count(F.lit(1)).alias("kept")
    )


def extract_security_lines(spark: SparkSession, folder: str, app: str = SL.DEFAULT_APP) -> DataFrame:
    """One app's authorization decision lines from the console rows of security-log pages."""
    lines = SL.extract_security_lines(SL.security_rows(table(spark, folder, "workspace_pages")), app)
    return lines.select(
        "page_id", "row", F.col("TimeGenerated").alias("time_generated"), "decision", "pubkey", "remote", "detail"
    )


def read_query_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Positional rows of every workspace result page bound to named columns (per kind's required columns)."""
    pages = table(spark, folder, "workspace_pages")
    wanted = ("TimeGenerated", "OperationName", "Repository", "Tag", "Digest", "Identity")
    reg = bind(pages.where(F.col("kind") == "registry"), REGISTRY_REQUIRED, REGISTRY_OPTIONAL)
    sec = bind(pages.where(F.col("kind") == "security_log"), SL.SECURITY_COLUMNS,
               [c for c in wanted if c not in SL.SECURITY_COLUMNS])
    cols = ["page_id", "row", *wanted]
    return reg.select(*cols).unionByName(sec.select(*cols))


def split_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Reject rows of the feeds whose policy skips records without a parseable time; written to their own table."""
    landed = {"mercury": "ledger_txns", "coinbase": "ledger_txns", "loganalytics": "workspace_pages", "acrpush": "workspace_pages"}
    rejects = union_sources(*[SKIPPED[source](table(spark, folder, name)) for source, name in landed.items()])
    out = run_folder(spark, "rejects")
    rejects.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def select_wallets(spark: SparkSession, folder: str, has_floor: bool = False) -> DataFrame:
    """Wallets to read: non-empty parseable balances on a first run, all wallets on resume."""
    return pick_wallets(table(spark, folder, "ledger_accounts"), has_floor=has_floor)


def select_new_blobs(spark: SparkSession, folder: str, marks: DataFrame | None = None, since=None,
                     as_of=None) -> DataFrame:
    """Office audit blobs listed after the stored one per tenant and content type, within the 24-hour window."""
    as_of = run_time(spark, folder, as_of, "m365_blobs")
    listing = table(spark, folder, "m365_blobs")
    return pick_blobs(listing, marks, as_of=as_of, since=since, content_types=AUDIT_CONTENT_TYPES).select(
        "seq", "tenant_id", "content_type", "content_id"
    )


def join_blob_records(spark: SparkSession, folder: str, marks: DataFrame | None = None, since=None,
                      as_of=None) -> DataFrame:
    """Office audit records of the blobs selected for a run, each record once."""
    selected = select_new_blobs(spark, folder, marks, since, as_of).select("tenant_id", "content_id")
    records = table(spark, folder, "m365_records").select("tenant_id", "content_id", "pos")
    return records.join(selected, ["tenant_id", "content_id"], "left_semi").dropDuplicates(["content_id", "pos"])


def blob_high_water(spark: SparkSession, folder: str, marks: DataFrame | None = None, since=None,
                    as_of=None) -> DataFrame:
    """Next office audit mark per tenant and content type after a run over the selected blobs."""
    from trailhead.operators.marks import blob_high_water as next_marks

    as_of = run_time(spark, folder, as_of, "m365_blobs")
    listing = table(spark, folder, "m365_blobs")
    selected = pick_blobs(listing, marks, as_of=as_of, since=since, content_types=AUDIT_CONTENT_TYPES)
    return next_marks(selected, marks)


# DuckDB statements of this module's results, used by the tests.
FUNDED_WALLETS_SQL = f"""
WITH accounts AS ({LISTED_ACCOUNTS_SQL})
SELECT account_id, currency FROM accounts
WHERE source = 'coinbase' AND TRY_CAST(balance AS DOUBLE) IS NOT NULL AND TRY_CAST(balance AS DOUBLE) <> 0
"""

TRAIL_ACTORS_SQL = f"""
WITH e AS (
  SELECT path, pos, arg_min(record, file_modified) AS record FROM trail_records
  WHERE regexp_matches(path, '{TRAIL_LOG_REGEX}') GROUP BY path, pos
), f AS (
  SELECT path, pos,
         nullif({sql_string('record', '$.userIdentity.userName')}, '') AS u,
         nullif(regexp_extract({sql_string('record', '$.userIdentity.arn')}, '[^/]*$'), '') AS a,
         nullif({sql_string('record', '$.userIdentity.principalId')}, '') AS p,
         nullif({sql_string('record', '$.userIdentity.type')}, '') AS t,
         nullif({sql_string('record', '$.recipientAccountId')}, '') AS r,
         regexp_extract(path, '{TRAIL_LOG_REGEX}', 2) AS account
  FROM e
)
SELECT path, pos, coalesce(u, a, p, t, '') AS actor, coalesce(r, account) AS org FROM f
"""

TRAIL_FILES_SQL = f"""
SELECT path,
       regexp_extract(path, '{TRAIL_LOG_REGEX}', 2) AS account,
       regexp_extract(path, '{TRAIL_LOG_REGEX}', 3) AS region,
       CAST(regexp_extract(path, '{TRAIL_LOG_REGEX}', 4) || '-' || regexp_extract(path, '{TRAIL_LOG_REGEX}', 5)
            || '-' || regexp_extract(path, '{TRAIL_LOG_REGEX}', 6) AS DATE) AS day,
       max(file_modified) AS file_modified
FROM trail_records WHERE regexp_matches(path, '{TRAIL_LOG_REGEX}')
GROUP BY path
"""

TRAIL_ENTRIES_SQL = f"""
SELECT path, pos, regexp_extract(path, '{TRAIL_LOG_REGEX}', 2) AS account,
       {sql_string('record', '$.eventID')} AS event_id, {sql_string('record', '$.eventTime')} AS event_time, record
FROM (SELECT path, pos, arg_min(record, file_modified) AS record FROM trail_records
      WHERE regexp_matches(path, '{TRAIL_LOG_REGEX}') GROUP BY path, pos)
"""

NEW_BLOBS_SQL = f"SELECT seq, tenant_id, content_type, content_id FROM ({BLOB_WINDOW_SQL})"

BLOB_RECORDS_SQL = f"""
SELECT DISTINCT r.tenant_id, r.content_id, r.pos FROM m365_records r
WHERE EXISTS (SELECT 1 FROM ({BLOB_WINDOW_SQL}) b WHERE b.tenant_id = r.tenant_id AND b.content_id = r.content_id)
"""

NEXT_BLOB_MARKS_SQL = f"""
SELECT tenant_id, content_type, arg_max(content_id, seq) AS content_id FROM ({BLOB_WINDOW_SQL}) GROUP BY ALL
"""

EVENT_TIME_STAMPS_SQL = " UNION ALL ".join([
    time_counts_sql("okta", "okta_logs", "org_domain", "record", "$.published"),
    time_counts_sql("m365", "m365_records", "tenant_id", "record", "$.CreationTime", zoneless=True),
    time_counts_sql("azure", "azure_activity", "subscription_id", "record", "$.eventTimestamp"),
    time_counts_sql("gcp", "gcp_entries", "project_id", "entry", "$.timestamp"),
])
