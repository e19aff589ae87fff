"""Resume marks: floors from stored marks, next marks after a run, and the office-audit blob window.

Marks are small tables (one row per source and scope, or per tenant and content type). They are combined with the
data by equi-joins that Spark broadcasts when the mark table is small and shuffles otherwise; no mark is ever read
back to the driver to drive a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions.time import as_of_col

# How each feed combines ``since`` with its stored mark.
#   inclusive:   floor = later of since and mark, rows at the floor kept
#   strict_mark: the mark, rows at it dropped, unless since is strictly later (then since, kept)
#   strict:      the mark if any, else since; rows at the floor always dropped
RESUME_RULE = {
    "aws": "inclusive", "azure": "inclusive", "gcp": "inclusive", "github": "inclusive", "okta": "inclusive",
    "cloudwatch": "inclusive", "loganalytics": "inclusive", "acrpush": "inclusive",
    "guardduty": "strict_mark", "mercury": "strict_mark",
    "coinbase": "strict",
}


def resolve_floors(scopes: DataFrame, checkpoints: DataFrame | None, since=None) -> DataFrame:
    """``(source, scope, floor, strict)`` for every scope, by each source's resume rule.

    ``scopes`` has ``source`` and ``scope``; ``checkpoints`` has ``source``, ``scope`` and ``mark_ts``. With
    neither a since nor a mark the floor is NULL (read everything).
    """
    s = F.lit(None).cast("timestamp") if since is None else as_of_col(since)
    base = scopes.select("source", "scope").distinct()
    if checkpoints is not None:
        marks = checkpoints.groupBy("source", "scope").agg(F.max("mark_ts").alias("mark_ts"))
        base = base.join(marks, ["source", "scope"], "left")
    else:
        base = base.withColumn("mark_ts", F.lit(None).cast("timestamp"))
    m = F.col("mark_ts")
    rule = F.lit(None).cast("string")
    for src, r in RESUME_RULE.items():
        rule = F.when(F.col("source") == src, F.lit(r)).otherwise(rule)
    rule = F.coalesce(rule, F.lit("inclusive"))
    since_wins = m.isNull() | (s.isNotNull() & (s > m))
    floor = (
        F.when(rule == "inclusive", F.greatest(s, m))
        .when(rule == "strict_mark", F.when(since_wins, s).otherwise(m))
        .otherwise(F.coalesce(m, s))
    )
    strict = (
        F.when(rule == "strict", F.lit(True))
        .when(rule == "strict_mark", m.isNotNull() & ~since_wins)
        .otherwise(F.lit(False))
    )
    return base.select("source", "scope", floor.alias("floor"), strict.alias("strict"))


def filter_since(df: DataFrame, floors: DataFrame, scope_col: str = "scope") -> DataFrame:
    """Rows at or after their scope's floor (strictly after when ``strict``).

    Rows of scopes without a floor, and rows whose time is unreliable (``ts_reliable`` false), always pass.
    ``floors`` has ``scope``, ``floor`` and ``strict``; it is one row per scope and joins without shuffling the
    rows when it is small enough to broadcast.
    """
    f = floors.select(F.col("scope").alias("_f_scope"), F.col("floor").alias("_floor"), F.col("strict").alias("_strict"))
    joined = df.join(f, df[scope_col] == f["_f_scope"], "left")
    ts = F.col("timestamp")
    reliable = F.col("ts_reliable") if "ts_reliable" in df.columns else F.lit(True)
    ok = (
        F.col("_floor").isNull()
        | ~F.coalesce(reliable, F.lit(False))
        | F.when(F.coalesce(F.col("_strict"), F.lit(False)), ts > F.col("_floor")).otherwise(ts >= F.col("_floor"))
    )
    return joined.where(ok).drop("_f_scope", "_floor", "_strict")


def event_high_water(rows: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Next event-time mark per ``(source, scope)``: the latest reliable time, never going back.

    ``rows`` are a batch's normalized rows before fan-out, with ``timestamp`` and ``ts_reliable``; times filled
    in with the run time never count. Scopes only in ``previous`` keep their mark. Two-phase aggregation: the
    partial maximum runs before the shuffle, so a hot scope never lands whole in one task.
    """
    ts = F.when(F.col("ts_reliable"), F.col("timestamp"))
    new = rows.groupBy("source", "scope").agg(F.max(ts).alias("_new"))
    if previous is None:
        return new.where(F.col("_new").isNotNull()).select("source", "scope", F.col("_new").alias("mark_ts"))
    old = previous.groupBy("source", "scope").agg(F.max("mark_ts").alias("_old"))
    both = new.join(old, ["source", "scope"], "full_outer")
    return both.select("source", "scope", F.greatest("_new", "_old").alias("mark_ts")).where(
        F.col("mark_ts").isNotNull()
    )


def file_high_water(files: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Next archive mark per account: the latest modification time among the files processed.

    ``files`` is the manifest (``account``, ``file_modified``), including files whose rows were all filtered
    out; accounts without new files keep their previous mark.
    """
    new = files.groupBy("account").agg(F.max("file_modified").alias("_new"))
    if previous is None:
        return new.select("account", F.col("_new").alias("mark_ts"))
    old = previous.groupBy("account").agg(F.max("mark_ts").alias("_old"))
    return new.join(old, "account", "full_outer").select(
        "account", F.greatest("_new", "_old").alias("mark_ts")
    )


def blob_high_water(blobs: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Next office-audit mark per ``(tenant_id, content_type)``: the selected blob listed last.

    Content types without a selected blob keep their previous mark.
    """
    new = blobs.groupBy("tenant_id", "content_type").agg(F.max_by("content_id", "seq").alias("_new"))
    if previous is None:
        return new.select("tenant_id", "content_type", F.col("_new").alias("content_id"))
    old = previous.select("tenant_id", "content_type", F.col("content_id").alias("_old"))
    return new.join(old, ["tenant_id", "content_type"], "full_outer").select(
        "tenant_id", "content_type", F.coalesce("_new", "_old").alias("content_id")
    )


def blob_window(as_of, since=None, hours: int = 24):
    """``(start, end)`` of the listing window: the later of ``since`` and ``as_of`` minus ``hours``, to ``as_of``."""
    end = as_of_col(as_of)
    start = end - F.expr(f"INTERVAL {int(hours)} HOURS")
    if since is not None:
        start = F.greatest(start, as_of_col(since))
    return start, end


def select_new_blobs(listing: DataFrame, marks: DataFrame | None, as_of, since=None,
                     content_types=None) -> DataFrame:
    """Blobs to read: within the window, those listed after the stored blob of their tenant and content type.

    ``listing`` has ``seq``, ``tenant_id``, ``content_type``, ``content_id`` and ``created``; ``marks`` has
    ``tenant_id``, ``content_type`` and ``content_id``. When the stored blob is not in the window (or none is
    stored) every blob of the window is taken. The stored blob's last listing position is found with a grouped
    aggregate, so a busy content type is never gathered into one task.
    """
    start, end = blob_window(as_of, since)
    win = listing.where((F.col("created") >= start) & (F.col("created") <= end))
    if content_types is not None:
        win = win.where(F.col("content_type").isin(*content_types))
    if marks is None:
        return win
    m = marks.select("tenant_id", "content_type", F.col("content_id").alias("_mark"))
    hits = win.join(m, ["tenant_id", "content_type"], "inner").where(F.col("content_id") == F.col("_mark"))
    last = hits.groupBy("tenant_id", "content_type").agg(F.max("seq").alias("_mark_seq"))
    return win.join(last, ["tenant_id", "content_type"], "left").where(
        F.col("_mark_seq").isNull() | (F.col("seq") > F.col("_mark_seq"))
    ).drop("_mark_seq")
