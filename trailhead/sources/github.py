"""Code-hosting audit log entries (GitHub) wrapped in the event envelope.

The raw ``action`` is the event type and the payload is the entry itself, redacted like every other feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.text import or_empty
from trailhead.functions.time import as_of_col, from_epoch_millis, parse_rfc3339, stamp
from trailhead.operators.envelope import event_id, redact_and_parse, seed_or, seed_text


def entry_time(entry: Column) -> Column:
    """``created_at`` of a parsed entry: epoch milliseconds (a number) or RFC 3339 text; NULL for anything else."""
    created = J.node(entry, "created_at")
    ms = F.when(J.is_number(created), F.try_variant_get(created, "$", "double"))
    return F.coalesce(from_epoch_millis(ms), parse_rfc3339(J.as_str(created)))


def normalize_github(entries: DataFrame, organization: str | Column, as_of, since=None) -> DataFrame:
    """Audit entries to events (not yet deduplicated).

    ``entries`` has ``entry`` (JSON text) and ``ingested_at``; ``organization`` may be a column of it. ``created_at`` is epoch milliseconds (a number)
    or RFC 3339 text; anything else falls back to ``as_of``, flagged unreliable.
    """
    staged = redact_and_parse(entries, "entry")
    v = F.col("_rec")
    staged = staged.select(
        "*",
        J.jstr(v, "_document_id").alias("gh_doc"),
        J.jstr(v, "action").alias("gh_action"),
        J.jstr(v, "actor").alias("gh_actor"),
        J.jstr(v, "actor_login").alias("gh_login"),
        entry_time(v).alias("_ts"),
    )
    if since is not None:
        staged = staged.where(F.col("_ts").isNull() | (F.col("_ts") >= as_of_col(since)))
    org = F.lit(organization)
    seed = seed_or("github:", F.col("gh_doc"), seed_text("github:", org, ":", F.col("gh_action"), ":", F.col("entry")))
    ts, reliable = stamp(F.col("_ts"), as_of)
    return staged.where(F.col("_rec").isNotNull()).select(
        event_id(seed, F.lit(0)).alias("id"),
        F.lit("github").alias("source"),
        F.coalesce(F.col("gh_action"), F.lit("")).alias("type"),
        or_empty(F.col("gh_actor"), F.col("gh_login")).alias("actor"),
        ts.alias("timestamp"),
        org.alias("org"),
        F.col("_raw").alias("payload"),
        org.alias("scope"),
        F.lit(0).alias("ordinal"),
        reliable.alias("ts_reliable"),
        F.col("ingested_at"),
    )
