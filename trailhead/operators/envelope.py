"""The event envelope: time, actor, tenant, id and payload, shared by every feed.

A normalization job first extracts its feed's fields, classifies each record (:mod:`trailhead.operators.classify`),
fans it out to events, and then calls :func:`finish_events` to give each event its seven envelope fields plus the
bookkeeping columns later steps use (``scope``, ``rule_id``, ``ordinal``, ``ts_reliable``, ``ingested_at``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions.text import event_id

__all__ = ["event_id", "finish_events", "envelope", "fail_when", "redact_and_parse", "seed_or", "seed_text"]
from trailhead.operators.classify import build_payload, fan_out

EVENT_COLUMNS = ("id", "source", "type", "actor", "timestamp", "org", "payload")
BOOKKEEPING = ("scope", "rule_id", "ordinal", "ts_reliable", "ingested_at")


def finish_events(
    classified: DataFrame,
    source: str,
    seed: Column,
    actor: Column,
    org: Column,
    timestamp: Column,
    ts_reliable: Column,
    raw: Column,
    scope: Column,
    ingested_at: Column,
    id_from_hex: bool = False,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Fan out classified rows and build the envelope.

    ``seed`` is the id seed (``aws:cloudtrail:{eventID}`` and so on). Ordinal 0 hashes the seed and ordinal i
    hashes ``seed:i``; with ``id_from_hex`` ordinal i hashes ``hex(seed):i`` instead, as the tabular feeds do.
    ``raw`` is the redacted record as JSON text. ``extra`` columns are kept next to the envelope.
    """
    extra = extra or {}
    staged = classified.select(
        F.col("results"),
        F.col("rule_id"),
        seed.alias("_seed"),
        F.coalesce(actor, F.lit("")).alias("actor"),
        F.coalesce(org, F.lit("")).alias("org"),
        timestamp.alias("timestamp"),
        F.coalesce(ts_reliable, F.lit(False)).alias("ts_reliable"),
        raw.alias("_raw"),
        scope.alias("scope"),
        ingested_at.alias("ingested_at"),
        *[c.alias(n) for n, c in extra.items()],
    )
    events = fan_out(staged)
    if id_from_hex:
        base = F.sha2(F.col("_seed"), 256)
        eid = F.when(F.col("ordinal") == 0, base).otherwise(
            F.sha2(F.concat(base, F.lit(":"), F.col("ordinal").cast("string")), 256)
        )
    else:
        eid = event_id(F.col("_seed"), F.col("ordinal"))
    return events.select(
        eid.alias("id"),
        F.lit(source).alias("source"),
        F.col("type"),
        F.col("actor"),
        F.col("timestamp"),
        F.col("org"),
        build_payload(F.col("flat"), F.col("_raw")).alias("payload"),
        F.col("scope"),
        F.col("rule_id"),
        F.col("ordinal"),
        F.col("ts_reliable"),
        F.col("ingested_at"),
        *[F.col(n) for n in extra],
    )


def envelope(events: DataFrame) -> DataFrame:
    """Only the seven envelope fields."""
    return events.select(*EVENT_COLUMNS)


def fail_when(bad: Column, message: str, value: Column) -> Column:
    """``value``, but abort the job when ``bad`` holds for a row that reaches this expression."""
    return F.when(F.coalesce(bad, F.lit(False)), F.raise_error(F.lit(message))).otherwise(value)


def redact_and_parse(df: DataFrame, text_col: str, embedded: tuple[str, ...] | None = None) -> DataFrame:
    """Adds ``_raw`` (the record's JSON text with credentials redacted) and ``_rec`` (that text parsed).

    Redaction runs before anything reads the record, so no mapped field can carry a credential. ``_rec`` is
    NULL unless the text is one JSON object; ``_raw`` is then ``{}``, so that a payload is always valid JSON.
    """
    from trailhead.functions.json import parse_object
    from trailhead.operators.redact import EMBEDDED_KEYS, redact_column

    red = redact_column(F.col(text_col), embedded=embedded or EMBEDDED_KEYS)
    staged = df.withColumn("_red", red)
    parsed = staged.withColumn("_rec", parse_object(F.col("_red.text")))
    return parsed.withColumn("_raw", F.when(F.col("_rec").isNotNull(), F.col("_red.text")).otherwise("{}")).drop("_red")


def seed_or(prefix: str, vendor_id: Column, fallback: Column) -> Column:
    """Id seed ``prefix + vendor_id``, or ``fallback`` when the vendor id is missing or empty."""
    return F.when(F.coalesce(vendor_id, F.lit("")) != F.lit(""), F.concat(F.lit(prefix), vendor_id)).otherwise(
        fallback
    )


def seed_text(*parts) -> Column:
    """Concatenation of text parts where a missing part counts as ``""``."""
    return F.concat(*[F.coalesce(p if isinstance(p, Column) else F.lit(p), F.lit("")) for p in parts])
