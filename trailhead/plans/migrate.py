"""Bringing stored events of an older form up to date from what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.functions.json import is_object, node, parse_object
from trailhead.operators.io import EVENT_FIELDS, write_event_table
from trailhead.operators.sets import union_sources
from trailhead.schema import CANONICAL_TYPES
from trailhead.sources.azure import normalize_azure
from trailhead.sources.m365 import normalize_m365
from trailhead.sources.okta import normalize_okta

# For each feed that has old events: its rules, and the landing columns that they read beside the record.
OLD_FEEDS = {
    "azure": (normalize_azure, {"subscription_id": "org", "landed_at": "timestamp"}),
    "okta": (normalize_okta, {"org_domain": "org", "landed_at": "timestamp"}),
    "m365": (normalize_m365, {"tenant_id": "org", "ingested_at": "timestamp"}),
}
KEPT = ("old_id", "old_actor", "old_timestamp")


def _is_current():
    """A canonical type, and a payload that holds the record under ``raw``."""
    return F.col("type").isin(*CANONICAL_TYPES) & F.coalesce(is_object(node(parse_object(F.col("payload")), "raw")), F.lit(False))


def migrate_events(events: DataFrame) -> DataFrame:
    """Events of mixed age in their current form.

    An old event has the vendor's name for its type and the landed record for its payload. The record goes through its
    feed's rules, which give the canonical type, the flat fields, the record without credentials, and a second event
    where it stands for two. Id, actor, org and time of the old event stay. Events already in the current form, and those
    of feeds without old events, pass as they are, so a second run changes nothing. One row per event in, one out.
    """
    old = F.col("source").isin(*OLD_FEEDS) & ~F.coalesce(_is_current(), F.lit(False))
    done = [events.where(~F.coalesce(old, F.lit(False))).select(*EVENT_FIELDS)]
    for source, (normalize, landing) in OLD_FEEDS.items():
        mine = events.where(F.col("source") == source).where(old)
        records = mine.select(
            F.col("payload").alias("record"), *[F.col(c).alias(n) for n, c in landing.items()],
            *[F.col(n.removeprefix("old_")).alias(n) for n in KEPT],
        )
        current = normalize(records, as_of=F.col("old_timestamp"), keep=KEPT)
        done.append(current.select(
            F.when(F.col("ordinal") == 0, F.col("old_id")).otherwise(F.col("id")).alias("id"), "source", "type",
            F.col("old_actor").alias("actor"), F.col("old_timestamp").alias("timestamp"), "org", "payload",
        ))
    return union_sources(*done)


def migrate_table(spark: SparkSession, stored: str, out: str) -> DataFrame:
    """Migrate the event table at ``stored`` into a new one at ``out``, and return it. The old table stays as it is."""
    write_event_table(migrate_events(spark.read.parquet(stored)), out, mode="error")
    return spark.read.parquet(out).select(*EVENT_FIELDS)
