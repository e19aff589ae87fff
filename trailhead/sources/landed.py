"""Reading the landed feed tables: one Parquet table per feed, vendor records kept as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.session import prepare

# Landing-time column of each landed table, used to order arrivals and to pick a run time.
LANDING_COLUMN = {
    "trail_records": "file_modified",
    "azure_activity": "landed_at",
    "gcp_entries": "landed_at",
    "github_audit": "landed_at",
    "lookup_events": "landed_at",
    "m365_blobs": "created",
    "okta_logs": "landed_at",
    "guardduty_findings": "landed_at",
    "alarm_history": "landed_at",
    "workspace_pages": "landed_at",
    "ledger_txns": "landed_at",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table ``{folder}/{name}.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def latest_landing(spark: SparkSession, folder: str, *names: str):
    """The latest landing time over the given tables: the natural run time of a job that runs right after.

    One job computes every table's maximum (a union of one-row aggregates); only that one value reaches the
    driver.
    """
    frames = [read_table(spark, folder, n).agg(F.max(LANDING_COLUMN[n]).alias("m")) for n in names]
    if not frames:
        return None
    both = frames[0]
    for f in frames[1:]:
        both = both.unionByName(f)
    return both.agg(F.max("m").alias("m")).first()["m"]
