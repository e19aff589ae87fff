"""Dropping repeated event ids across micro-batches.

An id counts as repeated if a row with it was written that landed within ``horizon`` before. Only stored events that
landed since then are compared, which bounds what a batch reads. Rows are never dropped for landing late: a new id is
taken whenever it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.operators.io import materialize, read_if_exists
from trailhead.operators.sets import dedupe_events
from trailhead.sources.okta import normalize_okta
from trailhead.streaming.archive import file_stream

OKTA_SCHEMA = "org_domain string, landed_at timestamp, record string"


def new_events(events: DataFrame, stored: DataFrame | None, horizon: str = "1 day") -> DataFrame:
    """One row per id of a micro-batch, less ids already stored by a row that landed within ``horizon`` before.

    ``stored`` has ``id`` and ``ingested_at``.
    """
    if stored is not None:
        earliest = events.agg(F.min("ingested_at")).first()[0]
        stored = stored.where(F.col("ingested_at") >= F.lit(earliest) - F.expr(f"INTERVAL {horizon}"))
    return dedupe_events(events, seen=stored)


def stream_okta(spark: SparkSession, landing: str, out: str, checkpoint: str, as_of, horizon: str = "1 day",
                files_per_trigger: int | None = None):
    """Start a stream of identity-provider records from ``landing``, deduplicated, appended to ``out``.

    Each micro-batch has a folder of its own, which a batch that is run again after a failure overwrites.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored = read_if_exists(batch.sparkSession, out)
        stored = None if stored is None else stored.where(F.col("batch") != batch_id)
        records = normalize_okta(batch, as_of=as_of).select("id", "org", "type", "timestamp", "ingested_at")
        new_events(materialize(records, "batch"), stored, horizon).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    records = file_stream(spark, files_per_trigger).schema(OKTA_SCHEMA).parquet(landing)
    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
