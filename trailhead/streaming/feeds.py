"""The polled feeds as streams of landed records, into one event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailhead.plans.rejects import SKIPPED
from trailhead.plans.resume import FEEDS, POLLED
from trailhead.streaming.archive import file_stream
from trailhead.streaming.store import append_events


def stream_feed(
    spark: SparkSession, source: str, landing: str, schema: str, out: str, checkpoint: str, as_of,
    other: DataFrame | None = None, files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of one feed from the Parquet files in ``landing``, which are taken in the order they came.

    Each micro-batch is normalized as in the feed's ingest job and appended to the event table in ``out``
    (``streaming.store``); rows that the feed skips go to ``out/rejects`` with a reason. The checkpoint makes a
    restarted stream go on where it stopped. ``other`` is the alarm definitions or ledger accounts, for the feeds that
    need them: they are read as they stand. ``as_of`` stands in for missing times.
    """
    feed = FEEDS[source]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if source in SKIPPED:
            SKIPPED[source](batch).write.mode("overwrite").parquet(f"{out}/rejects/feed={source}/batch={batch_id}")
        append_events(feed.events(batch, as_of, other, True), out, source, batch_id)

    landed = file_stream(spark, files_per_trigger).schema(schema).parquet(landing)
    writer = landed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_feeds(
    spark: SparkSession, landing: dict[str, str], tables: dict[str, DataFrame], out: str, checkpoints: str, as_of,
    files_per_trigger: int | None = None, available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the streams of all polled feeds.

    ``landing`` names the folder in which each landed table's files arrive; ``tables`` has tables with their columns,
    and the alarm definitions and ledger accounts themselves. Two feeds can read one landed table.
    """
    return [
        stream_feed(
            spark, source, landing[FEEDS[source].table], tables[FEEDS[source].table].schema, out, f"{checkpoints}/{source}",
            as_of, None if FEEDS[source].other is None else tables[FEEDS[source].other], files_per_trigger, available_now,
        )
        for source in POLLED
    ]
