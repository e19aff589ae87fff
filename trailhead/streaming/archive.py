"""The audit-trail archive as a stream of landed files.

New archive parts are picked up as they land (a file stream over a folder of Parquet parts with the archive's
columns), normalized with the same job as the batch ingest, and appended to an event table (``streaming.store``), in
which an event delivered again never appears twice, whatever time it then carries. A late file with old events is still
taken. The query's checkpoint makes a restarted stream resume without adding anything twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from trailhead.sources.cloudtrail import normalize_cloudtrail, trail_log_entries
from trailhead.streaming.store import append_events

ARCHIVE_SCHEMA = "path string, file_modified timestamp, pos int, record string"


def file_stream(spark: SparkSession, files_per_trigger: int | None):
    """A stream reader that takes all new files at once, or at most ``files_per_trigger`` of them."""
    reader = spark.readStream
    return reader if files_per_trigger is None else reader.option("maxFilesPerTrigger", files_per_trigger)


def _batch_writer(out: str):
    return lambda batch, batch_id: append_events(normalize_cloudtrail(trail_log_entries(batch)), out, "archive", batch_id)


def stream_archive(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Start the archive stream from the ``landing`` folder into ``out``; returns the streaming query."""
    stream = file_stream(spark, files_per_trigger).schema(ARCHIVE_SCHEMA).parquet(landing)
    writer = stream.writeStream.foreachBatch(_batch_writer(out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_archive_files(spark: SparkSession, root: str, out: str, checkpoint: str, files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the archive stream straight from a tree of gzipped log files under ``root``.

    Each micro-batch turns its new files into entries (log folders only) and then runs the same job as
    :func:`stream_archive`. A late file in an old day folder is a new file like any other, so it is picked up.
    """
    from trailhead.sources.archive import archive_rows, whole_files

    files = whole_files(file_stream(spark, files_per_trigger), root)
    write = _batch_writer(out)
    writer = files.writeStream.foreachBatch(lambda batch, batch_id: write(archive_rows(batch), batch_id))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
