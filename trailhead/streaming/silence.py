"""Alerts about scopes that fall silent, as a stream with state for each scope."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from trailhead.operators.io import read_if_exists

ALERTS = "source string, scope string, silent_from timestamp, resumed_at timestamp"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SilenceWatch(StatefulProcessor):
    """Keeps the last landing time of a scope, and a timer for when it has been silent for too long.

    The timer raises an alert without an end; the next landing gives the same alert with its end.
    """

    def __init__(self, max_gap: dt.timedelta):
        self.gap = max_gap // dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "micros long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        landed = set()
        for batch in rows:
            landed.update(batch["micros"].tolist())
        last, ends = self.last.get()[0] if self.last.exists() else None, []
        for time in sorted(landed):
            if last is not None and time - last > self.gap:
                ends.append((*key, last, time))
            last = time if last is None else max(last, time)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer if isinstance(timer, int) else timer[0])
        # The watermark is a millisecond behind the latest landing, so this is when that landing is past the gap.
        self.handle.registerTimer((last + self.gap) // 1000)
        self.last.update((last,))
        yield self._alerts(ends)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._alerts([(*key, self.last.get()[0], None)])

    @staticmethod
    def _alerts(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=["source", "scope", "silent_from", "resumed_at"])
        return frame.astype({"silent_from": "Int64", "resumed_at": "Int64"})

    def close(self) -> None:
        pass


def watch_silence(
    landings: DataFrame, out: str, checkpoint: str, max_gap: dt.timedelta = dt.timedelta(hours=24), available_now: bool = True
) -> StreamingQuery:
    """Start to watch a stream of landings (``source, scope, landed_at``) for scopes that land nothing for over ``max_gap``.

    Landings come in the order of their times; those of one time may be cut apart. Time passes with the landings of all
    scopes. A row with an empty source is a tick of the clock, which lets time pass
    when nothing lands. Alerts are appended to ``out`` while a scope is still silent, and again when it is back
    (``silence_alerts``). The checkpoint makes a restarted stream repeat none.
    """
    spark = landings.sparkSession
    timed = landings.withColumn("micros", F.unix_micros("landed_at")).withWatermark("landed_at", "1 millisecond")
    watched = timed.groupBy("source", "scope").transformWithStateInPandas(
        SilenceWatch(max_gap), "source string, scope string, silent_from long, resumed_at long", "Append", "EventTime"
    )
    alerts = watched.where("source != ''").select(
        "source", "scope", *[F.timestamp_micros(c).alias(c) for c in ("silent_from", "resumed_at")]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = alerts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(PROVIDER, before)


def silence_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One row per silence so far: ``source, scope, silent_from, resumed_at``, the last null while it goes on."""
    alerts = read_if_exists(spark, out, f"{ALERTS}, batch long")
    if alerts is None:
        return spark.createDataFrame([], ALERTS)
    return alerts.groupBy("source", "scope", "silent_from").agg(F.max("resumed_at").alias("resumed_at"))
