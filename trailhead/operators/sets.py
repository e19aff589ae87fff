"""Set operations over event tables: bag union, deduplication by id, and time ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhead.session import shared_dir


def union_sources(*events: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a side become NULL."""
    frames = [e for e in events if e is not None]
    if not frames:
        raise ValueError("union_sources needs at least one DataFrame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def keep_one(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column], last: bool = False) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` (largest with ``last``).

    Ties are broken by the whole row, so the pick never depends on partitioning. Payloads are compared by their hash:
    a job that does not return them does not shuffle them either. Each task first keeps one row of a key, so repeats
    are gone before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    whole = [c for c in df.columns if df.schema[c].dataType.simpleString() != "variant"]
    hashed = df.withColumn("_hash", F.xxhash64("payload")) if "payload" in whole else df
    ties = [F.col("_hash" if c == "payload" else c) for c in whole]
    ranked = [c.desc() if last else c.asc() for c in (*order, *ties)]
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*ranked))
    return hashed.withColumn("_place", first).where("_place = 1").drop("_place", "_hash")


def dedupe_events(
    events: DataFrame,
    seen: DataFrame | None = None,
    keep: str = "first",
    order: Sequence[str] = ("ingested_at", "timestamp"),
) -> DataFrame:
    """Drop repeats of an event id, keeping the first (or last) arrival, and drop ids already stored.

    ``seen`` holds an ``id`` column of events already written. It is first cut down to the ids at hand, so a long
    history is read, one column of it, but not shuffled when the batch is small.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    present = [c for c in order if c in events.columns]
    if seen is not None:
        repeated = seen.select("id").join(events.select("id").distinct(), "id", "left_semi").distinct()
        events = events.join(repeated, "id", "left_anti")
    return keep_one(events, "id", [F.col(c) for c in present], last=(keep == "last"))


def with_rank(events: DataFrame, descending: bool = False) -> DataFrame:
    """Adds ``rank``, the 1-based position in time order (ties by id); ``descending`` reverses time only.

    A range-partitioned sort is materialized once (a reliable checkpoint in the session's checkpoint folder),
    so partition layout and row order are fixed; each partition's row count is then summed into an offset.
    Only the per-partition counts (one row per partition) are broadcast; no task ever holds the whole table.
    """
    ts = F.col("timestamp").desc() if descending else F.col("timestamp").asc()
    ordered = events.orderBy(ts, F.col("id").asc())
    shared_dir(events.sparkSession)
    fixed = ordered.checkpoint(eager=True)
    part = fixed.withColumn("_pid", F.spark_partition_id()).withColumn("_local", F.monotonically_increasing_id())
    counts = part.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        part.join(F.broadcast(offsets.select("_pid", "_offset", "_start")), "_pid")
        .withColumn("rank", F.col("_offset") + (F.col("_local") - F.col("_start")) + F.lit(1))
        .drop("_pid", "_local", "_offset", "_start")
    )
