"""Operators over events in time order per key: numbering, latest earlier row, sessions and sliding windows.

A key can hold a large share of all rows, so none is ordered as a whole. Rows are ordered within slices of time, and what
a slice needs from the time before it is carried over in one small row per key and slice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = dt.timedelta(hours=1)


def micros(length: dt.timedelta) -> int:
    return length // dt.timedelta(microseconds=1)


def slice_of(time: Column, length: dt.timedelta) -> Column:
    """The number of the slice of time since 1970 that an instant falls into."""
    return F.floor(F.unix_micros(time) / F.lit(micros(length))).cast("long")


def number_rows(rows: DataFrame, keys: Sequence[str], name: str, slice: dt.timedelta = SLICE) -> DataFrame:
    """Add ``name``: the place of each row among its key's, from 1, by ``timestamp`` and then ``id``."""
    sliced = rows.withColumn("_slice", slice_of(F.col("timestamp"), slice))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy(*keys, "_slice").agg(F.count("*").alias("_n"))
    before = counts.select(*keys, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy("timestamp", "id"))
    return sliced.join(before, [*keys, "_slice"]).withColumn(name, F.col("_before") + within).drop("_slice", "_before")


def latest_before(
    rows: DataFrame, marks: DataFrame, keys: Sequence[str], name: str, strictly: bool = False,
    slice: dt.timedelta = SLICE, time: str = "timestamp",
) -> DataFrame:
    """Add ``name`` to ``rows``: the latest of ``marks`` with the same ``keys`` at or before the row's ``time``.

    With ``strictly``, only marks before it count. Of several marks at that time, the one with the greatest id is taken.
    ``name`` is a struct of ``timestamp``, ``id`` and the other columns of ``marks``, or null. Keys are not null.
    """
    columns = ["timestamp", "id", *[c for c in marks.columns if c not in (*keys, "timestamp", "id")]]
    told = marks.select(*keys, F.col("timestamp").alias("_time"), F.struct(*columns).alias("_mark"))
    asked = rows.select(*keys, F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
    both = told.unionByName(asked, allowMissingColumns=True).withColumn("_slice", slice_of(F.col("_time"), slice))
    ends = both.groupBy(*keys, "_slice").agg(F.max("_mark").alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_slice", F.max("_end").over(earlier).alias("_carried"))
    mark_first = F.col("_mark").isNull() if not strictly else F.col("_mark").isNotNull()
    upto = Window.partitionBy(*keys, "_slice").orderBy("_time", mark_first, "_mark").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_found", F.last("_mark", ignorenulls=True).over(upto)).where("_row is not null")
    latest = F.coalesce("_found", "_carried").alias(name)
    return found.join(carried, [*keys, "_slice"]).select("_row", latest).select("_row.*", name)


def sessions(events: DataFrame, keys: Sequence[str], idle: dt.timedelta, slice: dt.timedelta = SLICE) -> DataFrame:
    """Sessions of each key: ``keys, start_ts, end_ts, events, types, failures``.

    An event that comes ``idle`` or more after the one before it begins a session. Sessions are first built within slices
    of time. Only the first and the last of a slice can go on in another one, so only these are then merged.
    """
    apart = lambda time, before: F.coalesce(F.unix_micros(time) - F.unix_micros(before) >= micros(idle), F.lit(True)).cast("int")
    sliced = events.withColumn("_slice", slice_of(F.col("timestamp"), slice))
    inside = Window.partitionBy(*keys, "_slice").orderBy("timestamp")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    begun = sliced.withColumn("_new", apart(F.col("timestamp"), F.lag("timestamp").over(inside)))
    parts = begun.withColumn("_part", F.sum("_new").over(upto)).groupBy(*keys, "_slice", "_part").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.count("*").alias("events"),
        F.collect_set("type").alias("types"), F.count_if(F.col("type") == "login_failure").alias("failures"),
    )
    last = F.max("_part").over(Window.partitionBy(*keys, "_slice"))
    parts = parts.withColumn("_border", (F.col("_part") == 1) | (F.col("_part") == last))
    along = Window.partitionBy(*keys).orderBy("start_ts")
    border = parts.where("_border").withColumn("_new", apart(F.col("start_ts"), F.lag("end_ts").over(along)))
    whole = border.withColumn("_session", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    merged = whole.groupBy(*keys, "_session").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("types"))).alias("types"), F.sum("failures").alias("failures"),
    )
    columns = [*keys, "start_ts", "end_ts", "events", F.size("types").cast("long").alias("types"), "failures"]
    return merged.select(columns).unionByName(parts.where("not _border").select(columns))


def window_counts(events: DataFrame, keys: Sequence[str], length: dt.timedelta, step: dt.timedelta) -> DataFrame:
    """Events and failed logins in overlapping windows: ``keys, window_start, events, failures``.

    Windows of ``length`` begin at every multiple of ``step`` since 1970. Events are counted once for each step; a window
    is the sum of its steps.
    """
    if length % step:
        raise ValueError("the length of a window must be a multiple of the step")
    counted = events.groupBy(*keys, slice_of(F.col("timestamp"), step).alias("_step")).agg(
        F.count("*").alias("events"), F.count_if(F.col("type") == "login_failure").alias("failures")
    )
    begins = F.explode(F.sequence(F.col("_step") - (length // step - 1), F.col("_step")))
    spread = counted.withColumn("_begin", begins).groupBy(*keys, "_begin")
    return spread.agg(F.sum("events").alias("events"), F.sum("failures").alias("failures")).select(
        *keys, F.timestamp_micros(F.col("_begin") * micros(step)).alias("window_start"), "events", "failures"
    )
