"""Helpers shared by the corpus operators: tables in the shared folder, numbering without a single task, Arrow rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.session import new_run_dir

BATCH_ROWS = 1000
BATCH_BYTES = 2 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs no earlier work, and
    values that depend on the task that made them (partition numbers, row ids) can no longer change.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'corpus')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """Hand Python workers few rows and bytes at a time, so that long texts fit in memory beside a worker's tables."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and UTF-8 texts of documents, as Python workers read them: ``doc_id, text``."""
    limit_batches(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def number_rows(df: DataFrame, group: str, order: list[str | Column], name: str) -> DataFrame:
    """Add column ``name``: gapless numbers from 0 within each ``group`` (not null), in the given order.

    Rows are dealt by ranges of (group, order), so a group of any size spreads over many tasks. Each range numbers
    its own rows; the ranges' counts, one row per group and range, give the numbers at which they begin.
    """
    ranged = (
        df.repartitionByRange(F.col(group), *order)
        .sortWithinPartitions(F.col(group), *order)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    rows = stored(ranged, "numbered").withColumn("_range", F.shiftright("_row", 33))
    ranges = rows.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranges.select(
        group, "_range", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_begin")
    )
    return (
        rows.join(begins, [group, "_range"])
        .withColumn(name, F.col("_begin") + F.col("_row") - F.col("_first"))
        .drop("_row", "_range", "_first", "_begin")
    )


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``size`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
