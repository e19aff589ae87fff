"""Comparison of two event tables by a tree of digests, so that only what differs is read.

A table to be compared is written in parts by a hash of the event id. Each part has many leaves, and each leaf a digest of
its rows that doesn't depend on their order. Two tables are equal where their digests are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.operators.io import EVENT_FIELDS

PARTS, LEAVES = 256, 256
NODE = ["part", "leaf"]


def write_digested(events: DataFrame, path: str) -> None:
    """Write events (the seven envelope fields) to a new folder in parts, with their digests.

    Payloads are written as compact JSON, so that equal values are equal texts.
    """
    compact = F.coalesce(F.to_json(F.try_parse_json(F.col("payload"))), F.col("payload"))
    place = F.xxhash64("id")
    rows = events.select(*EVENT_FIELDS).withColumns({
        "payload": compact, "leaf": F.pmod(place, F.lit(LEAVES)).cast("int"),
        "part": F.pmod(F.shiftright(place, 32), F.lit(PARTS)).cast("int"),
    })
    rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{path}/rows")
    written = events.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")
    # Two sums of different hashes, exact as decimals, and the number of rows.
    sums = [F.sum(F.xxhash64(F.lit(k), *EVENT_FIELDS).cast("decimal(38,0)")).alias(f"sum{k}") for k in (0, 1)]
    written.groupBy(*NODE).agg(F.count("*").alias("n"), *sums).write.parquet(f"{path}/digests")


def differing_leaves(spark: SparkSession, old: str, new: str) -> DataFrame:
    """The leaves (``part, leaf``) whose digests differ, from the digests alone."""
    sides = [spark.read.parquet(f"{path}/digests") for path in (old, new)]
    both = sides[0].unionByName(sides[1]).groupBy("n", "sum0", "sum1", *NODE).count()
    return both.where("count = 1").select(*NODE).distinct()


def compare_tables(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Every distinct event that two tables written by ``write_digested`` don't hold equally often.

    Returns the fields but the payload, ``old_copies`` and ``new_copies``. An event that changed gives two rows, its old
    and its new form. Only parts with a leaf that differs are read, and of these only such leaves are compared.
    """
    leaves = differing_leaves(spark, old, new)
    parts = [r["part"] for r in leaves.select("part").distinct().collect()]  # at most PARTS
    copies = {"old_copies": old, "new_copies": new}
    rows = None
    for name, path in copies.items():
        read = spark.read.parquet(f"{path}/rows").where(F.col("part").isin(parts)).join(leaves, NODE, "left_semi")
        side = read.select(*EVENT_FIELDS, *[F.lit(int(c == name)).alias(c) for c in copies])
        rows = side if rows is None else rows.unionByName(side)
    counted = rows.groupBy(*EVENT_FIELDS).agg(*[F.sum(c).alias(c) for c in copies])
    return counted.where("old_copies != new_copies").drop("payload")
