"""An event table that streams append to, with an index of the ids it holds.

Each micro-batch writes its events once. It then looks up their ids in an index that is split by hash, so it reads only
the parts that its own ids fall into, and notes which rows repeat an event. Of all versions of an event the one that
landed first counts, in whichever batch it came, so the table doesn't depend on how its input was cut into batches.
A batch that is run again after a failure overwrites what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.operators.io import read_if_exists, write_events
from trailhead.operators.sets import keep_one

STORED = ["id", "source", "type", "actor", "timestamp", "org", "payload", "ingested_at"]
SCHEMA = ("id string, source string, type string, actor string, timestamp timestamp, org string, payload string, "
          "ingested_at timestamp")
# What decides between versions of an event, after the time at which they landed.
PLACE = "struct<ingested_at: timestamp, timestamp: timestamp, type: string, actor: string, org: string, payload: bigint>"
INDEX = f"id string, place {PLACE}, feed string, batch long, part int"
PARTS = 64


def _index_rows(events: DataFrame) -> DataFrame:
    place = F.struct("ingested_at", "timestamp", "type", "actor", "org", F.xxhash64("payload").alias("payload"))
    return events.select("id", place.alias("place"), F.pmod(F.crc32("id"), F.lit(PARTS)).cast("int").alias("part"))


def append_events(events: DataFrame, out: str, feed: str, batch_id: int) -> None:
    """Add a micro-batch of ``feed``'s events (``STORED``) to the table in ``out``, and its new ones as event lines.

    Batches of a feed are added one after the other. Feeds don't share ids, so several can write at the same time.
    """
    spark, batch = events.sparkSession, f"feed={feed}/batch={batch_id}"
    once = keep_one(events.select(*STORED), "id", [F.col("ingested_at"), F.col("timestamp")])
    once.write.mode("overwrite").parquet(f"{out}/events/{batch}")
    written = spark.read.schema(SCHEMA).parquet(f"{out}/events/{batch}")
    own = _index_rows(written)
    parts = [r["part"] for r in own.select("part").distinct().collect()]  # at most PARTS
    index = read_if_exists(spark, f"{out}/ids", INDEX)
    if index is None:
        index = spark.createDataFrame([], INDEX)
    known = index.where((F.col("feed") == feed) & (F.col("batch") < batch_id) & F.col("part").isin(parts))
    first = known.join(own.select("id"), "id", "left_semi").groupBy("id").agg(F.min(F.struct("place", "batch")).alias("first"))
    repeats = own.join(first, "id").select(
        "id", F.when(F.col("place") < F.col("first.place"), F.col("first.batch")).otherwise(F.lit(batch_id)).alias("repeat")
    )
    repeats.write.mode("overwrite").parquet(f"{out}/repeats/{batch}")
    own.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{out}/ids/{batch}")
    again = spark.read.schema("id string, repeat long").parquet(f"{out}/repeats/{batch}").where(F.col("repeat") == batch_id)
    write_events(written.join(again, "id", "left_anti"), f"{out}/lines/{batch}", mode="overwrite")


def stored_events(spark: SparkSession, out: str) -> DataFrame:
    """Every event of the table in ``out``, once, in the version that landed first. Before the first batch, none."""
    events = read_if_exists(spark, f"{out}/events", f"{SCHEMA}, feed string, batch long")
    if events is None:
        return spark.createDataFrame([], SCHEMA)
    repeats = spark.read.schema("id string, repeat long").parquet(f"{out}/repeats").distinct()
    again = (events["id"] == repeats["id"]) & (events["batch"] == repeats["repeat"])
    return events.join(repeats, again, "left_anti").select(*STORED)
