"""Event sinks and sources: JSON lines with exactly the seven envelope fields, and Parquet by source and day.

Every run writes into its own new folder; marks are published only after the write has committed, so a failed run
never moves a mark and a rerun of the same input writes nothing new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from trailhead.functions.time import utc_day
from trailhead.session import new_run_dir

EVENT_FIELDS = ("id", "source", "type", "actor", "timestamp", "org", "payload")
# RFC 3339 in UTC with six fraction digits (Spark's default would cut to milliseconds).
LINE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LINE_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("source", StringType()),
    StructField("type", StringType()),
    StructField("actor", StringType()),
    StructField("timestamp", StringType()),
    StructField("org", StringType()),
    StructField("payload", StringType()),
])


def _one_json_value(text: Column) -> Column:
    """Whether a text is certainly one JSON value that fits into a line; others are for a parser to judge.

    It is read as an array's first of two elements. Quotes and control characters that this reader lets pass are left out.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return ~text.rlike(r"[\x00-\x1f']") & alone


def event_lines(events: DataFrame) -> DataFrame:
    """One ``value`` text column per event: a JSON object with exactly the seven fields, payload as an object.

    Payloads are JSON text already, so they go into the line as they are. Only those that are not, or that span lines, are
    parsed and written anew.
    """
    stamp = F.date_format(F.col("timestamp"), LINE_TIME_FORMAT)
    stamp = F.regexp_replace(stamp, r"\+00:00$|Z$", "Z")
    line = F.to_json(F.struct(
        F.coalesce(F.col("id"), F.lit("")).alias("id"),
        F.coalesce(F.col("source"), F.lit("")).alias("source"),
        F.coalesce(F.col("type"), F.lit("")).alias("type"),
        F.coalesce(F.col("actor"), F.lit("")).alias("actor"),
        F.coalesce(stamp, F.lit("")).alias("timestamp"),
        F.coalesce(F.col("org"), F.lit("")).alias("org"),
    ))
    payload = F.when(_one_json_value(F.col("payload")), F.col("payload")).otherwise(
        F.coalesce(F.to_json(F.try_parse_json(F.col("payload"))), F.lit("{}"))
    )
    return events.select(F.concat(F.substr(line, F.lit(1), F.length(line) - 1), F.lit(',"payload":'), payload, F.lit("}")).alias("value"))


def write_events(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write events as JSON lines (gzip) into ``path``."""
    event_lines(events).write.mode(mode).option("compression", "gzip").text(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Load event JSON lines as the events table (payload back as compact JSON text)."""
    raw = spark.read.text(path)
    v = F.parse_json(F.col("value"))
    return raw.select(
        F.try_variant_get(v, "$.id", "string").alias("id"),
        F.try_variant_get(v, "$.source", "string").alias("source"),
        F.try_variant_get(v, "$.type", "string").alias("type"),
        F.try_variant_get(v, "$.actor", "string").alias("actor"),
        F.try_variant_get(v, "$.timestamp", "string").try_cast(TimestampType()).alias("timestamp"),
        F.try_variant_get(v, "$.org", "string").alias("org"),
        F.to_json(F.try_variant_get(v, "$.payload", "variant")).alias("payload"),
    )


def write_event_table(events: DataFrame, path: str, mode: str = "append") -> None:
    """Write events as Parquet partitioned by source and UTC event day, sorted by time within each file.

    The rebalance hint shuffles by source and day and lets adaptive execution split a busy source-day over
    several writers and merge quiet ones, so file sizes follow the data rather than a fixed salt.
    """
    out = events.select(*EVENT_FIELDS).withColumn("day", utc_day(F.col("timestamp")))
    (
        out.hint("rebalance", "source", "day")
        .sortWithinPartitions("source", "day", "timestamp", "id")
        .write.mode(mode)
        .partitionBy("source", "day")
        .parquet(path)
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder, and read back.

    Steps that use a table several times then read its rows instead of computing them again.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such folder. A table that can't be read is an error."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
