"""Unnesting landed vendor response pages into one row per record.

A page is the JSON text of one API response: a bare array of records, or an object holding the array under a
feed-specific key (``value``, ``entries``, ``Records``, ``data``...). A landed line may also be a single record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J

# Where each feed's response keeps its records; None means the page is a bare array.
RECORD_ARRAYS = {
    "aws": "Records", "aws_lookup": "Events", "azure": "value", "gcp": "entries", "okta": None,
    "m365": None, "mercury": "transactions", "coinbase": "data", "guardduty": "Findings",
    "cloudwatch": "AlarmHistoryItems",
}


def read_api_pages(pages: DataFrame, source: str, page_col: str = "page", array_key: str | None = "default") -> DataFrame:
    """One row per record: the other columns of ``pages``, ``pos`` (position in the page) and ``record`` (JSON).

    A page whose array key holds something other than an array gives no rows; an empty array gives none. A line
    that is a single record object (no array key) gives that record at position 0.
    """
    key = RECORD_ARRAYS.get(source) if array_key == "default" else array_key
    doc = F.try_parse_json(F.col(page_col))
    if key is None:
        arr = F.when(J.is_array(doc), F.try_variant_get(doc, "$", "array<variant>"))
        single = J.is_object(doc)
    else:
        node = J.node(doc, key)
        arr = F.when(J.is_array(node), F.try_variant_get(node, "$", "array<variant>"))
        single = J.is_object(doc) & node.isNull()
    records = F.when(single, F.array(doc)).otherwise(arr)
    others = [F.col(c) for c in pages.columns if c != page_col]
    out = pages.select(*others, F.posexplode_outer(records).alias("pos", "_r")).where(F.col("pos").isNotNull())
    return out.select(*others, F.col("pos").cast("int").alias("pos"), F.to_json(F.col("_r")).alias("record"))
