"""Exact duplicates, with the most frequent texts resolved before the shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.tables import stored

# What exact_duplicates returns, stated for DuckDB over a view named documents with unique ids.
DUPLICATES_SQL = """
with t as (
  select doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
    as text_sha256
  from documents)
select doc_id, max(doc_id) over g as keep_id, count(*) over g as group_size,
  doc_id = max(doc_id) over g as kept, text_sha256
from t window g as (partition by text_sha256)
"""


def frequent(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Misra-Gries summary of one task's digests: at most ``counters`` of them, each with a lower bound of its count.

    A digest that makes up more than 1 / (counters + 1) of the rows is always among them.
    """
    held: Counter = Counter()
    for batch in batches:
        held.update(batch.column(0).to_pylist())
        if len(held) > counters:
            least = sorted(held.values(), reverse=True)[counters]
            held = Counter({k: n - least for k, n in held.items() if n > least})
    yield pa.RecordBatch.from_pydict(
        {"digest": pa.array(list(held), pa.binary()), "n": pa.array(list(held.values()), pa.int64())}
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1024
) -> DataFrame:
    """For every document, which document of its group of equal texts stays: the one with the largest id.

    Texts are equal when identical after lower-casing A-Z. Returns ``doc_id, keep_id, group_size, kept,
    text_sha256``, dropped documents included. Each task summarises its digests in ``counters`` counters; the
    summaries' strongest digests, ``counters`` at most, are counted exactly and their winners broadcast, so the
    copies of a frequent text never meet in one task. All other digests are grouped by an ordinary shuffle.
    A null text counts as empty. Of repeated rows one is kept; null ids rank lowest. No rows in, none out.
    """
    normal = F.translate(F.coalesce(F.col(text_col), F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.unhex(F.sha2(normal, 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    last = [F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")]
    summaries = rows.select("digest").mapInArrow(lambda b: frequent(b, counters), "digest binary, n long")
    strongest = summaries.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters)
    winners = stored(rows.join(F.broadcast(strongest.select("digest")), "digest").groupBy("digest").agg(*last), "winners")
    common = rows.join(F.broadcast(winners), "digest")
    rest = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    rare = rest.join(rest.groupBy("digest").agg(*last), "digest")
    return common.unionByName(rare).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
