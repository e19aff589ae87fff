"""Sharding of a corpus into contiguous ranges of text groups, with the smallest possible largest shard."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.tables import number_rows, stored

RANGES = 65536
PROBES = 64


class _Ranges:
    """Ordered key ranges with their sizes. A range that holds one key only is atomic; no cut can fall inside it."""

    def __init__(self, rows: list[tuple[int, int, int]]):
        self.rows = sorted(rows)
        self.ends = []
        total = 0
        for _, _, size in self.rows:
            total += size
            self.ends.append(total)
        self.total = total

    def divisible(self, i: int) -> bool:
        return self.rows[i][0] < self.rows[i][1]

    def fill(self, capacity: int, shards: int, inside: bool) -> tuple[bool, set[int]]:
        """Greedy check: can ``shards`` shards of this capacity hold all ranges in order?

        With ``inside``, cuts may fall anywhere within a divisible range, so a "no" is final. Without it, cuts fall
        between ranges only, so a "yes" is final. Also returns the divisible ranges in which shards ended.
        """
        at, open_ranges = 0, set()
        for _ in range(shards):
            if at + capacity >= self.total:
                return True, open_ranges
            i = bisect_right(self.ends, at + capacity)
            begin = self.ends[i - 1] if i else 0
            if self.divisible(i):
                open_ranges.add(i)
            upto = at + capacity if inside and self.divisible(i) else begin
            if upto <= at:
                return False, open_ranges
            at = upto
        return at >= self.total, open_ranges


def _search(ranges: _Ranges, shards: int) -> tuple[int, set[int]]:
    """The smallest capacity known to be enough, and the ranges to divide before a smaller one can be ruled out."""
    low, high = max(1, -(-ranges.total // shards)), ranges.total
    while low < high:
        capacity = (low + high) // 2
        if ranges.fill(capacity, shards, inside=False)[0]:
            high = capacity
        else:
            low = capacity + 1
    enough = high
    low, high = max(1, -(-ranges.total // shards)), enough
    while low < high:
        capacity = (low + high) // 2
        if ranges.fill(capacity, shards, inside=True)[0]:
            high = capacity
        else:
            low = capacity + 1
    unsure = set()
    if low < enough:
        for capacity in {low + (enough - 1 - low) * k // (PROBES - 1) for k in range(PROBES)}:
            for inside in (False, True):
                unsure |= ranges.fill(capacity, shards, inside)[1]
    return enough, unsure


def _level(ranges: _Ranges, capacity: int, shards: int) -> list[int]:
    """First keys of shards 1 and up: as even as the capacity allows, so that a huge group leaves no shard idle."""
    ends = [0, *ranges.ends]
    latest = [len(ends) - 1]
    for _ in range(shards - 1):
        i = latest[-1]
        while i and ends[latest[-1]] - ends[i - 1] <= capacity:
            i -= 1
        latest.append(i)
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        even = ends[at] + (ranges.total - ends[at]) / left
        i = bisect_right(ends, even) - 1
        if i + 1 < len(ends) and ends[i + 1] - even < even - ends[i]:
            i += 1
        i = max(i, latest[left - 1], at)
        while ends[i] - ends[at] > capacity:
            i -= 1
        at = i
        cuts.append(ranges.rows[at][0] if at < len(ranges.rows) else None)
    return [k for k in cuts if k is not None]


def _ranges_of(sized: DataFrame, part) -> list[tuple[int, int, int]]:
    found = sized.groupBy(part.alias("part")).agg(F.min("key"), F.max("key"), F.sum("size"))
    return [(r[1], r[2], r[3]) for r in found.collect()]


def find_cuts(sized: DataFrame, shards: int) -> list[int]:
    """First keys of shards 1 and up for rows of (``key``, ``size``), where rows of one key stay together.

    The capacity is found by binary search over at most ``RANGES`` ranges of keys held on the driver. While a range
    could still hide a better cut, Spark divides just those ranges further; this ends at single keys, so the result
    is the exact minimum at any input size.
    """
    ranges = _Ranges(_ranges_of(sized, F.shiftright("key", 48)))
    if not ranges.rows:
        return []
    while True:
        capacity, unsure = _search(ranges, shards)
        if not unsure:
            return _level(ranges, capacity, shards)
        parts = max(2, RANGES // len(unsure))
        divided = []
        for i in sorted(unsure):
            first, last, _ = ranges.rows[i]
            divided.append((first, last, (last - first) // parts + 1))
        spark = sized.sparkSession
        chosen = spark.createDataFrame(divided, "first long, last long, step long")
        rows = sized.withColumn("high", F.shiftright("key", 48))
        chosen = chosen.withColumn("high", F.shiftright("first", 48))
        inside = rows.join(F.broadcast(chosen), "high").where("key between first and last")
        kept = [r for i, r in enumerate(ranges.rows) if i not in unsure]
        part = F.struct("first", F.floor((F.col("key") - F.col("first")) / F.col("step")))
        ranges = _Ranges(kept + _ranges_of(inside, part))


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes; equal texts share a shard.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. A document's size is its UTF-8 bytes plus
    one. Groups of equal texts, ordered by a 64-bit hash of the text, are cut into contiguous runs whose largest is
    as small as any such cut allows; ``slot`` numbers a shard's documents from 0. ``grown_shard`` is null, as this
    law deals anew when shards are added. A null text counts as empty; null and repeated ids keep their rows; a table
    without rows gives none; other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "sizes",
    )
    cuts = find_cuts(sized, shards)
    shard = F.size(F.filter(F.array(*[F.lit(k) for k in cuts]), lambda k: k <= F.col("key"))) if cuts else F.lit(0)
    dealt = number_rows(sized.withColumn("shard", shard), "shard", [F.col("key"), F.col("doc_id")], "slot")
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
