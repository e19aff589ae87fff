"""SimHash near-duplicates: fingerprints of word shingles, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.components import component_roots
from trailhead.llm.tables import stored, texts_of

SEED = 42
TILE = 1024
GROUP = 16 * TILE


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the ``shingle``-word shingles of a UTF-8 text, A-Z lower-cased, repeats included.

    Bit i is set if it is set in more than half of the shingles' XXH64 hashes. A text of fewer words is one shingle;
    a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins, ends[shingle - 1 :].tolist())]
    hashes = hashes or [xxhash.xxh64_intdigest(joined, SEED)]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 16384):
        some = np.array(hashes[k : k + 16384], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Ids with their texts' fingerprints, as signed 64-bit integers."""
    for batch in batches:
        found = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)], "<u8").view("<i8")
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "print"])


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of a[k] and b[k] for all k; a set's root is its smallest member."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def link_tiles(prints: np.ndarray, radius: int) -> np.ndarray:
    """For distinct fingerprints, the index each one is linked to, directly or through others (itself if to none).

    The fingerprints are sorted by population count and cut into tiles. Two tiles are compared bit by bit, every
    fingerprint with every other, unless their population counts differ by more than the radius throughout.
    """
    ones = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order]
    root = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        tile = prints[i : i + TILE]
        reach = np.searchsorted(ones, ones[min(i + TILE, len(prints)) - 1] + radius, "right")
        for j in range(i, reach, TILE):
            a, b = np.nonzero(np.bitwise_count(tile[:, None] ^ prints[None, j : j + TILE]) <= radius)
            _join(root, a + i, b + j)
    linked = np.empty(len(prints), np.int64)
    linked[order] = order[root]
    return linked


def links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of fingerprints (column ``group``, in order): at most one for each fingerprint."""
    group, held = None, []

    def flush():
        prints = np.concatenate(held).view("<u8")
        to = link_tiles(prints, radius)
        own = to != np.arange(len(to))
        signed = prints.view("<i8")
        return pa.RecordBatch.from_arrays([pa.array(signed[own]), pa.array(signed[to[own]])], ["a", "b"])

    for batch in batches:
        keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            if held and keys[begin] != group:
                yield flush()
                held = []
            group = keys[begin]
            held.append(prints[begin:end])
    if held:
        yield flush()


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a, b``) that join all distinct fingerprints (column ``print``) within ``radius`` bits of each other.

    Two such fingerprints agree in at least one of ``radius + 1`` bands of bits, so only those that share a band
    are compared. A group of more than ``GROUP`` fingerprints is split in parts, and each two parts meet in a task.
    """
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    bands = [
        F.struct(F.lit(k).alias("band"), F.shiftright(F.shiftleft("print", 64 - b), 64 - b + a).alias("bits"))
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    banded = prints.select("print", F.explode(F.array(*bands)).alias("key")).select("print", "key.*")
    sizes = banded.groupBy("band", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = banded.join(sizes, ["band", "bits"])
    parts = F.ceil(F.col("n") / GROUP).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), parts - 1), lambda k: F.least(k, F.col("own")) * F.col("parts") + F.greatest(k, F.col("own"))
    )
    dealt = (
        shared.withColumn("parts", parts).withColumn("own", own).withColumn("pair", F.explode(meets))
        .select(F.xxhash64("band", "bits", "pair").alias("group"), "print")
    )
    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(
        lambda b: links(b, radius), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents joined by fingerprints that differ in at most ``radius`` bits.

    Returns ``doc_id, fingerprint, component_id`` for every document: its fingerprint as 16 hexadecimal digits, and
    the smallest id that it reaches over any number of links, itself included. Texts without words, null ones among
    them, share fingerprint 0. Null ids count for nothing in ``component_id``, which is null where a group has no
    other. Repeated rows each give a row; a table without rows gives none.
    """
    made = texts_of(docs, id_col, text_col).mapInArrow(
        lambda b: fingerprints(b, shingle), "doc_id long, print long"
    )
    printed = stored(made, "fingerprints")
    distinct = stored(printed.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct")
    roots = component_roots(fingerprint_links(distinct.select("print"), radius))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.select("print", "root").join(least, "root").select("print", "component_id")
    return printed.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
