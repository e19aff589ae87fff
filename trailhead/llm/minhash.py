"""MinHash near-duplicates: documents whose sets of word shingles overlap, found by sketches and confirmed in full."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.components import component_roots
from trailhead.llm.tables import batches_of, rows_of, stored, texts_of

# A sketch has 128 coordinates. Two documents meet if all 6 of any of 21 bands agree: at a similarity of 0.85 that fails
# for one pair in 20,000. Pairs that agree in fewer than 88 coordinates aren't compared in full; a pair at 0.85 agrees in
# 109, and in fewer than 88 once in a million.
COORDINATES, BANDS, WIDTH, ALIKE = 128, 21, 6, 88
EMPTY = np.uint64(2**64 - 1)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Members of a bucket that are compared at once, and comparisons that share one copy of a document's set.
GROUP, SHARE = 2048, 512


def shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    """Hashes of the distinct ``shingle``-word shingles of a UTF-8 text, in order, A-Z lower-cased.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    return np.unique(np.array([xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(begins, last)], np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number as another one that looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The similarity sketch of a set: two sets agree in each coordinate with a probability of their similarity.

    In each round every element falls into a random bin with a random value, and a bin keeps the least value of the first
    round that reached it. A set of any size fills most bins within a few rounds, nearly without two bins depending on
    one element, so the share of equal coordinates lies close to the similarity. From round 128 on, all elements fall
    into one given bin a round, so that every bin is filled after 256 rounds at most.
    """
    kept = np.full(COORDINATES, EMPTY)
    step = max(1, 8 * COORDINATES // len(hashes))
    for first in range(0, COORDINATES, step):
        rounds = np.arange(first, min(first + step, COORDINATES), dtype=np.uint64)[:, None]
        thrown = _mixed(hashes + (rounds + np.uint64(1)) * GOLDEN)
        bins = (thrown & np.uint64(COORDINATES - 1)).astype(np.int64)
        np.minimum.at(kept, bins.ravel(), (rounds << np.uint64(56) | thrown >> np.uint64(8)).ravel())
        if kept.max() < EMPTY:
            return kept
    empty = np.flatnonzero(kept == EMPTY)
    turns = (empty.astype(np.uint64) + np.uint64(COORDINATES))[:, None]
    least = _mixed(hashes + (turns + np.uint64(1)) * GOLDEN).min(1)
    kept[empty] = turns[:, 0] << np.uint64(56) | least >> np.uint64(8)
    return kept


def band_keys(kept: np.ndarray) -> np.ndarray:
    """One number for the coordinates of each band."""
    bands = kept[: BANDS * WIDTH].reshape(BANDS, WIDTH)
    return _mixed((_mixed(bands + np.arange(WIDTH, dtype=np.uint64) * GOLDEN)).sum(1) + np.arange(BANDS, dtype=np.uint64))


def sketched(batches: Iterator[pa.RecordBatch], shingle: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def row(doc_id, text):
        hashes = shingle_hashes(text or b"", shingle)
        if not len(hashes):
            return doc_id, 0, b"", b"", []
        kept = sketch(hashes)
        digest = xxhash.xxh3_128_digest(hashes.tobytes())
        return doc_id, len(hashes), digest, kept.astype(np.uint8).tobytes(), band_keys(kept).view(np.int64)

    return batches_of((row(*r) for r in rows_of(batches)), schema)


def shingle_sets(batches: Iterator[pa.RecordBatch], shingle: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def row(text):
        hashes = shingle_hashes(text or b"", shingle)
        return xxhash.xxh3_128_digest(hashes.tobytes()), hashes.view(np.int64)

    return batches_of((row(text) for _, text in rows_of(batches)), schema, 100)


def _alike(sizes: np.ndarray, sketches: np.ndarray, percent: int, band: int | None = None) -> np.ndarray:
    """For each two members of a bucket, in how many coordinates they agree; 0 if they can't be similar enough.

    With ``band``, that of the bucket, also 0 if they agree in an earlier band and so meet in another bucket.
    """
    same = np.zeros((len(sizes), len(sizes)), np.uint8)
    for i in range(len(sizes)):
        equal = sketches == sketches[i]
        found = equal.sum(1, dtype=np.uint8)
        fits = (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])) & (found >= ALIKE)
        if band:
            fits &= ~equal[:, : band * WIDTH].reshape(-1, band, WIDTH).all(2).any(1)
        same[i] = np.where(fits, found, 0)
    np.fill_diagonal(same, 0)
    return same


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The columns of each group of rows that begin with the same number."""
    for _, rows in groupby(rows_of(batches), itemgetter(0)):
        yield list(zip(*rows))


def _stacked(sketches: tuple[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)


def stars(batches: Iterator[pa.RecordBatch], percent: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """For each group (group, node, size, sketch), links of its most typical members with those that look like them.

    There are fewer links than members. ``share`` numbers a member's links in portions.
    """

    def links():
        for _, nodes, sizes, sketches in _groups(batches):
            same = _alike(np.array(sizes), _stacked(sketches), percent)
            left = same.sum(1, dtype=np.int64)
            while left.max(initial=0) > 0:
                hub = int(left.argmax())
                near = np.flatnonzero(same[hub] * (left > 0))
                yield from ((nodes[hub], k // SHARE, nodes[other]) for k, other in enumerate(near))
                left[hub] = left[near] = 0

    return batches_of(links(), schema)


def unsettled(batches: Iterator[pa.RecordBatch], percent: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The members (group, node, component) that look like one of another component, of (..., size, sketch, band)."""

    def members():
        for group, nodes, components, sizes, sketches, bands in _groups(batches):
            apart = np.array(components)[:, None] != np.array(components)
            same = _alike(np.array(sizes), _stacked(sketches), percent, bands[0])
            yield from ((group[i], nodes[i], components[i]) for i in np.flatnonzero((same * apart).any(1)))

    return batches_of(members(), schema)


def exact_links(batches: Iterator[pa.RecordBatch], percent: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Links between components by the full sets of each group's members (group, node, component, shingles).

    A member is compared with all others at once: their shingles, one after the other, are looked up among its own.
    """

    def links():
        for _, nodes, components, shingles in _groups(batches):
            components, sizes = np.array(components), np.array([len(s) for s in shingles])
            _, codes = np.unique(np.concatenate([np.array(s) for s in shingles]), return_inverse=True)
            begins = np.cumsum(sizes) - sizes
            own = np.zeros(codes.max() + 1, bool)
            for i, (begin, size) in enumerate(zip(begins, sizes)):
                own[codes[begin : begin + size]] = True
                common = np.add.reduceat(own[codes], begins, dtype=np.int64)
                own[codes[begin : begin + size]] = False
                for j in np.flatnonzero(100 * common >= percent * (sizes + size - common)):
                    if components[i] != components[j]:
                        components[components == components[j]] = components[i]
                        yield nodes[i], nodes[j]

    return batches_of(links(), schema)


def _dealt(rows: DataFrame, function, columns: str) -> DataFrame:
    """``function`` over the rows of each ``group``, which follow each other."""
    from pyspark.sql.pandas.types import to_arrow_schema

    made = rows.sparkSession.createDataFrame([], columns).schema
    schema = to_arrow_schema(made)
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(lambda b: function(b, schema), made)


class _Sets:
    """The distinct sets of shingles of some texts: a node each, with its sketch, and its shingles when asked for."""

    def __init__(self, texts: DataFrame, sets: DataFrame, shingle: int, percent: int):
        self.texts, self.sets, self.shingle, self.percent = texts, sets, shingle, percent

    def full(self, nodes: DataFrame) -> DataFrame:
        """``node, shingles`` of some nodes, for which only their texts are read again."""
        wanted = stored(self.sets.join(nodes.distinct(), "node").select("node", "digest", "doc_id"), "wanted")
        ids = wanted.select(F.col("doc_id").alias("wanted")).distinct()
        schema = pa.schema([("digest", pa.binary()), ("shingles", pa.list_(pa.int64()))])
        shingle = self.shingle
        again = self.texts.join(ids, self.texts["doc_id"].eqNullSafe(ids["wanted"]), "left_semi").mapInArrow(
            lambda batches: shingle_sets(batches, shingle, schema), "digest binary, shingles array<long>"
        )
        return stored(again.join(wanted, "digest").select("node", "shingles"), "shingles")

    def typical_links(self, buckets: DataFrame) -> tuple[DataFrame, bool]:
        """Confirmed links (``a, b``) of typical members of buckets, and whether any bucket was too large for one group.

        A member with many links goes to several tasks, each with a share of them.
        """
        counts = buckets.groupBy("bucket").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"), F.count("*").alias("n"))
        counts = stored(counts.where("n > 1"), "counts")
        part = F.pmod(F.xxhash64("node"), "parts")
        members = buckets.join(counts, "bucket").select(F.xxhash64("bucket", part).alias("group"), "node")
        members = members.join(self.sets.select("node", "size", "sketch"), "node").select("group", "node", "size", "sketch")
        percent = self.percent
        found = _dealt(members, lambda b, schema: stars(b, percent, schema), "a long, share long, b long")
        pairs = stored(found.dropDuplicates(["a", "b"]), "pairs")
        full = self.full(pairs.select(F.explode(F.array("a", "b")).alias("node")))
        hubs = pairs.select("a", "share").distinct().join(full.withColumnsRenamed({"node": "a", "shingles": "own"}), "a")
        both = pairs.join(full.withColumnRenamed("node", "b"), "b").join(hubs, ["a", "share"])
        common = F.size(F.array_intersect("own", "shingles"))
        similar = 100 * common >= percent * (F.size("own") + F.size("shingles") - common)
        return stored(both.where(similar).select("a", "b"), "links"), not counts.where("parts > 1").isEmpty()

    def remaining_links(self, buckets: DataFrame) -> DataFrame:
        """All confirmed links (``a, b``) between members of buckets (``bucket, band, node, component``) in different
        components, or enough of them to join the components.

        Members outside a bucket's largest component are dealt to parts that meet all other parts. Those in it only meet
        the parts outside, so a component of any size costs little.
        """
        held = buckets.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
            F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("components")
        )
        half = GROUP // 2
        outside = F.ceil((F.col("n") - F.col("largest.n")) / half).cast("int")
        held = stored(held.where("components > 1").select(
            "bucket", F.col("largest.component").alias("largest"), (F.col("n") <= GROUP).alias("small"),
            outside.alias("outside"), (outside + F.ceil(F.col("largest.n") / half).cast("int")).alias("parts"),
        ), "held")
        inside = F.col("component") == F.col("largest")
        dealt = lambda parts: F.pmod(F.xxhash64("node"), parts).cast("int")
        part = F.when(inside, F.col("outside") + dealt(F.col("parts") - F.col("outside"))).otherwise(dealt(F.col("outside")))
        met = F.filter(F.sequence(F.lit(0), F.when(inside, F.col("outside")).otherwise(F.col("parts")) - 1), lambda k: k != F.col("part"))
        members = buckets.join(held, "bucket").withColumn("part", part)
        members = members.withColumn("met", F.explode(F.when(F.col("small"), F.array(F.lit(-1))).otherwise(met)))
        meeting = F.when(~F.col("small"), F.struct(F.least("part", "met").alias("a"), F.greatest("part", "met").alias("b")))
        members = members.select(F.xxhash64("bucket", meeting).alias("group"), "node", "component", "band")
        members = members.join(self.sets.select("node", "size", "sketch"), "node").select(
            "group", "node", "component", "size", "sketch", "band"
        )
        percent = self.percent
        found = _dealt(members, lambda b, schema: unsettled(b, percent, schema), "group long, node long, component long")
        left = stored(found, "unsettled")
        rows = left.join(self.full(left.select("node")), "node").select("group", "node", "component", "shingles")
        return stored(_dealt(rows, lambda b, schema: exact_links(b, percent, schema), "a long, b long"), "links")


def similar_documents(
    docs: DataFrame, shingle: int = 5, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by sets of ``shingle``-word shingles that are ``percent`` similar or more.

    Similarity is the size of two sets' intersection over that of their union. Returns ``doc_id, n_shingles,
    component_id, kept`` for every document: the size of its set, the smallest id that it reaches over any number of
    links, and whether that is its own.

    Documents with equal sets are one node. Nodes that share a band of their sketches are in one bucket. First, each is
    compared with the most typical one of its bucket, which joins near copies in fewer comparisons than there are members.
    Large buckets do so in parts, then with one member of each component found. At last, all members of a bucket that are
    still in different components are compared. Every link rests on the full sets.

    Texts without words, null ones among them, have no links, also not with each other. Null ids count for nothing in
    ``component_id``, which is null where a group has no other. Repeated rows each give a row. No rows in, none out.
    """
    texts = texts_of(docs, id_col, text_col)
    schema = pa.schema([
        ("doc_id", pa.int64()), ("size", pa.int64()), ("digest", pa.binary()), ("sketch", pa.binary()),
        ("bands", pa.list_(pa.int64())),
    ])
    made = texts.mapInArrow(
        lambda batches: sketched(batches, shingle, schema),
        "doc_id long, size long, digest binary, sketch binary, bands array<long>",
    )
    rows = stored(made.withColumn("row", F.monotonically_increasing_id()), "sketches")
    first = F.min(F.struct("row", "doc_id", "size", "sketch", "bands")).alias("first")
    sets = rows.where("size > 0").groupBy("digest").agg(first, F.min("doc_id").alias("least"))
    sets = stored(sets.select("digest", "least", F.col("first.row").alias("node"), "first.*").drop("row"), "sets")
    known = _Sets(texts, sets, shingle, percent)
    buckets = sets.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = stored(buckets.join(shared, "bucket"), "buckets")
    links, split = known.typical_links(buckets.select("bucket", "node"))
    while True:
        components = stored(component_roots(links), "components")
        joined = buckets.join(components, "node", "left").withColumn("component", F.coalesce("root", "node")).drop("root")
        if not split:
            break
        one_each = joined.groupBy("bucket", "component").agg(F.min("node").alias("node")).select("bucket", "node")
        more, split = known.typical_links(one_each)
        split = split and not more.isEmpty()
        links = links.unionByName(more)
    more = known.remaining_links(joined)
    if not more.isEmpty():
        components = component_roots(links.unionByName(more))
    rooted = sets.join(components, "node", "left").select("digest", "least", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component"))
    groups = stored(rooted.join(least, "root").select("digest", "component"), "groups")
    own = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return rows.join(groups, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )
