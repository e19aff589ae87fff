"""Mixing of a corpus's sources to target weights by a low-discrepancy schedule of blocks of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead.llm.tables import number_rows, stored

WORD = r"[^\x20\x09-\x0D]+"
# Words of a block at most, and how many blocks a source gives at least, if its target has the words.
BLOCK_WORDS = 2048
LEAST_BLOCKS = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Words to take from each source, for rows of (``source``, ``source_size``).

    The sources, in code-point order with null last, have the given weights in turn and share ``share`` times all
    words by weight. No target exceeds ``most`` times its source; what is cut off is shared by the others in the
    same way. The level all open sources reach, per unit of weight, is the largest that any set of full sources
    would leave for the rest.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sized = sizes.withColumn("weight", weight).withColumn("full", F.col("source_size") * most)
    by_fill = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("full").over(before), F.lit(0))
    ) / F.sum("weight").over(onward)
    filled = sized.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("full").cast("double"), F.col("level") * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def schedule(targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The slots of a mix: ``key, rank, place``, and the sources (``key, source_size, wanted, slots, block_words``).

    A mix of 2^k slots has the van der Corput points as places: the bits of a slot's number, reversed, give its point.
    Sources divide the points from 0 to 1 by the number of blocks that they need, so each gets its share of every
    stretch of slots, to within a slot or so. A source's slots are ranked in order, and the n-th takes its n-th block.
    """
    wanted = F.round("target").cast("long")
    blocks = F.least(F.col("wanted"), F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("wanted") / BLOCK_WORDS))).cast("long")
    needs = targets.select("key", "source_size", wanted.alias("wanted")).where("wanted > 0").withColumn("blocks", blocks)
    everything = Window.partitionBy()
    upto = F.sum("blocks").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    bits = F.ceil(F.log2(F.sum("blocks").over(everything))).cast("int")
    point = lambda blocks: F.ceil(blocks / F.col("all") * F.pow(F.lit(2), "bits")).cast("long")
    spans = needs.select("*", upto.alias("upto"), F.sum("blocks").over(everything).alias("all"), bits.alias("bits"))
    spans = spans.withColumns({"first": point(F.col("upto") - F.col("blocks")), "end": point(F.col("upto"))})
    spans = spans.withColumn("slots", F.col("end") - F.col("first"))
    spans = stored(spans.withColumn("block_words", F.ceil(F.col("wanted") / F.col("slots")).cast("long")), "spans")
    points = spans.select("key", "bits", F.explode(F.sequence("first", F.col("end") - 1)).alias("point"))
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0"))), 2, 10).cast("long")
    slots = points.select("key", F.when(F.col("bits") > 0, slot).otherwise(0).alias("slot"), F.pow(F.lit(2), "bits").alias("all"))
    ranked = number_rows(slots, "key", ["slot"], "rank")
    return ranked.select("key", "rank", (F.col("slot") / F.col("all")).alias("place")), spans.select(
        "key", "source_size", "wanted", "slots", "block_words"
    )


def mix_blocks(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The pieces of documents that the mix takes, and their places in it: ``row, key, place, words``.

    ``sized`` has ``row, key, size, shuffle``; ``targets`` has ``key, source_size, target``. Each source's documents are
    laid end to end in shuffled order and cut into blocks of equal size, which are used up to twice. The source's slots
    in the mix (see ``schedule``) take them in turn, the last one with what is then missing. ``place`` goes from 0 to 1.
    """
    slots, targets = schedule(targets)

    # A source's documents in shuffled order, laid end to end: sums of hash buckets, then running sums within them.
    running = Window.partitionBy("key", "bucket").orderBy("shuffle", "row")
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucketed = sized.where("size > 0").withColumn("bucket", F.shiftright("shuffle", 52))
    sums = bucketed.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    begins = sums.select("key", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("begin"))
    laid = bucketed.withColumn("end", F.sum("size").over(running)).join(begins, ["key", "bucket"])
    laid = laid.join(targets, "key").select(
        "key", "row", "source_size", "wanted", "slots", "block_words", (F.col("begin") + F.col("end")).alias("end"),
        (F.col("begin") + F.col("end") - F.col("size")).alias("start"),
    )
    first, last = F.floor(F.col("start") / F.col("block_words")), F.floor((F.col("end") - 1) / F.col("block_words"))
    cut = laid.withColumn("block", F.explode(F.sequence(first, last))).withColumn("pass", F.explode(F.array(F.lit(0), F.lit(1))))
    begin = F.col("block") * F.col("block_words")
    left = F.col("wanted") - F.col("pass") * F.col("source_size")
    words = F.least(F.col("end"), begin + F.col("block_words"), left) - F.greatest(F.col("start"), begin)
    rank = F.col("pass") * F.ceil(F.col("source_size") / F.col("block_words")) + F.col("block")
    rank = F.least(rank, F.col("slots") - 1).cast("long")
    pieces = cut.select("row", "key", rank.alias("rank"), words.alias("words")).where("words > 0")
    return pieces.join(slots, ["key", "rank"]).select("row", "key", "place", "words")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How many words the mix takes from each document: ``doc_id, size, source_size, target, taken, place``.

    ``size`` counts words between ASCII white space. See :func:`source_targets` for the targets and
    :func:`mix_blocks` for the schedule. Each source gives its target to the word, however small it is beside the
    others, and a document is taken at most twice. ``place`` is where the mix first takes words of the document, from 0 to
    1, or null. The shuffle depends on id, source and size only, so reruns agree. A null text has no
    words; null is a source of its own; repeated rows are separate documents; a corpus without words takes none.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), size.alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("shuffle", F.xxhash64("key", "doc_id", "size")),
        "sizes",
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, 2)
    targets = stored(
        targets.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source"),
        "targets",
    )
    taken = mix_blocks(sized, targets).groupBy("row").agg(
        F.sum("words").alias("taken"), F.min("place").alias("place")
    )
    return (
        sized.join(targets, "key").join(taken, "row", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "place")
    )
