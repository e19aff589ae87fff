"""Merkle manifest of a dataset: a digest of every row, one root for all of them, and each row's proof."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.llm.tables import number_rows, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Every node has up to 8 children. A block is a subtree of 4 levels, so at most 4096 rows are ever nested in one value.
BITS, LEVELS = 3, 4


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a record's values, in hexadecimal: ``-`` for null, else the UTF-8 length, a colon and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _nest(nodes: DataFrame) -> DataFrame:
    """Subtrees of ``LEVELS`` levels over nodes (``tree, place, node``), each as one nested value: ``tree, block, node``.

    The digits of a node's place name its ancestors. Grouping by all digits but the last, then by all but the last two,
    and so on puts each run of children into its parent. A block's rows are together from the start, so that nothing
    moves between levels. A first node without siblings stays as it is: above it, the tree has ended.
    """
    digits = [F.shiftright("place", BITS * k).bitwiseAND((1 << BITS) - 1).alias(f"digit{k}") for k in range(LEVELS)]
    level = nodes.select("tree", F.shiftright("place", BITS * LEVELS).alias("block"), *digits, "node")
    level = level.repartition("tree", "block")
    for k in range(LEVELS):
        above = [f"digit{j}" for j in range(k + 1, LEVELS)]
        runs = level.groupBy("tree", "block", *above).agg(
            F.array_sort(F.collect_list(F.struct(f"digit{k}", "node"))).alias("run")
        )
        runs = runs.withColumn("run", F.transform("run", lambda c: c["node"]))
        first = F.col("block") == 0
        for digit in above:
            first &= F.col(digit) == 0
        digests = F.transform("run", lambda c: c["digest"])
        ended = first & (F.size("run") == 1)
        digest = F.when(ended, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256))
        level = runs.select("tree", "block", *above, F.struct(digest.alias("digest"), ended.alias("ended"), "run").alias("node"))
    return level


def _siblings(run: Column, ended: Column) -> Column:
    """The children of a node, each with the step of the proof that leads from it to the node (none where ended)."""
    digests = F.transform(run, lambda c: c["digest"])
    step = lambda i: F.struct(
        F.array_join(F.slice(digests, 1, i), "").alias("left"),
        F.array_join(F.slice(digests, i + 2, 1 << BITS), "").alias("right"),
    )
    return F.transform(run, lambda c, i: F.struct(c.alias("node"), F.when(~ended, step(i)).alias("step")))


def _unnest(blocks: DataFrame) -> DataFrame:
    """The nodes that blocks were made of, each with its path to the root: ``tree, node, path, subroot, root``."""
    for _ in range(LEVELS):
        children = F.explode(_siblings(F.col("node.run"), F.col("node.ended"))).alias("child")
        level = blocks.select("tree", "path", "subroot", "root", children)
        path = F.when(F.col("child.step").isNull(), F.col("path")).otherwise(F.concat(F.array("child.step"), "path"))
        blocks = level.select("tree", F.col("child.node").alias("node"), path.alias("path"), "subroot", "root")
    return blocks


def _prove(nodes: DataFrame, forest: bool) -> DataFrame:
    """Paths of ``nodes`` (``tree, place, node``) to the root over all trees, as ``tree, node, path, subroot, root``.

    Blocks are themselves numbered nodes of a smaller level, up to one block per tree, whose digest is the subroot. In
    a ``forest``, the subroots in order of their trees are the nodes of a last tree.
    """
    blocks = stored(_nest(nodes), "blocks")
    if not blocks.where("block > 0").isEmpty():
        tops = blocks.select("tree", F.col("block").alias("place"), F.struct("node.digest", "block").alias("node"))
        above = _prove(tops, forest).select("tree", F.col("node.block").alias("block"), "path", "subroot", "root")
    elif forest:
        subroots = number_rows(blocks.select(F.lit("").alias("all"), "tree", "node.digest"), "all", ["tree"], "place")
        tops = subroots.select(F.lit("").alias("tree"), "place", F.struct("digest", F.col("tree").alias("of")).alias("node"))
        above = _prove(tops, False).select(
            F.col("node.of").alias("tree"), F.lit(0).cast("long").alias("block"), "path",
            F.col("node.digest").alias("subroot"), "root",
        )
    else:
        no_steps = F.array().cast("array<struct<left:string,right:string>>")
        return _unnest(blocks.select("tree", "node", no_steps.alias("path"), F.lit("").alias("subroot"),
                                     F.col("node.digest").alias("root")))
    # Blocks meet the paths above them by grouping their number away as well.
    met = [F.first(c, ignorenulls=True).alias(c) for c in ("node", "path", "subroot", "root")]
    paths = blocks.select("tree", "block", "node").unionByName(above, allowMissingColumns=True)
    return _unnest(paths.groupBy("tree", "block").agg(*met))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def merkle_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, tree: str = "lang", key: str = "doc_id", carried: Sequence[str] = ()
) -> DataFrame:
    """The manifest of a table: ``key, leaf, subroot, root, path`` for every row, and the ``carried`` columns.

    A leaf is the digest of a row's ``fields``. The leaves of each value of ``tree``, ordered by ``key``, are joined in
    runs of 8 into a digest, and so on up to one subroot; the subroots, null first and then bytewise, give the root in
    the same way. ``path`` holds a leaf's siblings left and right of it from the lowest level up, from which ``fold``
    computes the root again. Null keys come first. Rows with one key are ordered by their leaves, so repeated rows each
    have a proof. An empty table has an empty manifest. Other columns of any name don't matter.
    """
    own = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = docs.select(
        own.alias("tree"), F.col(key).alias("key"), record_digest([F.col(f) for f in fields]).alias("digest"),
        F.struct(F.lit(0).alias("_"), *carried).alias("carried"),
    )
    placed = number_rows(leaves, "tree", ["key", "digest"], "place")
    proved = _prove(placed.select("tree", "place", F.struct("digest", "key", "carried").alias("node")), True)
    return proved.select(
        F.col("node.key").alias(key), F.col("node.digest").alias("leaf"), "subroot", "root", "path",
        *[F.col("node.carried")[c].alias(c) for c in carried],
    )


def verify_copies(docs: DataFrame, copy_col: str, fields: Sequence[str] = FIELDS, text_col: str = "text") -> DataFrame:
    """Check a received copy of every document's text (column ``copy_col``) against the manifest of the originals.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: the digest of the siblings on the
    document's path, the root that the copy's leaf folds to, and whether that is the root. A null copy of a null text is
    right; for other odd rows see ``merkle_manifest``.
    """
    received = record_digest([F.col(copy_col if f == text_col else f) for f in fields])
    manifest = merkle_manifest(docs.select("*", received.alias("_received")), fields, carried=["_received"])
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("_received"), F.col("path")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
