"""A corpus pipeline: from raw documents to token-id files of a clean, deduplicated and mixed corpus.

Each stage takes all documents that the one before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.decontamination import benchmark_passages
from trailhead.llm.language_id import NO_LANGUAGE, identify_document_languages
from trailhead.llm.mixing import mix_sources
from trailhead.llm.queries import tokenizer_definition
from trailhead.llm.simhash import near_duplicates
from trailhead.llm.tables import stored
from trailhead.llm.token_files import token_file_digests


def _named(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """Every document as one value ``doc``, with a number ``row`` that stands for it.

    Ids can be missing or shared, so a hash of what a stage can see is used, and rows that are alike in all of it share
    their fate. The input's columns stay apart from those that stages add.
    """
    seen = [c for c in ("doc_id", "text", "lang", "source") if c in docs.columns]
    return docs.select(F.struct(*docs.columns).alias("doc"), (F.xxhash64(*seen) if row is None else row).alias("row"))


def _by_row(rows: DataFrame) -> DataFrame:
    """The documents as operators read them, with the number of their row for an id."""
    known = [c for c in ("text", "lang", "source") if c in rows.schema["doc"].dataType.names]
    return rows.select(F.col("row").alias("doc_id"), *[f"doc.{c}" for c in known])


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but for the dropped ones (``doc_id``), which are stored first, so that Spark knows their size."""
    dropped = stored(dropped.select(F.col("doc_id").alias("row")).distinct(), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language. Null and empty texts are in none."""
    rows = _named(docs)
    found = identify_document_languages(_by_row(rows))
    return _without(rows, found.where(F.col("language") == NO_LANGUAGE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, rows without an id coming last.

    Texts without words, null ones among them, are copies of each other.
    """
    rows = stored(_named(docs, F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(_by_row(rows)).select(F.col("doc_id").alias("row"), "component_id")
    id_of = F.col("doc.doc_id")
    first = F.min(F.struct(id_of.isNull().alias("unnamed"), id_of.alias("id"), "row")).alias("first")
    kept = rows.join(groups, "row").groupBy("component_id").agg(first).select("first.row")
    return _without(rows, rows.select("row").join(kept, "row", "left_anti").withColumnRenamed("row", "doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also one with other numbers or names. Null and empty texts hold none."""
    rows = _named(docs)
    return _without(rows, benchmark_passages(_by_row(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents as the mix takes them: whole ones, as often as it takes them to the nearest.

    Texts without words are left out. The counts have a row for nearly every document, so they are joined by a shuffle
    at every size, never broadcast.
    """
    rows = _named(docs)
    taken = mix_sources(_by_row(rows)).where("size > 0").groupBy(F.col("doc_id").alias("row"))
    times = taken.agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")).where("times > 0")
    mixed = rows.join(stored(times, "times").hint("merge"), "row")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents, write them to token-id files, and return each one's place in them.

    The Python workers also hold what earlier stages left, so they remember fewer words than a run of this stage alone.
    """
    return token_file_digests(docs, tokenizer_definition("word_bpe_49k.json"), known_words=1 << 16)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
