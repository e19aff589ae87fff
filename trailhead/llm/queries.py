"""Jobs over a folder of corpus tables, one per operator, each over its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trailhead.llm.decontamination import benchmark_passages
from trailhead.llm.exact_dedup import exact_duplicates
from trailhead.llm.language_id import identify_document_languages, identify_page_languages
from trailhead.llm.lm_scoring import score_documents
from trailhead.llm.minhash import similar_documents
from trailhead.llm.mixing import mix_sources
from trailhead.llm.pii import find_personal_data
from trailhead.llm.sharding import shard_documents
from trailhead.llm.simhash import near_duplicates
from trailhead.llm.token_counts import count_tokens, rank_scores
from trailhead.llm.token_files import token_file_digests


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return shard_documents(_documents(spark, folder))


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document to mix the sources 5 : 2 : 1, at 150 % of the corpus."""
    return mix_sources(_documents(spark, folder))


def tokenizer_definition(name: str) -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in token-id files written from the whole corpus."""
    return token_file_digests(_documents(spark, folder), tokenizer_definition("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it belongs to."""
    return near_duplicates(_documents(spark, folder))


def shingle_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of documents that share nearly all of its five-word shingles."""
    return similar_documents(_documents(spark, folder))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return count_tokens(_documents(spark, folder), rank_scores([model.id_to_piece(i) for i in ids]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify_document_languages(_documents(spark, folder))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page."""
    return identify_page_languages(spark.read.parquet(f"{folder}/pages.parquet"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document."""
    return find_personal_data(_documents(spark, folder))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or with other numbers and names."""
    return benchmark_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model of the corpus."""
    return score_documents(_documents(spark, folder))
