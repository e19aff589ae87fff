"""Scoring of documents by a bigram language model learned from the corpus, kept as a trie in many shards.

Documents are gathered in blocks. A block sends each shard the distinct word pairs that fall to it, with their
training counts; the shard joins the counts of all blocks in its trie and answers each block's list from it. So what
moves grows with the distinct pairs of a block, not with words, and no task ever holds the whole model.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.ngram_trie import NgramTrie, weight_counts
from trailhead.llm.tables import stored, texts_of

BLOCK_TOKENS = 1 << 22
SHARD_TOKENS = 1 << 21
# How many words the prior of a context is worth: the weight of single words against word pairs.
PRIOR_WORDS = 50.0
END = b"\n"
BLOCKS = "block long, doc_ids array<long>, held array<boolean>, lengths array<int>, words binary, ids binary"
ASKED = "shard int, block long, contexts binary, followers binary, counts binary"
ANSWERS = "shard int, block long, weights binary, counts binary, distinct long, total long"


def _squeeze(values: np.ndarray) -> bytes:
    """Compress integers byte by byte of their width, so that small or slowly rising ones take few bytes."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize)
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(raw.T).tobytes())


def _loosen(squeezed: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(squeezed), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class _Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def is_held_out(doc_id: int | None) -> bool:
    """A seventh of the documents, by the crc of their id as text, is not learned from."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole documents as numbered words, up to about ``BLOCK_TOKENS`` a block. Each document ends with ``END``."""
    part, made = TaskContext.get().partitionId(), 0
    numbers, doc_ids, ids, held = _Numbers({END: 0}), [], [], 0

    def flush():
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), "<u8", len(numbers))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part << 32 | made], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([[is_held_out(i) for i in doc_ids]], pa.list_(pa.bool_())),
                pa.array([[len(x) for x in ids]], pa.list_(pa.int32())), pa.array([hashes.tobytes()], pa.binary()),
                pa.array([_squeeze(np.concatenate(ids))], pa.binary()),
            ],
            ["block", "doc_ids", "held", "lengths", "words", "ids"],
        )

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or b"").lower().split()
            doc_ids.append(doc_id)
            ids.append(np.fromiter(map(numbers.__getitem__, [*words, END]), "<u4", len(words) + 1))
            held += len(words) + 1
            if held >= BLOCK_TOKENS:
                yield flush()
                made += 1
                numbers, doc_ids, ids, held = _Numbers({END: 0}), [], [], 0
    if doc_ids:
        yield flush()


def _pairs(block: dict, shards: int):
    """A block's tokens, and its distinct (context, follower) pairs in the order in which it asks for them.

    Returns the ids, whether each token is learned from, the pairs' hashes and training counts, where each shard's
    pairs begin, and each token's pair. The first pairs, before sorting, are the words' own: follower 0.
    """
    ids, words = _loosen(block["ids"], "<u4").astype(np.int64), np.frombuffer(block["words"], "<u8")
    lengths = np.array(block["lengths"], np.int64)
    learned = np.repeat(~np.array(block["held"], bool), lengths)
    before = np.concatenate([[0], ids[:-1]])  # a document's first word follows the END of another
    both, token_pair = np.unique(before << 32 | ids, return_inverse=True)
    first, second = both >> 32, both & 0xFFFFFFFF
    contexts = np.concatenate([words, words[first]])
    # 40 bits tell the followers of one context apart; 0 is kept for the context's own count.
    followers = np.concatenate([np.zeros(len(words), "<u8"), (words[second] >> np.uint64(24)) | np.uint64(1)])
    counts = np.concatenate(
        [np.bincount(ids[learned], minlength=len(words)), np.bincount(token_pair[learned], minlength=len(both))]
    )
    mixed = (contexts ^ followers * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    shard = (mixed >> np.uint64(33)).astype(np.int64) % shards
    order = np.lexsort((followers, contexts, shard))
    begins = np.searchsorted(shard[order], np.arange(shards + 1))
    return ids, contexts[order], followers[order], counts[order], begins, order, token_pair + len(words)


def ask(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Each block's pairs and training counts, a row for each shard."""
    for batch in batches:
        for block in batch.to_pylist():
            _, contexts, followers, counts, begins, _, _ = _pairs(block, shards)
            for shard, (a, b) in enumerate(zip(begins, begins[1:])):
                if a < b:
                    rising = np.diff(contexts[a:b], prepend=np.uint64(0))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "shard": pa.array([shard], pa.int32()), "block": pa.array([block["block"]], pa.int64()),
                            "contexts": [_squeeze(rising)], "followers": [_squeeze(followers[a:b])],
                            "counts": [_squeeze(counts[a:b].astype("<u4"))],
                        }
                    )


def answer(asked: pa.Table) -> pa.Table:
    """Build one shard's trie from all blocks' counts and look up each block's pairs in it."""
    rows = asked.to_pylist()
    contexts = [np.cumsum(_loosen(r["contexts"], "<u8"), dtype="<u8") for r in rows]
    followers = [_loosen(r["followers"], "<u8") for r in rows]
    counts = np.concatenate([_loosen(r["counts"], "<u4") for r in rows]).astype(np.int64)
    trie = NgramTrie(np.concatenate(contexts), np.concatenate(followers), counts)
    found = [trie.find(c, f) for c, f in zip(contexts, followers)]
    return pa.table(
        {
            "shard": asked["shard"], "block": asked["block"], "weights": pa.array([_squeeze(w) for w, _ in found], pa.binary()),
            "counts": pa.array([_squeeze(n) for _, n in found], pa.binary()),
            "distinct": pa.array([trie.distinct] * len(rows), pa.int64()), "total": pa.array([trie.total] * len(rows), pa.int64()),
        }
    )


def score_block(block: dict, answers: list[dict], shards: int, tokens: int, distinct: int) -> pa.Table:
    """Scores of a block's documents from the shards' answers."""
    ids, _, followers, _, _, order, token_pair = _pairs(block, shards)
    answers = sorted(answers, key=lambda r: r["shard"])
    weights = np.empty(len(order), "<u2")
    weights[order] = np.concatenate([_loosen(r["weights"], "<u2") for r in answers])
    count = np.empty(len(block["words"]) // 8, np.int64)
    count[order[followers == 0]] = np.concatenate([_loosen(r["counts"], "<i8") for r in answers])

    single = (count + 1) / (tokens + distinct + 1)
    before = np.concatenate([[0], ids[:-1]])
    pair = (weight_counts(weights)[token_pair] + PRIOR_WORDS * single[ids]) / (count[before] + PRIOR_WORDS)
    ends = np.cumsum(block["lengths"])
    begins = ends - block["lengths"]
    sums = lambda x: pa.array(np.add.reduceat(x, begins))
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()), "held_out": pa.array(block["held"], pa.bool_()),
            "n_tokens": pa.array(block["lengths"], pa.int64()), "n_known": sums((count[ids] > 0).astype(np.int64)),
            "train_tokens": pa.array([tokens] * len(ends), pa.int64()), "base_score": sums(np.log10(single)[ids]),
            "score": sums(np.log10(pair)),
        }
    )


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of word pairs learned from six sevenths of the corpus.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the words between
    ASCII white space, A-Z lower-cased, and one end. ``base_score`` takes words alone, with add-one smoothing;
    ``score`` takes each word after the one before: its pair's count plus ``PRIOR_WORDS`` times the word's own
    probability, over the count of the word before plus ``PRIOR_WORDS``. Words are told apart by 64-bit hashes.
    A null text counts as empty: one token, the end. Null ids are learned from; repeated rows each count; no rows
    give none.
    """
    blocks = stored(texts_of(docs, id_col, text_col).mapInArrow(make_blocks, BLOCKS), "blocks")
    held = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    shards = -(-(blocks.agg(F.sum(held)).first()[0] or 1) // SHARD_TOKENS)
    asked = blocks.mapInArrow(lambda b: ask(b, shards), ASKED)
    answers = stored(asked.groupBy("shard").applyInArrow(answer, ANSWERS), "answers")
    shares = answers.groupBy("shard").agg(F.first("distinct").alias("distinct"), F.first("total").alias("total"))
    distinct, tokens = shares.agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        return score_block(block.to_pylist()[0], found.to_pylist(), shards, tokens, distinct)

    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    given = answers.select("shard", "block", "weights", "counts")
    return blocks.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(score, result)
