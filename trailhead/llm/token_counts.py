"""Token counts under a unigram model, scored along a trie of the corpus's distinct words."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from trailhead.llm.tables import texts_of

KNOWN_WORDS = 3 << 19
WORD_START = "▁"


def rank_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces by Zipf's law over their rank, for vocabularies without scores."""
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    return {piece: -math.log(r + 1) - total for r, piece in enumerate(pieces)}


class WordTrie:
    """Numbers of pieces in the likeliest segmentation of words.

    Distinct words are taken in sorted order, which walks their trie depth first. Each trie node, that is each
    distinct prefix, gets its forward score and its number of pieces once; only the path to the current word is held.
    A character that no piece covers is spelled in bytes, each worth the rarest piece. Of equally likely
    segmentations, the one with the longest last piece counts.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 1
        self.known: dict[bytes, int] = {}

    def learn(self, words: list[bytes]) -> None:
        """Store the counts of new words, UTF-8 encoded."""
        get, longest = self.scores.get, self.longest
        best, count, before = [0.0], [0], ""
        for text in sorted(WORD_START + w.decode() for w in words):
            shared = 0
            for x, y in zip(before, text):
                if x != y:
                    break
                shared += 1
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                top, n = -math.inf, 0
                for begin in range(max(0, end - longest), end):
                    score = get(text[begin:end])
                    if score is not None and best[begin] + score > top:
                        top, n = best[begin] + score, count[begin] + 1
                if text[end - 1] not in self.scores:
                    size = len(text[end - 1].encode())
                    if best[end - 1] + size * self.byte_score > top:
                        top, n = best[end - 1] + size * self.byte_score, count[end - 1] + size
                best.append(top)
                count.append(n)
            self.known[text[1:].encode()] = count[-1]
            before = text

    def count(self, text: bytes) -> tuple[int, int]:
        """Words and pieces of a UTF-8 text. The stored counts are dropped when they exceed ``KNOWN_WORDS``."""
        words = text.split()
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > KNOWN_WORDS:
                self.known, found = {}, [None] * len(words)
            self.learn(list({w for w, n in zip(words, found) if n is None}))
            found = map(self.known.__getitem__, words)
        return len(words), sum(found)


@lru_cache(maxsize=1)
def _trie(scores: tuple[tuple[str, float], ...]) -> WordTrie:
    """One trie for all tasks that a Python worker runs."""
    return WordTrie(dict(scores))


def count_tokens(
    docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Words and tokens of every whole text: ``doc_id, n_words, n_tokens``.

    Words stand between ASCII white space; ``scores`` has the log-probability of every piece, with a word's start
    written as U+2581. Each task counts its own documents, without a shuffle. A null text counts as empty, with no
    tokens; null and repeated ids keep their rows; no rows give none; other columns are not read.
    """
    fixed = tuple(scores.items())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(fixed)
        for batch in batches:
            found = [trie.count(t.as_py() or b"") for t in batch.column(1)]
            words, tokens = pa.array([w for w, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), words, tokens], ["doc_id", "n_words", "n_tokens"])

    return texts_of(docs, id_col, text_col).mapInArrow(count, "doc_id long, n_words long, n_tokens long")
