"""Canonical, length-limited Huffman codes for token ids, packed and decoded with numpy."""

from __future__ import annotations

import numpy as np

SEGMENT = 64


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for positive counts, by package-merge.

    Each level pairs up the cheapest items of the level before and merges the pairs with the symbols. Only which
    items are symbols is kept, as a level's chosen symbols are always its cheapest ones.
    """
    n = len(counts)
    if n == 1:
        return np.ones(1, np.uint8)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    merged, kinds = leaves, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        kinds.append(by_weight < n)
    lengths = np.zeros(n, np.uint8)
    take = 2 * n - 2
    for kind in reversed(kinds):
        chosen = int(kind[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes: the lengths alone determine them. Shorter codes come first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.uint32), lengths[order].astype(np.uint8)
        self.longest = int(self.lengths[-1]) if len(ids) else 1
        spans = np.left_shift(1, self.longest - self.lengths.astype(np.int64))
        begins = np.concatenate([[0], np.cumsum(spans)[:-1]]) if len(ids) else np.zeros(0, np.int64)
        size = int(self.ids.max()) + 1 if len(ids) else 0
        self.code, self.bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[self.ids] = begins >> (self.longest - self.lengths.astype(np.int64))
        self.bits[self.ids] = self.lengths
        self.id_of, self.bits_of = np.zeros(1 << self.longest, np.uint32), np.ones(1 << self.longest, np.uint8)
        filled = int(spans.sum())
        self.id_of[:filled], self.bits_of[:filled] = np.repeat(self.ids, spans), np.repeat(self.lengths, spans)

    @classmethod
    def of_counts(cls, ids: np.ndarray, counts: np.ndarray, longest: int = 16) -> Codebook:
        """The best codes for these counts; ``longest`` is raised if so many ids need longer codes."""
        if not len(ids):
            return cls(ids, np.zeros(0, np.uint8))
        return cls(ids, code_lengths(counts, max(longest, (len(ids) - 1).bit_length())))

    def pack(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The codes of ``ids`` as a bit string, and the bits that each run of ``SEGMENT`` ids takes."""
        if not len(ids):
            return b"", b""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        shifted = self.code[ids] << (64 - bits - (starts & 31)).astype(np.uint64)
        word, words = starts >> 5, int(ends[-1] >> 5) + 2
        # Codes never share a bit, so sums join them; sums below 2^53 are exact in floating point.
        high = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), words)
        low = np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), words)
        payload = (high + low).astype(np.uint64).astype(">u4").tobytes()[: int(ends[-1] + 7) // 8]
        return payload, np.add.reduceat(bits, np.arange(0, len(ids), SEGMENT)).astype("<u2").tobytes()

    def unpack(self, payload: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """The ``n`` ids of a bit string. All segments are decoded side by side, one id of each at a time."""
        if not n:
            return np.zeros(0, np.uint32)
        taken = np.frombuffer(checkpoints, "<u2").astype(np.int64)
        at = np.cumsum(taken) - taken
        raw = np.frombuffer(payload + bytes(8), np.uint8)
        window = np.zeros(len(raw) - 4, np.int64)
        for k in range(5):
            window <<= 8
            window |= raw[k : len(raw) - 4 + k]
        out = np.zeros((SEGMENT, len(at)), np.uint32)
        drop, mask = 40 - self.longest, (1 << self.longest) - 1
        for row in out:
            code = (window.take(at >> 3, mode="clip") >> (drop - (at & 7))) & mask
            row[:] = self.id_of[code]
            at += self.bits_of[code]
        return out.T.ravel()[:n]
