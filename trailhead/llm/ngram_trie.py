"""A compact two-level n-gram trie: Elias-Fano pointers, relative successors and quantised weights, memory-mapped."""

from __future__ import annotations

import tempfile

import numpy as np

# Weights are logarithms to base 2 in steps of 1 / STEPS; 0 stands for an n-gram that the trie lacks.
STEPS = 1024
_ONES = np.array([bin(b).count("1") for b in range(256)], np.int64)
_PLACE = np.array([[([i for i in range(8) if b >> i & 1] + [0] * 8)[k] for k in range(8)] for b in range(256)], np.int64)


class EliasFano:
    """A rising sequence in about two bits a value plus the low bits, which take whole bytes here."""

    def __init__(self, values: np.ndarray):
        n = max(1, len(values))
        spread = int(values[-1]) // n if len(values) else 0
        self.width = -(-spread.bit_length() // 8)
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width]
        high = (values.astype(np.int64) >> (8 * self.width)) + np.arange(len(values))
        bits = np.zeros((int(high[-1]) // 64 + 1) * 64 if len(values) else 64, np.uint8)
        bits[high] = 1
        self.low, self.high = np.ascontiguousarray(low), np.packbits(bits, bitorder="little").reshape(-1, 8)
        self.ranks = np.concatenate([[0], np.cumsum(_ONES[self.high].sum(1))])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Values at the given places: the at-th set bit of the high part, less its place, and the low bits."""
        word = np.searchsorted(self.ranks, at, "right") - 1
        octets = self.high[word]
        upto = np.cumsum(_ONES[octets], 1)
        left = at - self.ranks[word]
        octet = (upto <= left[:, None]).sum(1)
        row = np.arange(len(at))
        left = left - np.where(octet > 0, upto[row, octet - 1], 0)
        high = word * 64 + octet * 8 + _PLACE[octets[row, octet], left] - at
        value = np.zeros(len(at), np.int64)
        for k in range(self.width):
            value |= self.low[at, k].astype(np.int64) << (8 * k)
        return value | high << (8 * self.width)


def _mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped temporary file, which has no name and goes with the last reference."""
    if not values.size:
        return values
    file = tempfile.TemporaryFile()
    values.tofile(file)
    file.flush()
    return np.memmap(file, values.dtype, "r", shape=values.shape)


class NgramTrie:
    """Words with their exact counts, and below each the words that follow it with quantised counts.

    ``context`` and ``follower`` are hashes of words; follower 0 stands for the context's own count.
    """

    def __init__(self, context: np.ndarray, follower: np.ndarray, counts: np.ndarray):
        order = np.lexsort((follower, context))
        context, follower, counts = context[order], follower[order], counts[order]
        first = np.ones(len(order), bool)
        first[1:] = (context[1:] != context[:-1]) | (follower[1:] != follower[:-1])
        starts = np.flatnonzero(first)
        counts = np.add.reduceat(counts, starts) if len(starts) else counts
        context, follower = context[starts], follower[starts]
        seen = counts > 0
        context, follower, counts = context[seen], follower[seen], counts[seen]
        own = follower == 0
        words, node = np.unique(context, return_inverse=True)
        self.words, exact = _mapped(words), np.zeros(len(words), np.int64)
        exact[node[own]] = counts[own]
        self.own = _mapped(exact)
        held = np.bincount(node[~own], minlength=len(words))
        self.pointers = EliasFano(np.concatenate([[0], np.cumsum(held)]))
        self.pointers.low, self.pointers.high = _mapped(self.pointers.low), _mapped(self.pointers.high)
        self.followers = _mapped(follower[~own])
        self.weights = _mapped((1 + np.round(np.log2(counts[~own]) * STEPS)).astype("<u2"))
        self.distinct, self.total = int(own.sum()), int(counts[own].sum())

    def find(self, context: np.ndarray, follower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair, the quantised weight (0: none); for each with follower 0, in order, the exact count."""
        weights = np.zeros(len(context), "<u2")
        own = follower == 0
        if not len(self.words):
            return weights, np.zeros(int(own.sum()), np.int64)
        node = np.minimum(np.searchsorted(self.words, context), len(self.words) - 1)
        known = self.words[node] == context
        counts = np.where(known[own], self.own[node[own]], 0)
        ask = np.flatnonzero(known & ~own)
        # Binary search for the follower among those of its own context only.
        low, end, wanted = self.pointers[node[ask]], self.pointers[node[ask] + 1], follower[ask]
        high, last = end.copy(), max(0, len(self.followers) - 1)
        while len(self.followers) and (open_ := low < high).any():
            middle = (low + high) >> 1
            less = open_ & (self.followers[np.minimum(middle, last)] < wanted)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        if len(self.followers):
            at = np.minimum(low, last)
            hit = (low < end) & (self.followers[at] == wanted)
            weights[ask[hit]] = self.weights[at[hit]]
        return weights, counts


def weight_counts(weights: np.ndarray) -> np.ndarray:
    """The counts that quantised weights stand for."""
    return np.where(weights > 0, np.exp2((weights.astype(np.float64) - 1) / STEPS), 0.0)
