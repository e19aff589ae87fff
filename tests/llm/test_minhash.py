"""Near-duplicates by word shingles against a comparison of all pairs."""

import random

import numpy as np

from trailhead.llm import minhash
from trailhead.llm.minhash import shingle_hashes, similar_documents, sketch

SCHEMA = "doc_id long, text string, size string, node string"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Class of every row by comparing all sets with each other."""
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root[top(i)] = top(j)
    out = []
    for i, (r, s) in enumerate(zip(rows, sets)):
        ids = [rows[j][0] for j in range(len(rows)) if top(j) == top(i) and rows[j][0] is not None]
        least = min(ids) if ids else None
        out.append((r[0], len(s), least, r[0] == least))
    return sorted(out, key=str)


def made_up(families, variants, seed=1, length=200):
    """Texts made up for the test: in each family an original, changed a little more in each further text."""
    rng = random.Random(seed)
    rows = []
    for _ in range(families):
        original = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(20, length))]
        for k in range(variants):
            text = list(original)
            for _ in range(rng.randrange(k + 1)):
                text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows) * 7 % 9973, " ".join(text), "", ""))
    return rows


def test_equals_all_pairs(spark):
    rows = made_up(40, 8)
    assert sorted(map(tuple, similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()), key=str) == expected(rows)


def test_large_buckets_meet_in_parts(spark, monkeypatch):
    monkeypatch.setattr(minhash, "GROUP", 8)
    monkeypatch.setattr(minhash, "SHARE", 4)
    rows = made_up(3, 60, seed=2)
    assert sorted(map(tuple, similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()), key=str) == expected(rows)


def test_odd_rows(spark):
    """Nulls, empty and very short texts, repeated rows, one very long text, and an empty table."""
    long = " ".join(f"v{i}" for i in range(60000))
    rows = [(1, None), (2, ""), (3, " \t"), (4, "One two"), (5, "one  TWO"), (5, "one two"), (None, "One two"), (None, None),
            (None, "lonely words here"), (8, long), (9, long + " more"), (10, "one two three four five"), (3, "É a b c d e")]
    docs = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    got = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    assert [r[:3] for r in got] == [r[:3] for r in expected(rows)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_sketches_estimate_similarity():
    """Coordinates of sets of any size are all filled, and agree as often as the sets are similar."""
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 100, 5000):
        error = []
        for _ in range(40):
            pool = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
            a, b = np.unique(pool[:size]), np.unique(pool[size // 5 : size + size // 5])
            true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
            one, other = sketch(a), sketch(b)
            assert one.max() < minhash.EMPTY
            error.append((one == other).mean() - true)
        assert abs(np.mean(error)) < 0.03 and np.std(error) < 0.06


def test_shingle_hashes():
    assert len(shingle_hashes(b"a b c d e f a b c d e", 5)) == 6
    assert len(shingle_hashes(b"a b", 5)) == 1 and len(shingle_hashes(b" ", 5)) == 0
