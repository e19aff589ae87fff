"""The Merkle manifest against a plain construction of the tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from trailhead.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, received string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root of a list of digests and, for each, its siblings from the lowest level up as (left, right)."""
    paths = [[] for _ in nodes]
    held = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, holders = [], []
        for k in range(0, len(nodes), 8):
            run = nodes[k : k + 8]
            for i in range(len(run)):
                for member in held[k + i]:
                    paths[member].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(sha(*run))
            holders.append([m for h in held[k : k + 8] for m in h])
        nodes, held = above, holders
    return nodes[0], paths


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {}
    for g in langs:
        own = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        inner[g] = (own, *tree([leaf(r, r[4]) for r in own]))
    root, outer = tree([inner[g][1] for g in langs])
    out = []
    for g, upper in zip(langs, outer):
        own, subroot, paths = inner[g]
        for r, path in zip(own, paths):
            steps = path + upper
            folded = leaf(r, r[6])
            for left, right in steps:
                folded = sha(left, folded, right)
            proof = sha(*[left + right for left, right in steps])
            out.append((r[0], leaf(r, r[4]), subroot, root, proof, folded, folded == root))
    return out


def made_up(sizes):
    """Rows made up for the test: languages of the given sizes, every fourth text changed in the received copy."""
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            text = None if n % 11 == 5 else "" if n % 11 == 6 else f"Text {n} é"
            received = text.lower() if text and n % 4 == 0 else text
            rows.append((n * 7 % 10007, None if n % 5 == 0 else "web", lang, None if n % 7 == 0 else n, text, "x", received))
            n += 1
    return rows


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 9, None: 1}, {"en": 8, "de": 64, "fr": 65, None: 3, "": 1, "zz": 2, "é": 7, "a": 1, "b": 1, "c": 9},
])
def test_equals_plain_tree(spark, sizes):
    rows = made_up(sizes)
    got = manifest.verify_copies(spark.createDataFrame(rows, SCHEMA), "received")
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows))


def test_more_rows_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    rows = made_up({"en": 600, "de": 9, None: 70})
    got = manifest.verify_copies(spark.createDataFrame(rows, SCHEMA), "received")
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows))


def test_odd_rows(spark):
    """Null and repeated keys, repeated rows, and an empty table."""
    rows = [(None, None, None, None, None, None, None)] * 2 + [(4, "a", "en", 1, "One.", "", "One.")] * 3
    rows += [(4, "a", "en", 1, "Two.", "", "two.")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, manifest.verify_copies(docs, "received").collect()), key=str)
    assert got == sorted(expected(rows), key=str)
    assert manifest.verify_copies(docs.limit(0), "received").count() == 0


def test_path_folds_to_root(spark):
    docs = spark.createDataFrame(made_up({"en": 20, "de": 3}), SCHEMA)
    made = manifest.merkle_manifest(docs, carried=["source"])
    assert made.columns == ["doc_id", "leaf", "subroot", "root", "path", "source"]
    assert made.where(manifest.fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
