"""Comparison of event tables: made-up events, of which some are missing, changed or repeated on one side."""

import datetime as dt
from collections import Counter

from trailhead.operators.compare import compare_tables, differing_leaves, write_digested
from trailhead.session import new_run_dir

SCHEMA = "id string, source string, type string, actor string, timestamp timestamp, org string, payload string"
AT = dt.datetime(2024, 3, 1)


def event(i, actor="a", payload='{"a": 1, "b": [2]}'):
    return f"e{i}", "okta", "login", actor, AT, None if i % 50 == 0 else "o", payload


def test_finds_every_difference_and_reads_little(spark):
    old = [event(i) for i in range(3000)] + [event(5)] * 2 + [event(6, payload="not json")]
    new = [event(i, payload='{"b":[2],"a":1}') for i in range(3000) if i != 7] + [event(8, "b"), event(9, payload="{}")]
    base, plain = new_run_dir(spark, "test_compare"), lambda r: (*r[:6], r[6].replace('{"b":[2],"a":1}', '{"a": 1, "b": [2]}'))
    for name, rows in (("old", old), ("new", new)):
        write_digested(spark.createDataFrame(rows, SCHEMA), f"{base}/{name}")
    a, b = Counter(old), Counter(map(plain, new))
    want = sorted(str((*r[:6], a[r], b[r])) for r in {*a, *b} if a[r] != b[r])
    assert sorted(str(tuple(r)) for r in compare_tables(spark, f"{base}/old", f"{base}/new").collect()) == want
    swapped = compare_tables(spark, f"{base}/new", f"{base}/old").select(*SCHEMA.replace(",", "").split()[:-2:2], "new_copies", "old_copies")
    assert sorted(str(tuple(r)) for r in swapped.collect()) == want
    assert differing_leaves(spark, f"{base}/old", f"{base}/new").count() <= 5
    assert compare_tables(spark, f"{base}/old", f"{base}/old").count() == 0
