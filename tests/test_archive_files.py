"""Reading a tree of gzipped archive log files: log folders only, one row per entry, unreadable log files fail."""

import gzip
import json
import os

import pytest

from trailhead.sources.archive import read_archive_files
from trailhead.sources.cloudtrail import normalize_cloudtrail, trail_log_entries


def put(root, key, text):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as fh:
        fh.write(text)


def test_tree_to_events(spark, tmp_path):
    root = str(tmp_path)
    log = "AWSLogs/o-abc/123456789012/CloudTrail/us-east-1/2024/03/05/a.json.gz"
    recs = [{"eventID": f"e{i}", "eventTime": "2024-03-05T10:00:00Z", "eventName": "GetObject",
             "recipientAccountId": "123456789012"} for i in range(3)]
    put(root, log, json.dumps({"Records": recs}))
    # Digest and insight files are never opened: these are not JSON at all.
    put(root, "AWSLogs/123456789012/CloudTrail-Digest/us-east-1/2024/03/05/d.json.gz", "not json")
    put(root, "AWSLogs/123456789012/CloudTrail-Insight/us-east-1/2024/03/05/i.json.gz", "not json")
    rows = read_archive_files(spark, root)
    got = sorted((r["path"], r["pos"], json.loads(r["record"])["eventID"]) for r in rows.collect())
    assert got == [(log, 0, "e0"), (log, 1, "e1"), (log, 2, "e2")]
    events = normalize_cloudtrail(trail_log_entries(rows)).collect()
    assert sorted(e["type"] for e in events) == ["object_get"] * 3


def test_unreadable_log_file_fails(spark, tmp_path):
    root = str(tmp_path)
    put(root, "AWSLogs/123456789012/CloudTrail/us-east-1/2024/03/05/bad.json.gz", '{"Records": "truncated')
    with pytest.raises(Exception):
        read_archive_files(spark, root).collect()


def test_file_stream_takes_late_files_once(spark, tmp_path):
    from trailhead.streaming.archive import stream_archive_files
    from trailhead.streaming.store import stored_events

    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")

    def log(day, name, ids):
        recs = [{"eventID": i, "eventTime": f"2024-03-{day:02d}T10:00:00Z", "eventName": "ListObjects"} for i in ids]
        put(land, f"AWSLogs/123456789012/CloudTrail/us-east-1/2024/03/{day:02d}/{name}.json.gz",
            json.dumps({"Records": recs}))

    log(5, "a", ["e1", "e2"])
    log(6, "b", ["e3"])
    stream_archive_files(spark, land, out, ck).awaitTermination()
    # A late file in an old day folder, re-delivering e2 and adding e4.
    log(5, "late", ["e2", "e4"])
    stream_archive_files(spark, land, out, ck).awaitTermination()
    stream_archive_files(spark, land, out, ck).awaitTermination()
    ids = [r["id"] for r in stored_events(spark, out).collect()]
    assert len(ids) == len(set(ids)) == 4
