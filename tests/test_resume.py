"""Resumable runs, their marks, and streams: late files, new accounts and repeated ids."""

import datetime as dt
import json
from pathlib import Path

import pytest

from trailhead.operators.marks import filter_since
from trailhead.plans import resume
from trailhead.plans.resume import archive_run, office_audit_backfill, published_marks, run_incremental, stored_events
from trailhead.session import new_run_dir
from trailhead.streaming.archive import ARCHIVE_SCHEMA, stream_archive
from trailhead.streaming import store
from trailhead.streaming.dedupe import new_events

MARCH = dt.datetime(2024, 3, 1)


def entry(account, day, landed, event_id, time=None):
    """One made-up archive entry in a file of its own."""
    path = f"AWSLogs/{account}/CloudTrail/us-east-1/2024/03/{day:02d}/{event_id}-{landed}.json.gz"
    record = {"eventID": event_id, "eventTime": time or f"2024-03-{day:02d}T00:00:00Z", "eventName": "CreateUser"}
    return path, MARCH + dt.timedelta(days=landed), 0, json.dumps(record)


def test_rerun_takes_files_of_any_day_and_new_accounts_in_full(spark):
    old = [entry("111111111111", 25, 25, "a"), entry("111111111111", 26, 26, "b")]
    new = [entry("111111111111", 5, 27, "late"), entry("222222222222", 2, 3, "first"), entry("222222222222", 27, 27, "c")]
    out = new_run_dir(spark, "test_archive")
    read = lambda rows: spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    as_of = "2024-03-31T00:00:00Z"
    assert archive_run(spark, read(old), out, as_of).count() == 2
    assert archive_run(spark, read(old), out, as_of).count() == 0
    added = archive_run(spark, read(old + new), out, as_of).collect()
    assert sorted(r["timestamp"].day for r in added) == [2, 5, 27]


def test_marks_are_read_while_another_feed_still_writes_its_own(spark):
    out = new_run_dir(spark, "test_marks")
    Path(f"{out.removeprefix('file:')}/marks/run=okta-1/_temporary").mkdir(parents=True)
    assert published_marks(spark, out).count() == 0
    archive_run(spark, spark.createDataFrame([entry("111111111111", 25, 25, "a")], ARCHIVE_SCHEMA), out, "2024-03-31T00:00:00Z")
    assert [r["scope"] for r in published_marks(spark, out).collect()] == ["111111111111"]


def test_stream_writes_an_id_once_whatever_its_day(spark):
    base = new_run_dir(spark, "test_stream")
    for k, row in enumerate([entry("111111111111", 5, 5, "a"), entry("111111111111", 5, 6, "a", "2024-03-06T00:00:00Z")]):
        spark.createDataFrame([row], ARCHIVE_SCHEMA).write.parquet(f"{base}/landing/{k}")
        stream_archive(spark, f"{base}/landing/*", f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert store.stored_events(spark, f"{base}/out").count() == 1


def test_stream_dedupe_keeps_new_ids_that_land_late(spark):
    schema = "id string, ingested_at timestamp, timestamp timestamp"
    row = lambda i, day: (i, MARCH + dt.timedelta(days=day), MARCH)
    stored = spark.createDataFrame([row("a", 10), row("b", 2)], schema)
    batch = spark.createDataFrame([row("a", 10), row("new", 1), row("new", 1)], schema)
    assert [r["id"] for r in new_events(batch, stored).collect()] == ["new"]


def test_ledger_run_appends_only_new_transactions(spark):
    """Made-up payments; the second is seen pending, then posted a day later."""
    payment = lambda i, day, landed: (
        "mercury", "a1", MARCH + dt.timedelta(days=landed), json.dumps({"id": i, "postedAt": f"2024-03-{day:02d}T00:00:00Z"})
    )
    txns = lambda rows: spark.createDataFrame(rows, "source string, account_id string, landed_at timestamp, record string")
    accounts = spark.createDataFrame([("mercury", "a1", '{"id": "a1"}')], "source string, account_id string, record string")
    out, old = new_run_dir(spark, "test_ledger"), [payment("x", 2, 2), payment("y", 3, 3)]
    run = lambda rows: run_incremental(
        spark, "mercury", txns(rows), out, "2024-04-01T00:00:00Z", overlap=dt.timedelta(days=2), other=accounts
    ).count()
    assert run(old) == 2
    assert run([*old, payment("y", 4, 4), payment("late", 2, 5), payment("z", 9, 9)]) == 2
    assert run([*old, payment("z", 9, 9)]) == 0
    mark = published_marks(spark, out).collect()
    assert [(m["source"], m["scope"], m["kind"], m["mark_ts"].day) for m in mark] == [("mercury", "", "event_time", 9)]


@pytest.mark.parametrize("blobs_per_run", [1, 2, 100])
def test_office_audit_backfill_reads_every_blob_once(spark, tmp_path, blobs_per_run):
    blobs = [(k, "t", "Audit.General", f"b{k}", MARCH + dt.timedelta(days=d)) for k, d in ((1, 0), (2, 1), (3, 5))]
    spark.createDataFrame(blobs, "seq long, tenant_id string, content_type string, content_id string, created timestamp") \
        .write.parquet(f"{tmp_path}/m365_blobs.parquet")
    record = lambda i, user: json.dumps({"Id": i, "UserId": user, "Workload": "Exchange", "Operation": "Send"})
    rows = [("t", "b1", 0, record("x", "first")), ("t", "b3", 0, record("x", "again")), ("t", "b2", 0, record("y", "u"))]
    spark.createDataFrame(rows, "tenant_id string, content_id string, pos int, record string") \
        .write.parquet(f"{tmp_path}/m365_records.parquet")
    out = new_run_dir(spark, "test_backfill")
    for _ in range(2):
        events = office_audit_backfill(spark, str(tmp_path), out, blobs_per_run=blobs_per_run).collect()
        assert sorted(e["actor"] for e in events) == ["first", "u"]
        assert stored_events(spark, out).count() == 2
    assert [(m["stream"], m["mark_id"]) for m in published_marks(spark, out).collect()] == [("Audit.General", "b3")]
    # The second backfill starts from the marks, so it reads no blob again.
    assert spark.read.parquet(f"{out}/marks").where("kind = 'blob'").count() == {1: 3, 2: 2, 100: 1}[blobs_per_run]


def test_a_first_run_compares_no_record_with_a_floor(spark, monkeypatch):
    """The records are made up."""
    record = json.dumps({"uuid": "a", "eventType": "user.session.start", "published": "2024-03-02T00:00:00Z"})
    landed = spark.createDataFrame([("example.org", MARCH, record)], "org_domain string, landed_at timestamp, record string")
    out, compared = new_run_dir(spark, "test_first_run"), []
    monkeypatch.setattr(resume, "filter_since", lambda rows, *a, **k: compared.append(1) or filter_since(rows, *a, **k))
    assert run_incremental(spark, "okta", landed, out, MARCH).count() == 1 and not compared
    assert run_incremental(spark, "okta", landed, out, MARCH).count() == 0 and compared
