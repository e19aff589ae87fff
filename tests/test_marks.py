"""Resume rules: floors, the since filter, next marks and the office-audit blob window."""

import datetime as dt

from trailhead.operators.marks import (
    blob_high_water,
    event_high_water,
    filter_since,
    resolve_floors,
    select_new_blobs,
)

T = dt.datetime


def test_resolve_floors_by_feed(spark):
    scopes = spark.createDataFrame(
        [("okta", "a"), ("okta", "b"), ("guardduty", "d"), ("guardduty", "e"), ("coinbase", "coinbase"),
         ("mercury", "mercury")], "source string, scope string")
    marks = spark.createDataFrame(
        [("okta", "a", T(2024, 3, 10)), ("guardduty", "d", T(2024, 3, 10)), ("guardduty", "e", T(2024, 3, 1)),
         ("coinbase", "coinbase", T(2024, 3, 1))], "source string, scope string, mark_ts timestamp")
    out = {(r["source"], r["scope"]): (r["floor"], r["strict"])
           for r in resolve_floors(scopes, marks, since="2024-03-05T00:00:00Z").collect()}
    assert out[("okta", "a")] == (T(2024, 3, 10), False)
    assert out[("okta", "b")] == (T(2024, 3, 5), False)
    assert out[("guardduty", "d")] == (T(2024, 3, 10), True)
    assert out[("guardduty", "e")] == (T(2024, 3, 5), False)
    assert out[("coinbase", "coinbase")] == (T(2024, 3, 1), True)
    assert out[("mercury", "mercury")] == (T(2024, 3, 5), False)
    none = resolve_floors(scopes.where("source = 'okta'"), None).collect()
    assert all(r["floor"] is None for r in none)


def test_filter_since_boundaries(spark):
    rows = spark.createDataFrame(
        [("s", T(2024, 3, 5), True, "at"), ("s", T(2024, 3, 4), True, "before"), ("s", T(2024, 3, 1), False, "bad"),
         ("t", T(2024, 3, 5), True, "t-at"), ("u", T(2000, 1, 1), True, "no-floor")],
        "scope string, timestamp timestamp, ts_reliable boolean, tag string")
    floors = spark.createDataFrame([("s", T(2024, 3, 5), False), ("t", T(2024, 3, 5), True)],
                                   "scope string, floor timestamp, strict boolean")
    kept = {r["tag"] for r in filter_since(rows, floors).collect()}
    assert kept == {"at", "bad", "no-floor"}


def test_event_high_water_never_goes_back(spark):
    rows = spark.createDataFrame(
        [("okta", "a", T(2024, 3, 2), True), ("okta", "a", T(2024, 3, 9), False), ("okta", "b", T(2024, 3, 3), True)],
        "source string, scope string, timestamp timestamp, ts_reliable boolean")
    prev = spark.createDataFrame([("okta", "a", T(2024, 3, 1)), ("okta", "b", T(2024, 3, 7)), ("okta", "c", T(2024, 3, 4))],
                                 "source string, scope string, mark_ts timestamp")
    out = {r["scope"]: r["mark_ts"] for r in event_high_water(rows, prev).collect()}
    assert out == {"a": T(2024, 3, 2), "b": T(2024, 3, 7), "c": T(2024, 3, 4)}


def test_blob_window_with_current_and_stale_marks(spark):
    listing = spark.createDataFrame(
        [(1, "t", "Audit.Exchange", "x1", T(2024, 3, 9, 1)), (2, "t", "Audit.Exchange", "x2", T(2024, 3, 9, 2)),
         (3, "t", "Audit.Exchange", "x3", T(2024, 3, 9, 3)), (4, "t", "Audit.Exchange", "x2", T(2024, 3, 9, 4)),
         (5, "t", "Audit.Exchange", "x5", T(2024, 3, 9, 5)), (6, "t", "Audit.General", "g1", T(2024, 3, 9, 6)),
         (7, "t", "Audit.General", "g2", T(2024, 3, 7, 6)), (8, "t", "DLP.All", "d1", T(2024, 3, 9, 6))],
        "seq long, tenant_id string, content_type string, content_id string, created timestamp")
    marks = spark.createDataFrame([("t", "Audit.Exchange", "x2"), ("t", "Audit.General", "g2")],
                                  "tenant_id string, content_type string, content_id string")
    picked = select_new_blobs(listing, marks, as_of="2024-03-10T00:00:00Z",
                              content_types=("Audit.Exchange", "Audit.General"))
    assert sorted(r["seq"] for r in picked.collect()) == [5, 6]
    nxt = {r["content_type"]: r["content_id"] for r in blob_high_water(picked, marks).collect()}
    assert nxt == {"Audit.Exchange": "x5", "Audit.General": "g1"}


def test_findings_resume_strictly_after_their_mark(spark, tmp_path):
    import json

    from trailhead.plans.resume import run_incremental

    def finding(i, updated):
        return ("d1", T(2024, 3, 5, i), json.dumps({"Id": f"f{i}", "AccountId": "1", "UpdatedAt": updated}))

    schema = "detector_id string, landed_at timestamp, finding string"
    first = spark.createDataFrame([finding(1, "2024-03-05T01:00:00Z")], schema)
    out = str(tmp_path)
    a = run_incremental(spark, "guardduty", first, out, as_of="2024-03-06T00:00:00Z")
    assert a.count() == 1
    again = spark.createDataFrame([finding(1, "2024-03-05T01:00:00Z"), finding(2, "2024-03-05T01:00:00Z"),
                                   finding(3, "2024-03-05T02:00:00Z")], schema)
    b = run_incremental(spark, "guardduty", again, out, as_of="2024-03-06T00:00:00Z")
    # f2 sits exactly at the stored mark and is dropped; f1 is already stored; only f3 is new.
    assert [r["timestamp"] for r in b.collect()] == [T(2024, 3, 5, 2)]
