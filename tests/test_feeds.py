"""Alert, tabular and ledger feeds: states and severity bands, bound columns, decisions, direction and actors."""

import datetime as dt
import hashlib
import json

from trailhead.operators.pages import read_api_pages
from trailhead.operators.tabular import read_query_tables
from trailhead.sources.cloudwatch import normalize_cloudwatch
from trailhead.sources.guardduty import normalize_guardduty
from trailhead.sources.ledger import normalize_coinbase, normalize_mercury, select_wallets
from trailhead.sources.registry import normalize_registry
from trailhead.sources.security_log import normalize_security_log

AS_OF = "2024-04-01T00:00:00Z"
L = dt.datetime(2024, 3, 5, 12)


def sha(s):
    return hashlib.sha256(s.encode()).hexdigest()


def test_cloudwatch_states_and_enrichment(spark):
    good = {"AlarmName": "cpu", "Timestamp": "2024-03-05T10:00:00.5Z", "HistoryItemType": "StateUpdate",
            "HistorySummary": "to alarm",
            "HistoryData": json.dumps({"oldState": {"stateValue": "OK"}, "newState": {"stateValue": "ALARM"}})}
    bad = {"AlarmName": "gone", "Timestamp": "2024-03-05T11:00:00Z", "HistoryItemType": "StateUpdate",
           "HistorySummary": "s", "HistoryData": json.dumps({"newState": {"stateValue": 5}})}
    config = {"AlarmName": "cpu", "HistoryItemType": "ConfigurationUpdate", "Timestamp": "2024-03-05T11:00:00Z"}
    hist = spark.createDataFrame([("r", L, json.dumps(x)) for x in (good, bad, config)],
                                 "region string, landed_at timestamp, item string")
    defs = spark.createDataFrame(
        [("r", 0, json.dumps({"AlarmName": "cpu", "Namespace": "A", "MetricName": "m0"})),
         ("r", 1, json.dumps({"AlarmName": "cpu", "Namespace": "B", "MetricName": "m1"})),
         ("r", 2, json.dumps({"AlarmName": "", "Namespace": "C", "MetricName": "m2"}))],
        "region string, pos int, alarm string")
    out = {r["alarm_name"]: r for r in normalize_cloudwatch(hist, defs, AS_OF).collect()}
    assert set(out) == {"cpu", "gone"}
    cpu = out["cpu"]
    assert (cpu["namespace"], cpu["metric_name"], cpu["severity"]) == ("B", "m1", "high")
    assert cpu["reason"] == "to alarm"
    content = sha(good["HistoryData"] + good["HistorySummary"])
    assert cpu["id"] == sha(f"aws:cloudwatch:r:cpu:1709632800500000000:{content}")
    gone = out["gone"]
    assert (gone["old_state"], gone["new_state"], gone["namespace"], gone["severity"]) == ("unknown", "unknown", "", "info")


def test_guardduty_bands_and_missing_id(spark):
    sev = [3.9, 4.0, 6.9, 7.0]
    rows = [("d", L, json.dumps({"Id": f"f{i}", "AccountId": "1", "Severity": s, "UpdatedAt": "2024-03-05T10:00:00Z",
                                  "Service": {"Archived": False, "Count": 2.7}}))
            for i, s in enumerate(sev)]
    no_id = json.dumps({"AccountId": "1", "Severity": "high"})
    rows.append(("d", L, no_id))
    df = spark.createDataFrame(rows, "detector_id string, landed_at timestamp, finding string")
    out = {r["id"]: r for r in normalize_guardduty(df, AS_OF).collect()}
    labels = [out[sha(f"aws:guardduty:f{i}")]["severity_label"] for i in range(4)]
    assert labels == ["low", "medium", "medium", "high"]
    assert out[sha("aws:guardduty:f0")]["count"] == 2 and out[sha("aws:guardduty:f0")]["archived"] is False
    missing = out[sha("aws:guardduty:" + no_id)]
    assert missing["severity"] is None and missing["severity_label"] is None and missing["ts_reliable"] is False


def page(columns, rows):
    return json.dumps({"tables": [{"name": "t", "columns": [{"name": c, "type": "string"} for c in columns],
                                   "rows": rows}]})


def test_tabular_binding_by_name(spark):
    p1 = page(["TimeGenerated", "OperationName", "Tag"], [["t1", "Push", 5], ["t2", "Delete", "v"]])
    p2 = page(["Tag", "OperationName", "TimeGenerated"], [["v3", "Push", "t3"]])
    empty = json.dumps({"tables": []})
    df = spark.createDataFrame([("a", p1), ("b", p2), ("c", empty)], "page_id string, page string")
    out = {(r["page_id"], r["row"]): r for r in read_query_tables(df, ["TimeGenerated", "OperationName"], ["Tag", "Digest"]).collect()}
    assert set(out) == {("a", 0), ("a", 1), ("b", 0)}
    assert out[("a", 0)]["Tag"] == "" and out[("b", 0)]["Tag"] == "v3" and out[("b", 0)]["TimeGenerated"] == "t3"
    assert out[("a", 1)]["Digest"] == ""


def test_security_decisions(spark):
    def line(decision, detail="", pubkey="pk"):
        return json.dumps({"msg": "relay_security", "decision": decision, "pubkey": pubkey, "remote": "1.1.1.1",
                           "detail": detail})

    rows = [["2024-03-05T10:00:00.1234567Z", "relay", line("unauthorized_writer", "blocked")],
            ["2024-03-05T10:00:01Z", "relay", line("nip86_admin_call", "allowed method=banpubkey x")],
            ["2024-03-05T10:00:02Z", "relay", line("nip86_admin_call", "method=listbanned")],
            ["2024-03-05T10:00:03Z", "relay", line("rate_limited")],
            ["2024-03-05T10:00:04Z", "relay", json.dumps({"msg": "relay_security_summary", "decision": "x"})],
            ["2024-03-05T10:00:05Z", "other", line("unauthorized_writer")],
            ["bad", "relay", line("unauthorized_writer")]]
    p = page(["TimeGenerated", "ContainerAppName_s", "Log_s"], rows)
    df = spark.createDataFrame([("p1", "ws", "security_log", L, p)],
                               "page_id string, workspace string, kind string, landed_at timestamp, page string")
    out = normalize_security_log(df).collect()
    types = sorted(r["type"] for r in out)
    assert types == ["iam_policy_attach", "login_failure", "role_assignment"]
    id0 = sha("loganalytics:2024-03-05T10:00:01Z:" + rows[1][2])
    assert {r["id"] for r in out if r["decision"] == "nip86_admin_call"} == {id0, sha(id0 + ":1")}


def test_registry_push_and_delete(spark):
    p = page(["TimeGenerated", "OperationName", "Repository", "Tag", "Digest", "Identity", "ResultType"],
             [["2024-03-05T10:00:00Z", "Push", "api", "v1", "sha256:a", "ci", 0],
              ["2024-03-05T10:00:00Z", "Push", "api", "v2", "sha256:a", "ci", "Success"],
              ["2024-03-05T11:00:00Z", "Delete", "api", "v1", "sha256:b", "ci", "Success"],
              ["2024-03-05T11:00:00Z", "Pull", "api", "v1", "sha256:b", "ci", "Success"]])
    df = spark.createDataFrame([("p1", "ws", "registry", L, p)],
                               "page_id string, workspace string, kind string, landed_at timestamp, page string")
    out = normalize_registry(df).collect()
    assert sorted((r["action"], r["direct"]) for r in out) == [("delete", False), ("push", True), ("push", True)]
    assert {r["id"] for r in out} == {sha("acrpush:2024-03-05T10:00:00Z:Push:api:sha256:a"),
                                      sha("acrpush:2024-03-05T11:00:00Z:Delete:api:sha256:b")}


def test_ledgers(spark):
    accounts = spark.createDataFrame(
        [("m1", "mercury", json.dumps({"id": "m1"})),
         ("w1", "coinbase", json.dumps({"id": "w1", "currency": {"code": "BTC"}, "balance": {"amount": "0.5"}})),
         ("w2", "coinbase", json.dumps({"id": "w2", "currency": "ETH", "balance": {"amount": "0"}})),
         ("w3", "coinbase", json.dumps({"id": "", "currency": "SOL", "balance": {"amount": "9"}}))],
        "account_id string, source string, record string")
    txns = spark.createDataFrame(
        [("m1", "mercury", L, json.dumps({"id": "t1", "amount": -5, "createdAt": "2024-03-05T10:00:00Z",
                                          "counterpartyName": "Shop"})),
         ("m1", "mercury", L, json.dumps({"id": "t2", "amount": "x", "createdAt": "2024-03-05T10:00:00Z",
                                          "postedAt": "2024-03-06T10:00:00Z"})),
         ("m1", "mercury", L, json.dumps({"id": "t3", "amount": 1})),
         ("zz", "mercury", L, json.dumps({"id": "t4", "amount": 1, "createdAt": "2024-03-05T10:00:00Z"})),
         ("w2", "coinbase", L, json.dumps({"id": "c1", "type": "send", "created_at": "2024-03-05T10:00:00Z",
                                           "to": {"resource": "addr"}, "amount": {"amount": "1", "currency": "ETH"}})),
         ("w2", "coinbase", L, json.dumps({"id": "c2", "type": "buy", "created_at": "2024-03-05T10:00:00Z"}))],
        "account_id string, source string, landed_at timestamp, record string")
    merc = {r["tx_id"]: r for r in normalize_mercury(txns, accounts).collect()}
    assert set(merc) == {"t1", "t2"}
    assert (merc["t1"]["direction"], merc["t1"]["actor"]) == ("outgoing", "Shop")
    assert merc["t2"]["amount"] == 0.0 and merc["t2"]["timestamp"] == dt.datetime(2024, 3, 6, 10)
    assert [r["account_id"] for r in select_wallets(accounts, has_floor=False).collect()] == ["w1"]
    assert sorted(r["account_id"] for r in select_wallets(accounts, has_floor=True).collect()) == ["w1", "w2"]
    coin = {r["tx_type"]: r["actor"] for r in normalize_coinbase(txns, select_wallets(accounts, True)).collect()}
    assert coin == {"send": "addr", "buy": "coinbase:ETH"}


def test_unnest_pages(spark):
    df = spark.createDataFrame(
        [("a", json.dumps({"value": [{"x": 1}, {"x": 2}]})), ("b", json.dumps({"value": []})),
         ("c", json.dumps({"value": "nope"})), ("d", json.dumps({"x": 3}))], "scope string, page string")
    out = sorted((r["scope"], r["pos"], json.loads(r["record"])["x"]) for r in read_api_pages(df, "azure").collect())
    assert out == [("a", 0, 1), ("a", 1, 2), ("d", 0, 3)]
