"""Stored events of mixed age in their current form. All records and credentials are made up for the tests."""

import datetime as dt
import json

import pytest

from trailhead.plans.migrate import migrate_events
from trailhead.sources.azure import normalize_azure
from trailhead.sources.okta import OwnRule, normalize_okta

MARCH = dt.datetime(2024, 3, 1)
SCHEMA = "id string, source string, type string, actor string, timestamp timestamp, org string, payload string"


def test_old_events_take_their_current_form_once(spark):
    record = json.dumps({"uuid": "u1", "eventType": "user.session.start", "published": "2024-03-05T00:00:00Z",
                         "actor": {"alternateId": "ann"}, "debug": {"sessionToken": "made-up"}})
    landed = spark.createDataFrame([("org", MARCH, record)], "org_domain string, landed_at timestamp, record string")
    (now,) = normalize_okta(landed, "2024-04-01T00:00:00Z").select(*SCHEMA.replace(",", "").split()[::2]).collect()
    old = (now["id"], "okta", "user.session.start", now["actor"], now["timestamp"], "org", record)
    kept = ("k", "mercury", "outgoing", "b", MARCH, "o", "{}")
    table = spark.createDataFrame([old, kept, ("odd", "okta", None, None, MARCH, "org", "not json")], SCHEMA)
    once = migrate_events(table)
    found = {r["id"]: tuple(r) for r in once.collect()}
    assert found[now["id"]] == tuple(now) and found["k"] == kept and found["odd"][2] == "cloud_other"
    assert "made-up" not in str(found)
    assert sorted(map(str, migrate_events(once).collect())) == sorted(map(str, once.collect()))


def test_second_event_of_a_record_appears(spark):
    """The role assignment that comes with some write operations: both events of the record, under their own ids."""
    operations = ["Microsoft.Authorization/roleAssignments/write", "Microsoft.KeyVault/vaults/write", "Microsoft.DocumentDB/databaseAccounts/sqlRoleAssignments/delete"]
    rows = [("s", MARCH, json.dumps({"id": str(k), "operationName": {"value": op}})) for k, op in enumerate(operations)]
    now = normalize_azure(spark.createDataFrame(rows, "subscription_id string, landed_at timestamp, record string"), "2024-04-01T00:00:00Z")
    events = now.collect()
    assert {e["ordinal"] for e in events} == {0, 1}
    text = {json.loads(r[2])["operationName"]["value"]: r[2] for r in rows}
    old = [(e["id"], "azure", json.loads(e["payload"])["raw"]["operationName"]["value"], e["actor"], e["timestamp"], "s",
            text[json.loads(e["payload"])["raw"]["operationName"]["value"]]) for e in events if e["ordinal"] == 0]
    moved = migrate_events(spark.createDataFrame(old, SCHEMA)).collect()
    assert sorted(map(tuple, moved)) == sorted(tuple(e)[:7] for e in events)


def test_own_rules_come_first(spark):
    record = lambda kind, result: json.dumps({"uuid": f"{kind}{result}", "eventType": kind, "outcome": {"result": result}})
    kinds = [("user.authentication.sso", "Success"), ("user.authentication.sso", None), ("user.session.start", "SUCCESS")]
    landed = spark.createDataFrame([("o", MARCH, record(*k)) for k in kinds], "org_domain string, landed_at timestamp, record string")
    own = (OwnRule("user.authentication.sso", "SUCCESS", "login_success"), OwnRule("user.session.start", "", "api_request"))
    found = normalize_okta(landed, "2024-04-01T00:00:00Z", own_rules=own).collect()
    assert [(r["type"], r["rule_id"].startswith("own-")) for r in found] == [
        ("login_success", True), ("login_failure", False), ("api_request", True)]
    with pytest.raises(ValueError):
        OwnRule("user.session.start", "", "sign_on")
