"""Hand-written records for mapping rules and envelope decisions of each feed."""

import datetime as dt
import hashlib
import json


from trailhead.sources.azure import normalize_azure
from trailhead.sources.cloudtrail import normalize_cloudtrail
from trailhead.sources.gcp import normalize_gcp
from trailhead.sources.m365 import normalize_m365
from trailhead.sources.okta import normalize_okta

AS_OF = "2024-04-01T00:00:00Z"
LANDED = dt.datetime(2024, 3, 5, 12, 0, 0)


def sha(s):
    return hashlib.sha256(s.encode()).hexdigest()


def payload(row):
    return json.loads(row["payload"])


def azure(spark, records):
    df = spark.createDataFrame(
        [("sub-1", LANDED, json.dumps(r)) for r in records], "subscription_id string, landed_at timestamp, record string"
    )
    return normalize_azure(df, as_of=AS_OF).orderBy("id").collect()


def test_azure_role_assignment_and_default(spark):
    out = azure(spark, [
        {"id": "a1", "caller": "ann", "eventTimestamp": "2024-03-05T10:00:00.1234567+02:00",
         "resourceId": "/subs/x/roleAssignments/r1",
         "operationName": {"value": "Microsoft.Authorization/roleAssignments/write"},
         "properties": {"roleDefinitionName": "Owner", "principalId": "p-9"}},
        {"id": "a2", "caller": "bob", "eventTimestamp": "bad time",
         "operationName": {"value": "Microsoft.Web/sites/write"}},
    ])
    by_id = {r["id"]: r for r in out}
    r1 = by_id[sha("azure:a1")]
    assert r1["type"] == "role_assignment"
    assert r1["timestamp"] == dt.datetime(2024, 3, 5, 8, 0, 0, 123456)
    p = payload(r1)
    assert p["role"] == "Owner" and p["role_name"] == "Owner"
    assert p["target_user"] == "p-9" and p["resource_name"] == "/subs/x/roleAssignments/r1"
    assert p["action"] == "role_assignment"
    r2 = by_id[sha("azure:a2")]
    assert r2["type"] == "cloud_other" and payload(r2)["action"] == "Microsoft.Web/sites/write"
    assert r2["ts_reliable"] is False and r2["timestamp"] == dt.datetime(2024, 4, 1)


def test_azure_diagnostic_settings_blinding_and_cosmos_fan_out(spark):
    body_off = json.dumps({"properties": {"workspaceId": "w", "logs": [{"category": "a", "enabled": False}]}})
    body_on = json.dumps({"Properties": {"workspaceId": "w", "logs": [{"category": "a", "enabled": True}]}})
    out = azure(spark, [
        {"id": "d1", "operationName": {"value": "microsoft.insights/DIAGNOSTICSETTINGS/write"},
         "eventTimestamp": "2024-03-05T10:00:00Z", "properties": {"requestbody": body_off}},
        {"id": "d2", "operationName": {"value": "Microsoft.Insights/diagnosticSettings/write"},
         "eventTimestamp": "2024-03-05T10:00:00Z", "properties": {"requestbody": body_on}},
        {"id": "d3", "operationName": {"value": "Microsoft.Insights/diagnosticSettings/write"},
         "eventTimestamp": "2024-03-05T10:00:00Z", "properties": {"requestbody": "not json"}},
        {"id": "c1", "operationName": {"value": "Microsoft.DocumentDB/databaseAccounts/sqlRoleAssignments/write"},
         "eventTimestamp": "2024-03-05T10:00:00Z", "resourceId": "R", "properties": {"roleDefinitionId": "rd"}},
    ])
    types = {r["id"]: r["type"] for r in out}
    assert types[sha("azure:d1")] == "audit_log_disabled"
    assert types[sha("azure:d2")] == "config_change"
    assert types[sha("azure:d3")] == "config_change"
    assert types[sha("azure:c1")] == "iam_policy_attach"
    assert types[sha("azure:c1:1")] == "role_assignment"


def test_azure_missing_id_hashes_record_text(spark):
    rec = {"caller": "x", "operationName": {"value": "Microsoft.Web/sites/write"}, "eventTimestamp": "2024-03-05T10:00:00Z"}
    out = azure(spark, [rec])
    assert out[0]["id"] == sha("azure:sub-1:Microsoft.Web/sites/write:" + json.dumps(rec))


def test_gcp_privileged_binding_yields_two_events(spark):
    entry = {
        "insertId": "ins-1", "logName": "projects/p/logs/cloudaudit.googleapis.com%2Factivity",
        "timestamp": "2024-03-05T10:00:00.123456789Z",
        "protoPayload": {
            "methodName": "SetIamPolicy", "resourceName": "projects/p",
            "authenticationInfo": {"principalEmail": "ann@x"},
            "request": {"policy": {"bindings": [
                {"role": "roles/viewer", "members": ["user:v@x"]},
                {"role": "roles/Owner", "members": ["serviceAccount:sa@x", "user:o@x"]}]}},
        },
    }
    skipped = dict(entry, insertId="ins-2", logName="projects/p/logs/cloudaudit.googleapis.com%2Fsystem_event")
    df = spark.createDataFrame([("p", LANDED, json.dumps(entry)), ("p", LANDED, json.dumps(skipped))],
                               "project_id string, landed_at timestamp, entry string")
    out = {r["id"]: r for r in normalize_gcp(df, as_of=AS_OF).collect()}
    assert set(out) == {sha("gcp:insertid:ins-1"), sha("gcp:insertid:ins-1:1")}
    first = out[sha("gcp:insertid:ins-1")]
    assert first["type"] == "iam_policy_attach" and first["actor"] == "ann@x"
    assert payload(first)["policy_name"] == "roles/viewer,roles/Owner"
    second = payload(out[sha("gcp:insertid:ins-1:1")])
    assert second["role"] == "roles/Owner" and second["target_user"] == "sa@x"
    assert first["timestamp"] == dt.datetime(2024, 3, 5, 10, 0, 0, 123456)


def test_m365_operation_count_text_and_zoneless_time(spark):
    rec = {"Id": "m1", "CreationTime": "2024-03-05T10:00:00", "Operation": "MailItemsAccessed",
           "Workload": "Exchange", "UserId": "u@x", "OperationCount": "12 items", "ClientIP": "1.2.3.4"}
    other = {"CreationTime": "2024", "Operation": "Thing", "Workload": "SharePoint", "UserId": "u@x"}
    df = spark.createDataFrame(
        [("t", "c", 0, json.dumps(rec), LANDED), ("t", "c", 1, json.dumps(other), LANDED)],
        "tenant_id string, content_id string, pos int, record string, ingested_at timestamp",
    )
    out = {r["id"]: r for r in normalize_m365(df, as_of=AS_OF).collect()}
    r = out[sha("m365:id:m1")]
    assert r["type"] == "bulk_read" and r["timestamp"] == dt.datetime(2024, 3, 5, 10)
    p = payload(r)
    assert p["files_accessed"] == 12 and p["resource_count"] == 12 and p["bytes_transferred"] == 0
    o = out[sha("m365:t:SharePoint.Thing:" + json.dumps(other))]
    assert o["type"] == "cloud_other" and payload(o)["operation"] == "SharePoint.Thing"
    assert o["ts_reliable"] is False


def test_okta_mfa_outcome_and_targets(spark):
    ok = {"uuid": "u1", "published": "2024-03-05T10:00:00.000Z", "eventType": "user.authentication.auth_via_mfa",
          "actor": {"alternateId": "", "displayName": "Ann"}, "outcome": {"result": "success"},
          "client": {"ipAddress": "9.9.9.9"}}
    grant = {"uuid": "u2", "published": "2024-03-05T10:00:00Z", "eventType": "user.account.privilege.grant",
             "target": [{"type": "AppRole", "displayName": ""}, {"type": "Role", "displayName": "Admin"},
                        {"type": "User", "alternateId": "bob@x"}]}
    df = spark.createDataFrame([("org.test", LANDED, json.dumps(ok)), ("org.test", LANDED, json.dumps(grant))],
                               "org_domain string, landed_at timestamp, record string")
    out = {r["id"]: r for r in normalize_okta(df, as_of=AS_OF).collect()}
    a = out[sha("okta:uuid:u1")]
    assert a["type"] == "login_success" and a["actor"] == "Ann" and payload(a)["reason"] == "mfa_success"
    g = payload(out[sha("okta:uuid:u2")])
    assert g["role"] == "Admin" and g["target_user"] == "bob@x"


def test_cloudtrail_cross_account_assume_role_and_actor(spark):
    rec = {"eventID": "e1", "eventTime": "2024-03-05T10:00:00Z", "eventName": "AssumeRole",
           "recipientAccountId": "111111111111",
           "userIdentity": {"type": "IAMUser", "arn": "arn:aws:iam::111111111111:user/ops/alice"},
           "requestParameters": {"roleArn": "arn:aws:iam::222222222222:role/x", "roleSessionName": "s"}}
    path = "AWSLogs/111111111111/CloudTrail/us-east-1/2024/03/05/f.json.gz"
    df = spark.createDataFrame([(path, LANDED, 0, json.dumps(rec), "111111111111")],
                               "path string, file_modified timestamp, pos int, record string, account string")
    r = normalize_cloudtrail(df).collect()[0]
    assert r["id"] == sha("aws:cloudtrail:e1")
    assert r["type"] == "trust_added" and r["actor"] == "alice" and r["org"] == "111111111111"
    p = payload(r)
    assert p["domain"] == "222222222222" and p["external_user"] == "111111111111"


def test_cloudtrail_entry_without_event_id_fails_the_job(spark):
    import pytest

    rec = {"eventTime": "2024-03-05T10:00:00Z", "eventName": "GetObject"}
    df = spark.createDataFrame([("p", LANDED, 0, json.dumps(rec), "1")],
                               "path string, file_modified timestamp, pos int, record string, account string")
    with pytest.raises(Exception):
        normalize_cloudtrail(df).collect()
