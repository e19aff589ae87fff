"""AWS audit trail: archived log entries and the lookup wrapper form.

Entries map by the ordered rules A01-A19 on ``eventName`` (case-sensitive). Unmapped names become ``cloud_other``
with ``action`` = the name. Ids are ``sha256("aws:cloudtrail:" + eventID)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.text import arn_account, first_bytes, last_segment, non_empty, or_empty
from trailhead.functions.time import as_of_col, parse_rfc3339
from trailhead.session import session_cached
from trailhead.operators.classify import Emit, Rule, always, classify, fixed, put, put_many, vol
from trailhead.operators.envelope import fail_when, finish_events
from trailhead.operators.redact import redact_column

# Object keys of archive log files: AWSLogs/[o-<org>/]<12-digit account>/CloudTrail/<region>/YYYY/MM/DD/<name>.json.gz
TRAIL_LOG_PATH = r"^AWSLogs/(o-[^/]+/)?([0-9]{12})/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+\.json\.gz$"

# Request parameters that the rules read.
REQUEST_PARAMETERS = (
    "userName", "groupName", "groupId", "roleName", "roleArn", "roleSessionName", "policyName", "policyArn", "name",
    "bucketName", "key", "bucketPolicy", "serialNumber", "secretId", "sAMLProviderArn",
)


def path_account(p: Column) -> Column:
    return F.regexp_extract(p, TRAIL_LOG_PATH, 2)


def path_region(p: Column) -> Column:
    return F.regexp_extract(p, TRAIL_LOG_PATH, 3)


def path_day(p: Column) -> Column:
    return F.concat_ws(
        "-",
        F.regexp_extract(p, TRAIL_LOG_PATH, 4),
        F.regexp_extract(p, TRAIL_LOG_PATH, 5),
        F.regexp_extract(p, TRAIL_LOG_PATH, 6),
    ).try_cast("date")


def is_log_path(p: Column) -> Column:
    return p.rlike(TRAIL_LOG_PATH)


def extract_fields(df: DataFrame, inner: str = "_inner") -> DataFrame:
    """Pull every field the AWS rules read out of the inner record (a VARIANT column)."""
    read = J.members(
        F.col(inner), "eventID", "eventTime", "eventName", "sourceIPAddress", "awsRegion", "errorMessage", "recipientAccountId",
        ("additionalEventData", "MFAUsed"), ("responseElements", "ConsoleLogin", "contentLength", ("policy", "arn")),
        ("userIdentity", "arn", "principalId", "userName", "type"), ("requestParameters", *REQUEST_PARAMETERS),
    )
    return df.withColumn("_read", read).select("*", *_field_columns()).drop("_read")


@session_cached
def _field_columns() -> list[Column]:
    """The extracted fields as aliased columns (built once per session)."""
    texts = {
        "ct_id": "eventID",
        "ct_time": "eventTime",
        "ct_op": "eventName",
        "ct_ip": "sourceIPAddress",
        "ct_region": "awsRegion",
        "ct_err": "errorMessage",
        "ct_recip": "recipientAccountId",
        "ct_mfa": "additionalEventData.MFAUsed",
        "ct_console": "responseElements.ConsoleLogin",
        "ct_policy_arn_resp": "responseElements.policy.arn",
        "ct_ui_arn": "userIdentity.arn",
        "ct_ui_pid": "userIdentity.principalId",
        "ct_ui_user": "userIdentity.userName",
        "ct_ui_type": "userIdentity.type",
    } | {"q_" + key: f"requestParameters.{key}" for key in REQUEST_PARAMETERS}
    length = J.as_long(F.col("_read.responseElements.contentLength")).alias("ct_content_length")
    return [*[J.as_str(F.col(f"_read.{path}")).alias(n) for n, path in texts.items()], length]


def actor_of(user: Column, arn: Column, pid: Column, typ: Column) -> Column:
    """userName, else the last ``/`` part of arn, else principalId, else type, else ``""``."""
    return or_empty(user, last_segment(arn, "/"), pid, typ)


@session_cached
def rules() -> list[Rule]:
    """Rules A01-A19, in order."""
    c = F.col
    op, ip, region = c("ct_op"), c("ct_ip"), c("ct_region")

    def q(k):
        return c("q_" + k)

    console = F.lower(c("ct_console"))
    login_type = F.when(console == "failure", "login_failure").when(console == "success", "login_success")
    acct = arn_account(F.coalesce(q("roleArn"), F.lit("")))
    recip = F.coalesce(c("ct_recip"), F.lit(""))
    cross = (acct != "") & (recip != "") & (acct != recip)
    group = non_empty(q("groupId"), q("groupName"))
    bucket_key = F.regexp_replace(
        F.concat(F.coalesce(q("bucketName"), F.lit("")), F.lit("/"), F.coalesce(q("key"), F.lit(""))), "/$", ""
    )
    ips = put_many(["ip", "source_ip"], ip)

    def is_(*names):
        return op.isin(*names)

    return [
        Rule("A01", (op == "ConsoleLogin") & login_type.isNotNull(), [Emit(login_type, [
            always("action", "ConsoleLogin"), *ips, put("reason", non_empty(c("ct_err"), c("ct_mfa")))])]),
        Rule("A01", op == "ConsoleLogin", [Emit("login", [
            always("action", "ConsoleLogin"), *ips, *put_many(["geo", "region"], region)])]),
        Rule("A02", is_("AddUserToGroup", "AddRoleToInstanceProfile", "AttachRolePolicy"), [Emit("role_assignment", [
            always("action", op), *put_many(["role", "role_name"], non_empty(q("groupName"), q("roleName"))),
            *put_many(["target_user", "principal_id"], q("userName"))])]),
        Rule("A03", is_("AttachUserPolicy", "AttachGroupPolicy", "PutUserPolicy", "PutGroupPolicy", "PutRolePolicy"),
             [Emit("iam_policy_attach", [
                 always("action", op), put("resource_name", q("policyArn")),
                 put("policy_name", non_empty(q("policyName"), q("policyArn"))),
                 put("target_user", non_empty(q("userName"), q("groupName"), q("roleName"))),
                 put("change_description", "policy attached")])]),
        Rule("A04", is_("CreatePolicy", "CreatePolicyVersion"), [Emit("iam_policy_create", [
            always("action", op), put("resource_name", c("ct_policy_arn_resp")), put("policy_name", q("policyName")),
            put("change_description", "IAM policy created")])]),
        Rule("A05", is_("UpdateRole", "PutRolePermissionsBoundary", "CreateRole"), [Emit("iam_role_modify", [
            always("action", op), *put_many(["resource_name", "target_user"], q("roleName")),
            put("change_description", "IAM role modified")])]),
        Rule("A06", op == "CreateAccessKey", [Emit("admin_action", [
            always("action", "CreateAccessKey"), always("role", "access-key-creator"),
            *put_many(["target_user", "principal_id"], q("userName"))])]),
        Rule("A07", is_("DeleteTrail", "StopLogging"), [Emit("cloudtrail_stop", [
            always("action", op), put("resource_name", q("name")),
            put("change_description", "CloudTrail logging disabled or trail deleted")])]),
        Rule("A08", is_("DeleteBucket", "PutBucketLogging"), [Emit("log_bucket_delete", [
            always("action", op), put("resource_name", q("bucketName")),
            put("change_description", "log storage bucket deleted or logging disabled")])]),
        Rule("A09", is_("AuthorizeSecurityGroupIngress", "AuthorizeSecurityGroupEgress", "RevokeSecurityGroupIngress",
                        "RevokeSecurityGroupEgress", "CreateSecurityGroup", "DeleteSecurityGroup",
                        "ModifyNetworkInterfaceAttribute"), [Emit("security_group_modify", [
            always("action", op), put("resource_name", group),
            put("change_description", F.concat(op, F.lit(" on "), F.coalesce(group, F.lit("")))),
            always("old_value", ""), always("new_value", "rules changed")])]),
        Rule("A10", is_("DeactivateMFADevice", "DeleteVirtualMFADevice"), [Emit("mfa_disabled", [
            always("action", op), put("target_user", q("userName")),
            put("resource_name", non_empty(q("serialNumber"), q("userName"))),
            put("change_description", "MFA device deactivated")])]),
        Rule("A11", is_("PutBucketPolicy", "PutBucketAcl"), [Emit("config_change", [
            always("action", "PutBucketPolicy"), always("config_key", "bucket-policy"),
            put("resource_name", q("bucketName")), put("new_value", first_bytes(q("bucketPolicy"), 512)),
            put("change_description", "S3 bucket policy updated")])]),
        Rule("A12", op == "GetObject", [Emit("object_get", [
            always("action", "GetObject"), *vol(c("ct_content_length"), 1, 1), put("destination", ip),
            fixed("resources", F.array(bucket_key))])]),
        Rule("A13", is_("ListObjects", "ListObjectsV2"), [Emit("list_objects", [
            always("action", "ListObjects"), *vol(0, 1, 1), put("destination", ip),
            fixed("resources", F.array(F.coalesce(q("bucketName"), F.lit(""))))])]),
        Rule("A14", is_("GetSecretValue", "DescribeSecret"), [Emit("secret_access", [
            always("action", op), *put_many(["target", "resource", "resource_id"], q("secretId"))])]),
        Rule("A15", op == "CreateUser", [Emit("user_created", [
            always("action", "CreateUser"),
            *put_many(["display_name", "principal_id", "new_principal"], q("userName"))])]),
        Rule("A16", is_("AssumeRole", "AssumeRoleWithSAML", "AssumeRoleWithWebIdentity") & cross, [Emit(
            "trust_added", [
                always("action", "AssumeRole"), *put_many(["member", "target"], q("roleArn")),
                put("caller", non_empty(c("ct_ui_arn"), c("ct_ui_pid"))), put("session_name", q("roleSessionName")),
                put("source_ip", ip), put("domain", acct), put("external_user", recip)])]),
        Rule("A16", is_("AssumeRole", "AssumeRoleWithSAML", "AssumeRoleWithWebIdentity"), [Emit("role_assignment", [
            always("action", "AssumeRole"), *put_many(["member", "target"], q("roleArn")),
            put("caller", non_empty(c("ct_ui_arn"), c("ct_ui_pid"))), put("session_name", q("roleSessionName")),
            put("source_ip", ip), *put_many(["role", "role_name"], q("roleArn"))])]),
        Rule("A17", is_("UpdateSAMLProvider", "CreateSAMLProvider"), [Emit("federation_settings_update", [
            always("action", op), *put_many(["domain", "domain_name"], q("sAMLProviderArn"))])]),
        Rule("A18", op == "UpdateAccountPasswordPolicy", [Emit("setting_update", [
            always("action", op), always("config_key", "password-policy"),
            put("change_description", "account password policy updated")])]),
        Rule("A19", is_("LookupEvents", "GetTrailStatus"), [Emit("api_request", [
            fixed("request_count", 1), fixed("status_code", 200), fixed("window_secs", 60),
            put("endpoint", F.concat(F.lit("cloudtrail/"), op))])]),
    ]


@session_cached
def default_emit() -> list[Emit]:
    return [Emit("cloud_other", [always("action", F.col("ct_op"))])]


def trail_log_entries(trail: DataFrame, dedupe: bool = True) -> DataFrame:
    """Entries of log files only (digest and insight folders are never parsed), with the path's account.

    With ``dedupe`` a file landed twice gives each of its entries once; without it the copies stay, for callers
    that deduplicate by event id anyway.
    """
    logs = trail.where(is_log_path(F.col("path")))
    if dedupe:
        logs = logs.dropDuplicates(["path", "pos"])
    return logs.withColumn("account", path_account(F.col("path")))


def normalize_cloudtrail(raw: DataFrame, since=None, as_of=None, fail_on_bad: bool = True) -> DataFrame:
    """Archived audit-trail entries to events (not yet deduplicated).

    ``raw`` has ``path``, ``pos``, ``file_modified``, ``record`` and ``account``. Entries with ``eventTime``
    before ``since`` yield no events. An entry that is not a JSON object, or lacks ``eventID`` or a parseable
    ``eventTime``, aborts the job.
    """
    red = raw.withColumn("_red", redact_column(F.col("record")))
    parsed = red.withColumn("_inner", J.parse_object(F.col("_red.text")))
    fields = extract_fields(parsed).withColumn("ct_ts", parse_rfc3339(F.col("ct_time")))
    bad = F.col("_inner").isNull() | (F.coalesce(F.col("ct_id"), F.lit("")) == "") | F.col("ct_ts").isNull()
    keep = F.lit(True) if since is None else (F.col("ct_ts") >= as_of_col(since))
    if fail_on_bad:
        keep = fail_when(bad, "audit trail entry without a JSON object, eventID or parseable eventTime", keep)
    else:
        keep = keep & ~bad
    classified = classify(fields, rules(), default_emit(), keep=keep)
    return finish_events(
        classified,
        source="aws",
        seed=F.concat(F.lit("aws:cloudtrail:"), F.col("ct_id")),
        actor=actor_of(F.col("ct_ui_user"), F.col("ct_ui_arn"), F.col("ct_ui_pid"), F.col("ct_ui_type")),
        org=or_empty(F.col("ct_recip"), F.col("account")),
        timestamp=F.col("ct_ts"),
        ts_reliable=F.col("ct_ts").isNotNull(),
        raw=F.col("_red.text"),
        scope=F.col("account"),
        ingested_at=F.col("file_modified"),
        extra={"path": F.col("path"), "pos": F.col("pos")},
    )


def lookup_wrapper_fields(df: DataFrame) -> DataFrame:
    """Parse the lookup wrapper and its embedded record (JSON text or an object) into ``_wrap`` and ``_inner``."""
    red = df.withColumn("_red", redact_column(F.col("record")))
    wrap = red.withColumn("_wrap", J.parse_object(F.col("_red.text")))
    node = J.node(F.col("_wrap"), "CloudTrailEvent")
    embedded_text = J.as_str(node)
    inner = F.when(J.is_object(node), node).otherwise(J.parse_object(embedded_text))
    return wrap.withColumn("_inner", inner)


def normalize_cloudtrail_lookup(wrappers: DataFrame, region: str | Column, as_of) -> DataFrame:
    """Lookup-form events to canonical events (not yet deduplicated).

    ``wrappers`` has ``record`` (wrapper JSON text with EventId, EventName, EventTime, Username and
    CloudTrailEvent) and ``ingested_at``; ``region`` may be a column of it. The same rules apply to the embedded record; the actor is
    ``Username`` and the org the region. A missing or bad ``EventTime`` falls back to ``as_of`` and is flagged
    unreliable. Without an ``EventId`` the id hashes ``aws:cloudtrail:{org}:{wrapper text}``.
    """
    staged = extract_fields(lookup_wrapper_fields(wrappers))
    w = F.col("_wrap")
    staged = (
        staged.withColumn("lk_id", J.jstr(w, "EventId"))
        .withColumn("lk_name", J.jstr(w, "EventName"))
        .withColumn("lk_time", J.jstr(w, "EventTime"))
        .withColumn("lk_user", J.jstr(w, "Username"))
        .withColumn("lk_ts", parse_rfc3339(F.col("lk_time")))
        # The rules match the wrapper's EventName, as the lookup API reports it.
        .withColumn("ct_op", F.coalesce(F.col("lk_name"), F.lit("")))
    )
    org = F.lit(region)
    seed = F.when(
        F.coalesce(F.col("lk_id"), F.lit("")) != "", F.concat(F.lit("aws:cloudtrail:"), F.col("lk_id"))
    ).otherwise(F.concat(F.lit("aws:cloudtrail:"), org, F.lit(":"), F.col("record")))
    classified = classify(staged, rules(), default_emit(), keep=F.col("_wrap").isNotNull())
    return finish_events(
        classified,
        source="aws",
        seed=seed,
        actor=F.col("lk_user"),
        org=org,
        timestamp=F.coalesce(F.col("lk_ts"), as_of_col(as_of)),
        ts_reliable=F.col("lk_ts").isNotNull(),
        raw=F.col("_red.text"),
        scope=org,
        ingested_at=F.col("ingested_at"),
    )
