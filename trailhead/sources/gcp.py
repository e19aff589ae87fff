"""Cloud audit log entries (Google Cloud Audit Logs) to canonical events.

Only admin-activity and data-access logs are ingested. Entries map by the ordered, case-sensitive rules G01-G24 on
the method name (the log name when there is none) and its last dotted segment. A ``SetIamPolicy`` call that grants
an owner, editor or admin role yields a second event for the first such binding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.text import last_segment, non_empty, or_empty
from trailhead.functions.time import as_of_col, parse_rfc3339, stamp
from trailhead.session import session_cached
from trailhead.operators.classify import Emit, Rule, always, classify, fixed, put, put_many, vol
from trailhead.operators.envelope import finish_events, redact_and_parse, seed_or, seed_text

# Log names (last segment, after a plain or URL-encoded slash) of the ingested audit logs.
AUDIT_LOG_PATTERN = r"(/|%2F|%2f)(activity|data_access)$"
# Lower-cased role text that marks a binding as privileged.
PRIVILEGED_ROLE_WORDS = ("owner", "editor", "admin")


def in_scope(log_name: Column) -> Column:
    """True for admin-activity and data-access audit log entries."""
    return F.coalesce(log_name.rlike(AUDIT_LOG_PATTERN), F.lit(False))


def extract_fields(df: DataFrame) -> DataFrame:
    staged = df.withColumn("_read", J.members(F.col("_rec"), "insertId", "logName", "timestamp", "protoPayload"))
    call = J.members(
        F.col("_read.protoPayload"), "methodName", "resourceName", ("authenticationInfo", "principalEmail"),
        ("requestMetadata", "callerIp", "requestSize"), ("status", "message"), ("response", "email"), "request",
    )
    staged = staged.withColumn("_call", call)
    asked = J.members(
        F.col("_call.request"), "role", "policy", "member", "memberEmail", "email", ("user", "primaryEmail"), "primaryEmail",
        ("serviceAccount", "displayName"), "accountId", "domainAliasName", "domainName", ("exportContext", "uri"),
    )
    staged = staged.withColumn("_asked", asked)
    return staged.select("*", *_field_columns()).drop("_read", "_call", "_asked")


@session_cached
def _field_columns() -> list[Column]:
    """The extracted fields as aliased columns (built once per session)."""
    def text(path: str) -> Column:
        return J.as_str(F.col(path))

    role, policy = F.col("_asked.role"), F.col("_asked.policy")
    bindings = J.jarr(policy, "bindings")
    cols = {
        "g_insert": text("_read.insertId"),
        "g_log": text("_read.logName"),
        "g_time": text("_read.timestamp"),
        "g_method": text("_call.methodName"),
        "g_R": text("_call.resourceName"),
        "g_actor": text("_call.authenticationInfo.principalEmail"),
        "g_ip": text("_call.requestMetadata.callerIp"),
        "g_req_size": J.as_long(F.col("_call.requestMetadata.requestSize")),
        "g_status_msg": text("_call.status.message"),
        "g_resp_email": text("_call.response.email"),
        "g_pp_json": _object_json(F.col("_read.protoPayload")),
        "g_q_json": J.jtext(F.col("_call.request")),
        "g_role_json": J.jtext(role),
        "g_policy_json": J.jtext(policy),
        "g_role_list": F.array_join(
            F.filter(_binding_roles(bindings), lambda r: F.coalesce(r, F.lit("")) != ""), ","
        ),
        "g_priv_n": F.size(F.filter(bindings, lambda b: _privileged(J.jstr(b, "role")))),
        "g_priv_first": F.try_element_at(F.filter(bindings, lambda b: _privileged(J.jstr(b, "role"))), F.lit(1)),
        "g_bindings_json": J.jtext(policy, "bindings"),
        "q_role": J.as_str(role),
        "q_role_name": J.jstr(role, "name"),
        "q_member": text("_asked.member"),
        "q_member_email": J.jstr(F.col("_asked.member"), "email"),
        "q_memberEmail": text("_asked.memberEmail"),
        "q_email": text("_asked.email"),
        "q_user_primary": text("_asked.user.primaryEmail"),
        "q_primaryEmail": text("_asked.primaryEmail"),
        "q_sa_display": text("_asked.serviceAccount.displayName"),
        "q_accountId": text("_asked.accountId"),
        "q_domainAliasName": text("_asked.domainAliasName"),
        "q_domainName": text("_asked.domainName"),
        "q_export_uri": text("_asked.exportContext.uri"),
    }
    return [c.alias(n) for n, c in cols.items()]


def _object_json(x: Column) -> Column:
    """Compact JSON of a value that is an object; ``{}`` otherwise."""
    text = F.to_json(x)
    return F.when(F.startswith(text, F.lit("{")), text).otherwise(F.lit("{}"))


def _binding_roles(bindings: Column) -> Column:
    return F.transform(bindings, lambda b: J.jstr(b, "role"))


def _privileged(role: Column) -> Column:
    low = F.lower(role)
    cond = None
    for w in PRIVILEGED_ROLE_WORDS:
        c = low.contains(w)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def _strip_member(m: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(m, r"^user:", ""), r"^serviceAccount:", "")


@session_cached
def rules() -> list[Rule]:
    """Rules G01-G24, in order."""
    c = F.col
    op = F.coalesce(non_empty(c("g_method")), c("g_log"), F.lit(""))
    s = last_segment(op, ".")
    R = c("g_R")
    res3 = put_many(["target", "resource", "resource_id"], R)
    name = put("resource_name", R)

    # Binding lists are reduced with the fields, so the rule projection stays free of higher-order functions
    # and runs inside whole-stage code generation.
    role_list = c("g_role_list")
    first_priv = c("g_priv_first")
    priv_role = J.jstr(first_priv, "role")
    priv_member = _strip_member(J.jstr(first_priv, ["members", 0]))
    has_priv = F.coalesce(c("g_priv_n") > 0, F.lit(False))

    def desc(t):
        return put("change_description", t)

    g01 = Emit("iam_policy_attach", [
        always("action", "SetIamPolicy"), name, put("policy_name", role_list), desc("SetIamPolicy"),
        put("new_value", c("g_bindings_json"))])
    g01_priv = Emit("role_assignment", [
        always("action", "role_assignment"), *put_many(["role", "role_name"], priv_role),
        *put_many(["target_user", "principal_id"], priv_member)])
    member_email = non_empty(c("q_member_email"), c("q_memberEmail"), c("q_email"))
    user_email = non_empty(c("q_user_primary"), c("q_primaryEmail"))
    return [
        Rule("G01", s.endswith("SetIamPolicy") & has_priv, [g01, g01_priv]),
        Rule("G01", s.endswith("SetIamPolicy"), [g01]),
        Rule("G02", s.endswith("CreateServiceAccount"), [Emit("user_created", [
            always("action", "user_created"),
            put("display_name", non_empty(c("q_sa_display"), c("q_accountId"), c("g_resp_email"))),
            *put_many(["principal_id", "member"], c("g_resp_email"))])]),
        Rule("G03", s.endswith("CreateRole") | s.endswith("UpdateRole") | s.endswith("PatchRole"), [
            Emit("iam_role_modify", [always("action", s), name, put("policy_name", c("q_role_name")),
                                     desc(s), put("new_value", c("g_role_json"))])]),
        Rule("G04", s.contains("assignRole"), [Emit("role_assignment", [
            always("action", "role_assignment"), *put_many(["role", "role_name"], c("q_role")),
            *put_many(["target_user", "principal_id"], c("q_member"))])]),
        Rule("G05", s.contains("addGroupMember"), [Emit("member_added", [
            always("action", "member_added"), always("role", "member"),
            *put_many(["target_user", "principal_id", "display_name", "member", "collaborator"], member_email)])]),
        Rule("G06", s.contains("createUser"), [Emit("member_added", [
            always("action", "member_added"), *put_many(["display_name", "principal_id", "member"], user_email)])]),
        Rule("G07", s.contains("DeleteLog") | s.contains("DeleteSink") | s.contains("DeleteBucket"), [
            Emit("audit_trail_delete", [*put_many(["resource_name", "policy_name"], R), desc("log sink/bucket deleted")])]),
        Rule("G08", s.contains("UpdateSink") | s.contains("UpdateBucket"), [Emit("audit_log_disabled", [
            name, desc("audit log sink modified"), put("new_value", c("g_q_json"))])]),
        Rule("G09", s.contains("turnOffTwoStepVerification"), [Emit("mfa_disabled", [
            *put_many(["resource_name", "target_user"], R), desc("MFA disabled")])]),
        Rule("G10", op.startswith("compute.firewalls."), [Emit("firewall_rule_add", [
            name, desc(op), put("new_value", c("g_q_json"))])]),
        Rule("G11", op.startswith("compute.networks.") | op.startswith("compute.subnetworks."), [
            Emit("security_group_modify", [name, desc(op), put("new_value", c("g_q_json"))])]),
        Rule("G12", s.contains("addDomainAlias") | s.contains("updateDomainAlias"), [Emit(
            "federation_settings_update", [
                always("action", "federation_settings_update"),
                *put_many(["domain", "domain_name"], non_empty(c("q_domainAliasName"), c("q_domainName")))])]),
        Rule("G13", op == "storage.objects.get", [Emit("object_get", [
            always("action", "object_get"), *vol(c("g_req_size"), 1, 1), always("destination", "gcp-storage"),
            fixed("resources", F.array(F.coalesce(R, F.lit(""))))])]),
        Rule("G14", op.isin("storage.objects.list", "bigquery.tabledata.list"), [Emit("list_objects", [
            always("action", "list_objects"), *vol(0, 0, 1), always("destination", "gcp-storage"),
            fixed("resources", F.array(F.coalesce(R, F.lit(""))))])]),
        Rule("G15", op.startswith("bigquery.jobs."), [Emit("data_export", [
            always("action", "data_export"), *vol(0, 1, 1), always("destination", "bigquery"),
            fixed("resources", F.array(F.coalesce(R, F.lit(""))))])]),
        Rule("G16", op.contains("instances.export"), [Emit("bulk_export", [
            always("action", "bulk_export"), *vol(0, 1, 1),
            always("destination", F.coalesce(non_empty(c("q_export_uri")), F.lit("gcs"))),
            fixed("resources", F.array(F.coalesce(R, F.lit(""))))])]),
        Rule("G17", s.contains("AccessSecretVersion") | op.contains("secrets.access"), [Emit("secret_access", [
            always("action", "secret_access"), *res3])]),
        Rule("G18", op.contains("cloudsql.instances.login"), [Emit("database_access", [
            always("action", "database_access"), *res3])]),
        Rule("G19", s.contains("loginFailure") | s.contains("login_verification"), [Emit("login_failure", [
            always("action", "login_failure"), put("ip", c("g_ip")), put("reason", c("g_status_msg"))])]),
        Rule("G20", s.endswith("login"), [Emit("login", [
            always("action", "login"), *put_many(["ip", "source_ip"], c("g_ip"))])]),
        Rule("G21", op.startswith("container.googleapis.com") | op.contains("clusters.create"), [
            Emit("resource_access", [always("action", "resource_access"), *res3])]),
        Rule("G22", op.contains("setOrgPolicy") | op.contains("updateOrgPolicy"), [Emit("config_change", [
            always("action", "config_change"), name, always("config_key", "orgPolicy"),
            put("new_value", c("g_policy_json")), desc("org policy updated")])]),
        Rule("G23", op.isin("storage.buckets.setIamPolicy", "storage.buckets.update"), [Emit("iam_policy_create", [
            *put_many(["resource_name", "policy_name"], R), desc("bucket IAM policy changed"),
            put("new_value", c("g_q_json"))])]),
        Rule("G24", op.startswith("artifactregistry.") | op.contains("containerregistry"), [
            Emit("registry_access", [always("action", "registry_access"), *res3])]),
    ]


@session_cached
def default_emit() -> list[Emit]:
    op = F.coalesce(non_empty(F.col("g_method")), F.col("g_log"), F.lit(""))
    return [Emit("cloud_other", [always("action", op)])]


def stage_gcp(entries: DataFrame) -> DataFrame:
    """Redacted, parsed and field-extracted entries, one row per landed entry."""
    return extract_fields(redact_and_parse(entries, "entry"))


def normalize_gcp(entries: DataFrame, as_of, since=None) -> DataFrame:
    """Audit log entries to events (not yet deduplicated); out-of-scope logs yield nothing.

    ``entries`` has ``project_id``, ``landed_at`` and ``entry``.
    """
    staged = stage_gcp(entries).withColumn("_ts", parse_rfc3339(F.col("g_time")))
    keep = in_scope(F.col("g_log"))
    if since is not None:
        keep = keep & (F.col("_ts").isNull() | (F.col("_ts") >= as_of_col(since)))
    classified = classify(staged, rules(), default_emit(), keep=keep)
    ts, reliable = stamp(F.col("_ts"), as_of)
    org = F.col("project_id")
    seed = seed_or("gcp:insertid:", F.col("g_insert"), seed_text("gcp:", org, ":", F.col("g_log"), ":", F.col("entry")))
    return finish_events(
        classified,
        source="gcp",
        seed=seed,
        actor=or_empty(F.col("g_actor")),
        org=org,
        timestamp=ts,
        ts_reliable=reliable,
        raw=F.col("g_pp_json"),
        scope=org,
        ingested_at=F.col("landed_at"),
    )
