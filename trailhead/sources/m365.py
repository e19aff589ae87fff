"""Office-suite audit records (Microsoft 365 Unified Audit Log) to canonical events.

Records live in content blobs listed per tenant and content type. A run reads the records of the blobs that
:func:`trailhead.operators.marks.select_new_blobs` picks, maps them by rules M01-M21 on ``Operation`` and advances the
per-content-type blob mark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.text import non_empty, or_empty
from trailhead.functions.time import parse_rfc3339_or_zoneless, stamp
from trailhead.session import session_cached
from trailhead.operators.classify import Emit, Rule, always, classify, fixed, put, put_many, vol
from trailhead.operators.envelope import finish_events, redact_and_parse, seed_or, seed_text

# Content types whose blobs hold the ingested audit records.
AUDIT_CONTENT_TYPES = ("Audit.AzureActiveDirectory", "Audit.Exchange", "Audit.SharePoint", "Audit.General")


def _mod(props: Column, name: str) -> Column:
    """First non-null ``NewValue`` of ``ModifiedProperties`` named ``name``, as text (JSON text unless a string)."""
    hits = F.filter(
        props,
        lambda x: (J.jstr(x, "Name") == F.lit(name))
        & J.node(x, "NewValue").isNotNull()
        & (F.schema_of_variant(J.node(x, "NewValue")) != F.lit("VOID")),
    )
    first = J.node(F.try_element_at(hits, F.lit(1)), "NewValue")
    return F.when(J.is_string(first), J.as_str(first)).otherwise(F.to_json(first))


# ModifiedProperties names the rules read.
MODIFIED_NAMES = (
    "Role.DisplayName", "Role.Member.UPN", "ServicePrincipal.DisplayName", "DisplayName", "DomainName",
    "AllowedToAddExternalUsers", "UserPrincipalName", "AppRole.Value", "ConsentContext.DisplayName",
)


def _mod_col(name: str) -> str:
    return "mod_" + name.replace(".", "_")


def extract_fields(df: DataFrame) -> DataFrame:
    read = J.members(
        F.col("_rec"), "Id", "CreationTime", "Operation", "Workload", "UserId", "ResultStatus", "ObjectId", "ClientIP",
        "ClientIPAddress", "LogonError", "ResultReason", ("DeviceProperties", "OS"), "Location", "SessionId",
        "TargetUserOrGroupName", ("EventData", "SitePermissions"), "FileSizeBytes", "OperationCount", "Recipients",
        "ModifiedProperties",
    )
    staged = df.withColumn("_read", read).withColumn("_props", J.jarr(F.col("_read.ModifiedProperties"), "$"))
    return staged.select("*", *_field_columns()).drop("_read", "_props")


@session_cached
def _field_columns() -> list[Column]:
    """The extracted fields as aliased columns (built once per session)."""
    def text(path: str) -> Column:
        return J.as_str(F.col(f"_read.{path}"))

    opcount = F.col("_read.OperationCount")
    recipients = J.jarr(F.col("_read.Recipients"), "$")
    strings = F.filter(recipients, lambda x: J.is_string(x))
    cols = {
        "m_id": text("Id"),
        "m_time": text("CreationTime"),
        "m_op": text("Operation"),
        "m_workload": text("Workload"),
        "m_user": text("UserId"),
        "m_status": text("ResultStatus"),
        "m_O": text("ObjectId"),
        "m_ip": non_empty(text("ClientIP"), text("ClientIPAddress")),
        "m_logon_error": text("LogonError"),
        "m_result_reason": text("ResultReason"),
        "m_os": text("DeviceProperties.OS"),
        "m_location": text("Location"),
        "m_session": text("SessionId"),
        "m_target": text("TargetUserOrGroupName"),
        "m_site_perm": text("EventData.SitePermissions"),
        "m_file_size": J.as_long(F.col("_read.FileSizeBytes")),
        "m_op_count": F.coalesce(
            J.as_long(opcount),
            F.when(J.is_string(opcount), F.regexp_extract(J.as_str(opcount), r"^[0-9]+", 0).try_cast("bigint")),
        ),
        "m_recipients_n": F.coalesce(F.size(strings), F.lit(0)).cast("bigint"),
        "m_recipient_first": J.as_str(F.try_element_at(strings, F.lit(1))),
    }
    for n in MODIFIED_NAMES:
        cols[_mod_col(n)] = _mod(F.col("_props"), n)
    return [c.alias(n) for n, c in cols.items()]


def operation_key(workload: Column, op: Column) -> Column:
    """``Workload.Operation``, or just the non-empty one of the two."""
    w, o = F.coalesce(workload, F.lit("")), F.coalesce(op, F.lit(""))
    return F.when((w != "") & (o != ""), F.concat(w, F.lit("."), o)).otherwise(F.concat(w, o))


@session_cached
def rules() -> list[Rule]:
    """Rules M01-M21, in order."""
    c = F.col
    op = F.coalesce(c("m_op"), F.lit(""))
    O = c("m_O")
    ip = c("m_ip")

    def mod(n):
        return c(_mod_col(n))

    def desc(t):
        return put("change_description", t)

    def act(t):
        return always("action", t)

    failed = (F.lower(F.coalesce(c("m_status"), F.lit(""))) == "failed") & F.lower(
        F.coalesce(c("m_workload"), F.lit(""))
    ).contains("azureactivedirectory")
    return [
        Rule("M01", op == "UserLoggedIn", [Emit("login", [
            act("login"), *put_many(["ip", "source_ip"], ip), put("geo", non_empty(c("m_os"), c("m_location")))])]),
        Rule("M02", op == "UserLoginFailed", [Emit("login_failure", [
            act("login_failure"), put("ip", ip), put("reason", non_empty(c("m_logon_error"), c("m_result_reason")))])]),
        Rule("M03", op == "Add member to role.", [Emit("role_assignment", [
            act("role_assignment"), *put_many(["role", "role_name"], mod("Role.DisplayName")),
            *put_many(["target_user", "principal_id"], non_empty(mod("Role.Member.UPN"), O))])]),
        Rule("M04", op == "Add service principal.", [Emit("service_principal_created", [
            act("service_principal_created"),
            put("display_name", non_empty(mod("ServicePrincipal.DisplayName"), O)), put("principal_id", O)])]),
        Rule("M05", op == "Add user.", [Emit("user_created", [
            act("user_created"), put("display_name", non_empty(mod("DisplayName"), O)), put("principal_id", O)])]),
        Rule("M06", op.isin("Set domain authentication.", "Update domain."), [Emit("federation_settings_update", [
            act("federation_settings_update"), *put_many(["domain", "domain_name"], non_empty(mod("DomainName"), O))])]),
        Rule("M07", op == "Set directory settings.", [Emit("directory_settings_update", [
            act("directory_settings_update"), put("domain", non_empty(mod("AllowedToAddExternalUsers"), O))])]),
        Rule("M08", op == "Set federation settings on domain.", [Emit("trust_added", [
            act("trust_added"), *put_many(["domain", "domain_name"], non_empty(mod("DomainName"), O))])]),
        Rule("M09", op == "Disable Strong Authentication.", [Emit("mfa_disabled", [
            put("resource_name", O), put("target_user", non_empty(mod("UserPrincipalName"), O)), desc(op),
            always("old_value", "MFA_ENABLED"), always("new_value", "MFA_DISABLED")])]),
        Rule("M10", op.isin("Update policy.", "Add policy."), [Emit("config_change", [
            put("resource_name", O), put("policy_name", mod("DisplayName")), desc(op), always("old_value", ""),
            always("new_value", "policy changed")])]),
        Rule("M11", op == "MailItemsAccessed", [Emit("bulk_read", [
            act("bulk_read"), *vol(0, c("m_op_count"), c("m_op_count")),
            put("destination", non_empty(ip, c("m_session")))])]),
        Rule("M12", op == "FileDownloaded", [Emit("file_download", [
            act("file_download"), *vol(c("m_file_size"), 1, 1), put("destination", ip),
            fixed("resources", F.array(F.coalesce(O, F.lit(""))))])]),
        Rule("M13", op == "FileSyncDownloadedFull", [Emit("bulk_export", [
            act("bulk_export"), *vol(c("m_file_size"), 1, 1), put("destination", ip)])]),
        Rule("M14", op.isin("SiteCollectionAdminAdded", "PermissionLevelAdded"), [Emit("permission_change", [
            act("permission_change"),
            *put_many(["permission", "permission_level"],
                      F.coalesce(non_empty(c("m_site_perm")), F.lit("SiteCollectionAdmin"))),
            *put_many(["target_user", "principal_id"], non_empty(O, c("m_target")))])]),
        Rule("M15", op.isin("AnonymousLinkCreated", "SharingSet"), [Emit("permission_change", [
            act("permission_change"), always("permission", "AnonymousAccess"), put("target_user", O),
            *put_many(["collaborator", "member"], F.coalesce(non_empty(c("m_target")), F.lit("anonymous")))])]),
        Rule("M16", op == "Set-Mailbox", [Emit("audit_log_disabled", [
            put("resource_name", O), desc(op), always("old_value", "AuditEnabled=True"),
            always("new_value", "AuditEnabled=False")])]),
        Rule("M17", op == "Add app role assignment to service principal.", [Emit("role_assignment", [
            act("role_assignment"), *put_many(["role", "role_name"], mod("AppRole.Value")),
            put("target_user", mod("ServicePrincipal.DisplayName")), put("principal_id", O)])]),
        Rule("M18", op == "Consent to application.", [Emit("org.add_outside_collaborator", [
            act("org.add_outside_collaborator"),
            *put_many(["collaborator", "member"], non_empty(mod("ConsentContext.DisplayName"), O))])]),
        Rule("M19", op == "MailboxLogin", [Emit("resource_access", [
            act("resource_access"), *put_many(["target", "resource", "resource_id"], O)])]),
        Rule("M20", op == "Send", [Emit("bulk_export", [
            act("bulk_export"), *vol(0, 0, c("m_recipients_n")), put("destination", c("m_recipient_first"))])]),
        Rule("M21", failed, [Emit("login_failure", [
            act("login_failure"), put("ip", ip), put("reason", F.coalesce(non_empty(c("m_logon_error")), op))])]),
    ]


@session_cached
def default_emit() -> list[Emit]:
    op = F.coalesce(F.col("m_op"), F.lit(""))
    return [Emit("cloud_other", [
        always("action", op),
        always("operation", F.concat(F.coalesce(F.col("m_workload"), F.lit("")), F.lit("."), op)),
    ])]


def normalize_m365(records: DataFrame, as_of, keep: Sequence[str] = ()) -> DataFrame:
    """Audit records to events (not yet deduplicated).

    ``records`` has ``tenant_id``, ``content_id``, ``pos``, ``record`` and ``ingested_at`` (the blob's listing
    time). Zone-less ``CreationTime`` is UTC; a missing or bad time falls back to ``as_of``. Columns named in ``keep`` go
    along with each event.
    """
    staged = extract_fields(redact_and_parse(records, "record"))
    staged = staged.withColumn("_ts", parse_rfc3339_or_zoneless(F.col("m_time")))
    classified = classify(staged, rules(), default_emit())
    ts, reliable = stamp(F.col("_ts"), as_of)
    org = F.col("tenant_id")
    seed = seed_or(
        "m365:id:", F.col("m_id"),
        seed_text("m365:", org, ":", operation_key(F.col("m_workload"), F.col("m_op")), ":", F.col("record")),
    )
    return finish_events(
        classified,
        source="m365",
        seed=seed,
        actor=or_empty(F.col("m_user")),
        org=org,
        timestamp=ts,
        ts_reliable=reliable,
        raw=F.col("_raw"),
        scope=org,
        ingested_at=F.col("ingested_at"),
        extra={n: F.col(n) for n in ("content_id", "seq", "pos", *keep) if n in records.columns},
    )
