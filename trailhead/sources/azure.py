"""Cloud activity log entries (Azure Activity Log) to canonical events.

Entries map by the ordered rules Z01-Z35 on ``operationName.value``. A leading ``Microsoft.`` is ignored; rules
marked case-insensitive compare lower-cased text, the rest compare exactly. The request body is JSON text inside
``properties.requestbody``; its ``properties`` (or ``Properties``) object is read as ``b``, and a body that is not
JSON counts as absent. The Cosmos DB SQL role assignment rules yield two events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.text import last_segment, non_empty, or_empty
from trailhead.functions.time import as_of_col, parse_rfc3339, stamp
from trailhead.session import session_cached
from trailhead.operators.classify import Emit, Rule, always, classify, fixed, put, put_many
from trailhead.operators.envelope import finish_events, redact_and_parse, seed_or, seed_text

# DNS record types whose record-set writes and deletes are tracked.
DNS_RECORD_TYPES = ("a", "aaaa", "cname", "mx", "txt", "ns", "ptr", "srv", "caa", "ds", "soa", "tlsa")
# Texts of an entry's properties that the rules read.
PROPERTIES = (
    "roleDefinitionName", "roleDefinitionId", "principalId", "roleName", "displayName", "policyDefinitionId", "objectId",
    "userPrincipalName", "domainName", "clientIP", "storageUri", "repository", "tag",
)


def extract_fields(df: DataFrame) -> DataFrame:
    """Every field the rules read, from the parsed entry ``_rec``."""
    read = J.members(
        F.col("_rec"), "id", "caller", "eventTimestamp", "resourceId", ("operationName", "value"),
        ("properties", "requestbody", "operationCount", *PROPERTIES),
    )
    staged = df.withColumn("_read", read)
    staged = staged.withColumn("_body", J.parse_object(J.as_str(F.col("_read.properties.requestbody"))))
    body = F.col("_body")
    b = F.coalesce(J.jobj(body, "properties"), J.jobj(body, "Properties"))
    wanted = ("workspaceId", "logs", "disableLocalAuth", "roleDefinitionName", "roleDefinitionId", "principalId")
    staged = staged.withColumn("_b", J.members(b, *wanted))
    return staged.select("*", *_field_columns()).drop("_read", "_body", "_b")


@session_cached
def _field_columns() -> list[Column]:
    """The extracted fields as aliased columns (built once per session)."""
    def text(path: str) -> Column:
        return J.as_str(F.col(path))

    logs = J.jarr(F.col("_b.logs"), "$")
    cols = {
        "az_op": text("_read.operationName.value"),
        "az_id": text("_read.id"),
        "az_caller": text("_read.caller"),
        "az_time": text("_read.eventTimestamp"),
        "az_R": text("_read.resourceId"),
        "b_exists": F.col("_b").isNotNull(),
        "b_workspace": text("_b.workspaceId"),
        "b_logs_n": F.size(logs),
        "b_any_enabled": F.exists(logs, lambda x: F.coalesce(J.jbool(x, "enabled"), F.lit(False))),
        "b_local_auth": J.jbool(F.col("_b.disableLocalAuth"), "$"),
        "b_role_name": text("_b.roleDefinitionName"),
        "b_role_id": text("_b.roleDefinitionId"),
        "b_principal": text("_b.principalId"),
        "p_op_count": J.as_long(F.col("_read.properties.operationCount")),
    }
    for key in PROPERTIES:
        cols["p_" + key] = text(f"_read.properties.{key}")
    return [c.alias(n) for n, c in cols.items()]


def _shorten(op: Column) -> Column:
    return F.regexp_replace(op, r"^Microsoft\.", "")


@session_cached
def rules() -> list[Rule]:
    """Rules Z01-Z35, in order."""
    c = F.col
    op = F.coalesce(c("az_op"), F.lit(""))
    s = _shorten(op)
    low = F.regexp_replace(F.lower(op), r"^microsoft\.", "")
    R = c("az_R")
    last_r = last_segment(F.coalesce(R, F.lit("")), "/")

    def p(k):
        return c("p_" + k)

    role = non_empty(p("roleDefinitionName"), p("roleDefinitionId"), c("b_role_name"), c("b_role_id"))
    principal = non_empty(p("principalId"), c("b_principal"))
    roles = put_many(["role", "role_name"], role)
    who = put_many(["target_user", "principal_id"], principal)
    name = put("resource_name", R)
    res2 = put_many(["target", "resource_id"], R)
    res3 = put_many(["target", "resource", "resource_id"], R)

    def eq(*names):
        return s.isin(*names)

    def desc(text):
        return put("change_description", text)

    # Array tests are computed with the fields, so the rule projection stays free of higher-order functions
    # and runs inside whole-stage code generation.
    blinded = c("b_exists") & (
        (F.coalesce(c("b_workspace"), F.lit("")) == "")
        | ((F.coalesce(c("b_logs_n"), F.lit(0)) > 0) & ~F.coalesce(c("b_any_enabled"), F.lit(False)))
    )
    z13_type = F.when(F.coalesce(blinded, F.lit(False)), "audit_log_disabled").otherwise("config_change")
    z13_desc = F.when(
        F.coalesce(blinded, F.lit(False)),
        "audit log diagnostic setting modified: LAW pipeline removed or all categories disabled",
    ).otherwise("diagnostic setting written; LAW pipeline intact or unverifiable from this Activity Log entry")
    z29_desc = (
        F.when(
            c("b_local_auth") == F.lit(False),
            "Cosmos DB disableLocalAuth turned OFF -- AAD-only authorization weakened to allow key-based auth",
        )
        .when(c("b_exists"), "Cosmos DB account configuration changed")
        .otherwise(
            "Cosmos DB account configuration changed (disableLocalAuth toggle not reliably readable from this "
            "Activity Log entry)"
        )
    )
    dns = r"^network/dnszones/(" + "|".join(DNS_RECORD_TYPES) + r")/(write|delete)$"

    return [
        Rule("Z01", eq("Authorization/roleAssignments/write"), [Emit("role_assignment", [
            always("action", "role_assignment"), *roles, *who, name])]),
        Rule("Z02", eq("Authorization/roleAssignments/delete"), [Emit("role_assignment", [
            always("action", "remove_role_assignment"), *roles, *who, name])]),
        Rule("Z03", eq("Authorization/roleDefinitions/write"), [Emit("iam_policy_create", [
            name, put("policy_name", p("roleName")), desc("custom role definition written")])]),
        Rule("Z04", eq("Authorization/policyAssignments/write"), [Emit("iam_policy_attach", [
            name, put("policy_name", non_empty(p("displayName"), p("policyDefinitionId"))),
            desc("policy assignment created")])]),
        Rule("Z05", eq("ManagedIdentity/userAssignedIdentities/assign"), [Emit("iam_change", [
            always("action", "iam_change"), always("role", "ManagedIdentity"),
            *put_many(["target_user", "principal_id"], p("principalId")), name])]),
        Rule("Z06", eq("ManagedIdentity/userAssignedIdentities/write"), [Emit("service_principal_created", [
            always("action", "service_principal_created"),
            put("display_name", non_empty(p("displayName"), last_r)), put("principal_id", p("principalId"))])]),
        Rule("Z07", low == "managedidentity/userassignedidentities/federatedidentitycredentials/write", [
            Emit("config_change", [name, desc(
                "federated identity credential written: external OIDC trust attached to a managed identity")])]),
        Rule("Z08", eq("Directory/users/add", "AAD/users/write"), [Emit("user_created", [
            always("action", "user_created"), put("display_name", non_empty(p("displayName"), p("objectId"))),
            put("principal_id", p("objectId"))])]),
        Rule("Z09", eq("Directory/groupMembers/add", "AAD/groups/members/write"), [Emit("org.add_member", [
            always("action", "org.add_member"), put("member", p("userPrincipalName")), always("role", "Member")])]),
        Rule("Z10", op.contains("domains/federation") | eq("AAD/federationSettings/write"), [
            Emit("federation_settings_update", [
                always("action", "federation_settings_update"),
                *put_many(["domain", "domain_name"], non_empty(p("domainName"), last_r))])]),
        Rule("Z11", eq("Network/networkSecurityGroups/securityRules/write"), [Emit("security_group_modify", [
            name, desc("NSG security rule modified"), always("new_value", "rule changed")])]),
        Rule("Z12", eq("Network/azureFirewalls/write") | op.contains("firewallPolicies/ruleCollectionGroups/write"), [
            Emit("firewall_rule_add", [name, desc("firewall rule added"), always("new_value", "rule added")])]),
        Rule("Z13", low == "insights/diagnosticsettings/write", [Emit(z13_type, [
            always("config_key", "diagnosticSettings"), name, always("change_description", z13_desc)])]),
        Rule("Z14", low == "insights/diagnosticsettings/delete", [Emit("audit_trail_delete", [
            name, desc("diagnostic setting deleted")])]),
        Rule("Z15", eq("Security/securityContacts/write", "Security/pricings/write"), [Emit("config_change", [
            always("config_key", last_r), name, desc("Defender config changed")])]),
        Rule("Z16", low.startswith("keyvault/vaults/secrets/"), [Emit("secret_access", [
            always("action", "secret_access"), *res3])]),
        Rule("Z17", low == "keyvault/vaults/write", [Emit("config_change", [
            always("config_key", "keyVaultAccessPolicies"), name, desc("Key Vault policy modified")])]),
        Rule("Z18", eq("Storage/storageAccounts/listKeys/action"), [Emit("secret_access", [
            always("action", "secret_access"), *res2])]),
        Rule("Z19", s.startswith("Storage/storageAccounts/blobServices/containers/blobs/read"), [Emit("bulk_read", [
            always("action", "bulk_read"), *put_many(["target", "resource"], R),
            fixed("bytes_transferred", 0), fixed("files_accessed", p("op_count"), 0),
            fixed("resource_count", p("op_count"), 0),
            put("destination", non_empty(c("az_caller"), p("clientIP")))])]),
        Rule("Z20", eq("Compute/virtualMachines/read"), [Emit("vm_access", [always("action", "vm_access"), *res2])]),
        Rule("Z21", eq("ContainerRegistry/registries/pull", "ContainerRegistry/registries/repositories/content/read"), [
            Emit("registry_access", [always("action", "registry_access"), *res2])]),
        Rule("Z22", eq("Sql/servers/databases/export/action"), [Emit("data_export", [
            fixed("resource_count", 1), fixed("bytes_transferred", 0),
            put("destination", non_empty(p("storageUri"), R))])]),
        Rule("Z23", eq("Sql/servers/databases/read"), [Emit("database_access", [
            always("action", "database_access"), *res2])]),
        Rule("Z24", s.startswith("AAD/conditionalAccessPolicies/"), [Emit("mfa_requirement_removed", [
            always("config_key", "conditionalAccessPolicy"), name,
            desc("Conditional Access / MFA policy modified or deleted")])]),
        Rule("Z25", eq("Subscription/subscriptions/write", "Management/managementGroups/subscriptions/write"), [
            Emit("admin_action", [always("action", "admin_action"), always("role", "SubscriptionOwner"),
                                  put("target_user", c("az_caller"))])]),
        Rule("Z26", eq("App/containerApps/write", "App/managedEnvironments/write"), [Emit("config_change", [
            name, desc(F.concat(F.lit("Container Apps resource written: "), op))])]),
        Rule("Z27", eq("App/containerApps/listSecrets/action"), [Emit("secret_access", [
            always("action", "secret_access"), *res2])]),
        Rule("Z28", low.isin("app/managedenvironments/managedcertificates/write",
                             "app/managedenvironments/managedcertificates/delete"), [Emit("config_change", [
            name, desc(F.concat(F.lit("Container Apps managed certificate change: "), op))])]),
        Rule("Z29", eq("DocumentDB/databaseAccounts/write"), [Emit("config_change", [
            name, always("change_description", z29_desc)])]),
        Rule("Z30", eq("DocumentDB/databaseAccounts/sqlRoleAssignments/write"), [
            Emit("iam_policy_attach", [always("action", "role_assignment"), name, put("policy_name", role),
                                       desc("Cosmos DB SQL role assignment written")]),
            Emit("role_assignment", [always("action", "role_assignment"), *roles, *who, name])]),
        Rule("Z31", eq("DocumentDB/databaseAccounts/sqlRoleAssignments/delete"), [
            Emit("iam_policy_attach", [always("action", "role_assignment"), name, put("policy_name", role),
                                       desc("Cosmos DB SQL role assignment deleted")]),
            Emit("role_assignment", [always("action", "remove_role_assignment"), *roles, *who, name])]),
        Rule("Z32", eq("DocumentDB/databaseAccounts/listKeys/action", "DocumentDB/databaseAccounts/readonlykeys/action",
                       "DocumentDB/databaseAccounts/regenerateKey/action"), [Emit("secret_access", [
            always("action", "secret_access"), *res2])]),
        Rule("Z33", eq("ContainerRegistry/registries/write"), [Emit("config_change", [
            name, desc("Container Registry configuration changed (admin user, network rules, SKU, or replication)")])]),
        Rule("Z34", eq("ContainerRegistry/registries/push/write"), [Emit("dependency_add", [
            always("action", "registry_push"), put("package", non_empty(p("repository"), last_r)),
            always("ecosystem", "docker"), put("new_version", p("tag")), put("registry", last_r),
            fixed("direct", True)])]),
        Rule("Z35", low.rlike(dns), [Emit("config_change", [
            always("config_key", "dnsRecordSet"), name, desc(F.concat(F.lit("DNS record set change: "), op))])]),
    ]


@session_cached
def default_emit() -> list[Emit]:
    return [Emit("cloud_other", [always("action", F.col("az_op"))])]


def classify_azure(entries: DataFrame) -> DataFrame:
    """Parsed, field-extracted and classified entries (``rule_id`` and ``results``), one row per entry."""
    return classify(extract_fields(redact_and_parse(entries, "record")), rules(), default_emit())


def normalize_azure(entries: DataFrame, as_of, since=None, keep: Sequence[str] = ()) -> DataFrame:
    """Activity log entries to events (not yet deduplicated).

    ``entries`` has ``subscription_id``, ``landed_at`` and ``record``. Entries whose time is before ``since`` are
    dropped; entries with a missing or malformed time keep ``as_of`` as their time, flagged unreliable. Columns named in
    ``keep`` go along with each event.
    """
    staged = extract_fields(redact_and_parse(entries, "record"))
    staged = staged.withColumn("_ts", parse_rfc3339(F.col("az_time")))
    wanted = None
    if since is not None:
        wanted = F.col("_ts").isNull() | (F.col("_ts") >= as_of_col(since))
    classified = classify(staged, rules(), default_emit(), keep=wanted)
    ts, reliable = stamp(F.col("_ts"), as_of)
    org = F.col("subscription_id")
    seed = seed_or("azure:", F.col("az_id"), seed_text("azure:", org, ":", F.col("az_op"), ":", F.col("record")))
    return finish_events(
        classified,
        source="azure",
        seed=seed,
        actor=or_empty(F.col("az_caller")),
        org=org,
        timestamp=ts,
        ts_reliable=reliable,
        raw=F.col("_raw"),
        scope=org,
        ingested_at=F.col("landed_at"),
        extra={name: F.col(name) for name in keep},
    )
