"""Identity provider system log records (Okta) to canonical events.

Records map by rules O01-O24 on ``eventType`` (exact). Target lookups take the first ``target`` entry of the named
type, even when its display name is empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.text import non_empty, or_empty
from trailhead.functions.time import as_of_col, parse_rfc3339, stamp
from trailhead.schema import CANONICAL_TYPES
from trailhead.session import session_cached
from trailhead.operators.classify import Emit, Rule, always, classify, fixed, put, put_many
from trailhead.operators.envelope import finish_events, redact_and_parse, seed_or, seed_text

# Target types whose display names the rules read.
TARGET_TYPES = ("AppRole", "Role", "UserGroup", "AppInstance", "Policy", "User", "OAuthToken", "ServiceAccount",
                "Token", "PolicyRule")


# Events that a caller's rule decided have this rule id, followed by the rule's number.
OWN_RULE = "own-"


@dataclass(frozen=True)
class OwnRule:
    """A caller's mapping rule: records of ``event_type`` (exact) with ``outcome`` as their result (in any case; empty for
    every record) become events of ``type``, which must be a canonical one."""

    event_type: str
    outcome: str
    type: str

    def __post_init__(self):
        if self.type not in CANONICAL_TYPES:
            raise ValueError(f"{self.type!r} is not a canonical event type")


def _first_of_type(targets: Column, typ: str) -> Column:
    hits = F.filter(targets, lambda t: t["type"] == F.lit(typ))
    return F.try_element_at(hits, F.lit(1))


def extract_fields(df: DataFrame) -> DataFrame:
    v = F.col("_rec")
    read = J.members(
        v, "uuid", "published", "eventType", "displayMessage", ("actor", "alternateId", "displayName"),
        ("outcome", "result", "reason"), ("client", "ipAddress", ("geographicalContext", "country", "state")), "target",
    )
    names = ("type", "displayName", "alternateId")
    texts = lambda t: F.when(t.isNotNull(), F.struct(*[J.as_str(t[n]).alias(n) for n in names]))
    targets = F.transform(F.transform(J.jarr(F.col("_read.target"), "$"), lambda t: J.members(t, *names)), texts)
    staged = df.withColumn("_read", read).withColumn("_targets", targets)
    return staged.select("*", *_field_columns()).drop("_read", "_targets")


@session_cached
def _field_columns() -> list[Column]:
    """The extracted fields as aliased columns (built once per session)."""
    def text(path: str) -> Column:
        return J.as_str(F.col(f"_read.{path}"))

    tc = F.col("_targets")
    country, state = text("client.geographicalContext.country"), text("client.geographicalContext.state")
    cols = {
        "o_uuid": text("uuid"),
        "o_time": text("published"),
        "o_op": text("eventType"),
        "o_msg": text("displayMessage"),
        "o_actor_alt": text("actor.alternateId"),
        "o_actor_name": text("actor.displayName"),
        "o_result": text("outcome.result"),
        "o_reason": text("outcome.reason"),
        "o_ip": text("client.ipAddress"),
        "o_geo": F.concat_ws("/", F.nullif(country, F.lit("")), F.nullif(state, F.lit(""))),
        "o_target_n": F.coalesce(F.size(tc), F.lit(0)).cast("bigint"),
        "o_T_any": F.try_element_at(F.filter(tc, lambda t: t.isNotNull()), F.lit(1))["displayName"],
        "o_U": _first_of_type(tc, "User")["alternateId"],
    }
    for t in TARGET_TYPES:
        cols["o_T_" + t] = _first_of_type(tc, t)["displayName"]
    return [c.alias(n) for n, c in cols.items()]


@session_cached
def rules() -> list[Rule]:
    """Rules O01-O24, in order."""
    c = F.col
    op = F.coalesce(c("o_op"), F.lit(""))
    ip = c("o_ip")
    U = c("o_U")
    msg = c("o_msg")

    def T(x):
        return c("o_T_" + x)

    def act(t):
        return always("action", t)

    def desc(t):
        return put("change_description", t)

    success = F.upper(F.coalesce(c("o_result"), F.lit(""))) == "SUCCESS"
    return [
        Rule("O01", op == "user.session.start", [Emit("login", [
            act(op), *put_many(["ip", "source_ip"], ip), put("geo", c("o_geo"))])]),
        Rule("O02", op == "user.session.end", [Emit("login", [act(op)])]),
        Rule("O03", (op == "user.authentication.auth_via_mfa") & success, [Emit("login_success", [
            act("login_success"), put("ip", ip), put("reason", "mfa_success")])]),
        Rule("O03", op == "user.authentication.auth_via_mfa", [Emit("login_failure", [
            act("login_failure"), put("ip", ip), put("reason", c("o_reason"))])]),
        Rule("O04", op.isin("user.authentication.sso", "user.authentication.verify_push_response"), [
            Emit("login_failure", [act("login_failure"), put("ip", ip), put("reason", c("o_reason"))])]),
        Rule("O05", op == "user.account.privilege.grant", [Emit("role_assignment", [
            act("role_assignment"), *put_many(["role", "role_name"], non_empty(T("AppRole"), T("Role"))),
            *put_many(["target_user", "principal_id"], U)])]),
        Rule("O06", op == "group.user_membership.add", [Emit("member_added", [
            act("member_added"), put("role", T("UserGroup")), *put_many(["target_user", "principal_id"], U)])]),
        Rule("O07", op == "user.account.update_profile", [Emit("permission_change", [
            act("permission_change"), *put_many(["target_user", "principal_id"], U)])]),
        Rule("O08", op == "application.user_membership.add", [Emit("collaborator_added", [
            act("collaborator_added"), put("role", T("AppInstance")),
            *put_many(["target_user", "collaborator"], U)])]),
        Rule("O09", op == "policy.lifecycle.update", [Emit("mfa_disabled", [
            always("config_key", "mfa_required"), *put_many(["resource_name", "policy_name"], T("Policy")),
            always("old_value", "true"), always("new_value", "false"), desc(msg)])]),
        Rule("O10", op == "user.mfa.factor.deactivate", [Emit("mfa_disabled", [
            always("config_key", "mfa_factor"),
            put("resource_name", F.concat(F.coalesce(U, F.lit("")), F.lit(" MFA factor"))),
            put("target_user", U), always("old_value", "enrolled"), always("new_value", "disabled")])]),
        Rule("O11", op == "user.mfa.factor.reset_all", [Emit("mfa_requirement_removed", [
            always("config_key", "mfa_factors"), *put_many(["resource_name", "target_user"], U),
            always("old_value", "enrolled"), always("new_value", "all_reset")])]),
        Rule("O12", op.isin("policy.lifecycle.create", "policy.lifecycle.delete"), [Emit("setting_update", [
            put("config_key", op), *put_many(["resource_name", "policy_name"], T("Policy")), desc(msg)])]),
        Rule("O13", op == "system.agent.update", [Emit("config_change", [
            always("config_key", "network_zone"), put("resource_name", c("o_T_any")), always("old_value", ""),
            always("new_value", "zone changed"), desc(msg)])]),
        Rule("O14", op.isin("user.account.reset_password", "user.account.update_password"), [Emit("admin_action", [
            act("admin_action"), put("target_user", U)])]),
        Rule("O15", op == "user.lifecycle.create", [Emit("user_provisioned", [
            act("user_provisioned"), put("display_name", T("User")), put("principal_id", U)])]),
        Rule("O16", op == "user.lifecycle.delete", [Emit("admin_action", [
            act("user_deactivated"), put("target_user", U)])]),
        Rule("O17", op.isin("application.lifecycle.create", "application.lifecycle.update"), [Emit("setting_update", [
            always("config_key", "application"), put("resource_name", T("AppInstance")), desc(msg)])]),
        Rule("O18", op.isin("system.api_token.create", "system.api_token.revoke"), [Emit("admin_action", [
            act("admin_action"), put("target_user", T("Token"))])]),
        Rule("O19", op == "user.session.impersonation.grant", [Emit("admin_action", [
            act("admin_action"), always("role", "impersonation"), always("permission", "impersonate"),
            put("target_user", U)])]),
        Rule("O20", op == "iam.resource.read", [Emit("secret_access", [
            act("secret_access"), *put_many(["target", "resource"], non_empty(T("OAuthToken"), T("ServiceAccount"))),
            put("resource_id", c("o_T_first_id"))])]),
        Rule("O21", op == "application.provision.user", [Emit("bulk_export", [
            act("bulk_export"), fixed("resource_count", c("o_target_n"), 0), fixed("bytes_transferred", 0),
            put("destination", T("AppInstance"))])]),
        Rule("O22", op == "user.account.report_suspicious_activity", [Emit("login_failure", [
            act("login_failure"), put("ip", ip), put("reason", "suspicious_activity_reported")])]),
        Rule("O23", op == "security.threat.detected", [Emit("login_failure", [
            act("login_failure"), put("ip", ip), put("reason", c("o_reason")), put("geo", c("o_geo"))])]),
        Rule("O24", op.isin("policy.rule.add", "policy.rule.update", "policy.rule.delete"), [Emit("firewall_rule_add", [
            put("resource_name", T("PolicyRule")), put("policy_name", T("Policy")), desc(msg)])]),
    ]


@session_cached
def rules_with(own_rules: tuple[OwnRule, ...]) -> list[Rule]:
    """A caller's rules, then the built-in ones."""
    made = []
    for number, rule in enumerate(own_rules):
        when = F.col("o_op") == rule.event_type
        if rule.outcome:
            when &= F.upper("o_result") == rule.outcome.upper()
        fields = [always("action", F.col("o_op")), put("ip", F.col("o_ip")), put("reason", F.col("o_reason"))]
        made.append(Rule(f"{OWN_RULE}{number}", when, [Emit(rule.type, fields)]))
    return made + rules()


@session_cached
def default_emit() -> list[Emit]:
    return [Emit("cloud_other", [always("action", F.col("o_op"))])]


def stage_okta(records: DataFrame) -> DataFrame:
    """Redacted, parsed and field-extracted records with ``_ts`` (NULL when the time is missing or bad)."""
    staged = extract_fields(redact_and_parse(records, "record"))
    first_id = J.jstr(F.try_element_at(J.jarr(F.col("_rec"), "target"), F.lit(1)), "id")
    return staged.withColumn("o_T_first_id", first_id).withColumn("_ts", parse_rfc3339(F.col("o_time")))


def normalize_okta(records: DataFrame, as_of, since=None, keep: Sequence[str] = (), own_rules: tuple[OwnRule, ...] = ()) -> DataFrame:
    """System log records to events (not yet deduplicated).

    ``records`` has ``org_domain``, ``landed_at`` and ``record``. Records before ``since`` are dropped; a missing
    or bad time falls back to ``as_of``, flagged unreliable, and such rows always pass the ``since`` filter. Columns named in
    ``keep`` go along with each event. ``own_rules`` are tried before the built-in ones, in their order.
    """
    staged = stage_okta(records)
    wanted = None
    if since is not None:
        wanted = F.col("_ts").isNull() | (F.col("_ts") >= as_of_col(since))
    classified = classify(staged, rules_with(own_rules) if own_rules else rules(), default_emit(), keep=wanted)
    ts, reliable = stamp(F.col("_ts"), as_of)
    org = F.col("org_domain")
    seed = seed_or("okta:uuid:", F.col("o_uuid"), seed_text("okta:", org, ":", F.col("o_op"), ":", F.col("record")))
    return finish_events(
        classified,
        source="okta",
        seed=seed,
        actor=or_empty(F.col("o_actor_alt"), F.col("o_actor_name")),
        org=org,
        timestamp=ts,
        ts_reliable=reliable,
        raw=F.col("_raw"),
        scope=org,
        ingested_at=F.col("landed_at"),
        extra={name: F.col(name) for name in keep},
    )
