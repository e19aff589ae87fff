"""Application authorization decisions from log-workspace console pages to events.

Console rows of one app whose line is a ``relay_security`` JSON record are decisions. Rules L1-L3 map the decision:
access probes become ``login_failure``; allow/ban admin calls become a policy attachment plus a role assignment;
routine decisions (rate limits, balance gates, tombstones, other admin methods) yield no event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.time import as_of_col, parse_rfc3339
from trailhead.session import session_cached
from trailhead.operators.classify import Emit, Rule, always, classify, put, put_many
from trailhead.operators.envelope import finish_events
from trailhead.operators.redact import redact_column
from trailhead.operators.tabular import read_query_tables

DEFAULT_APP = "relay"
DEFAULT_SERVICE = "relay"
# The marker every decision line carries, and its exact ``msg``.
SECURITY_MARKER = "relay_security"
SECURITY_COLUMNS = ("TimeGenerated", "Log_s")
SECURITY_OPTIONAL = ("ContainerAppName_s",)
# Decisions that are access probes.
PROBE_DECISIONS = ("nip42_auth_failure", "unauthorized_writer")
ADMIN_CALL = "nip86_admin_call"
# Admin methods that change who may write.
ACCESS_METHODS = ("allowpubkey", "banpubkey")
# Routine decisions that yield no event.
ROUTINE_DECISIONS = ("rate_limited", "balance_gate_rejected", "nip09_tombstone")


def security_rows(pages: DataFrame) -> DataFrame:
    """Rows of security-log pages bound by column name."""
    return read_query_tables(pages.where(F.col("kind") == "security_log"), SECURITY_COLUMNS, SECURITY_OPTIONAL)


def extract_security_lines(rows: DataFrame, app: str = DEFAULT_APP) -> DataFrame:
    """Keeps one app's decision lines: ``Log_s`` mentions the marker, is a JSON object and has exactly that ``msg``.

    The cheap ``contains`` check runs before the parse. Adds ``_line`` (parsed), ``decision``, ``pubkey``,
    ``remote``, ``detail``, ``domain`` and ``method``.
    """
    cand = rows.where((F.col("ContainerAppName_s") == F.lit(app)) & F.col("Log_s").contains(SECURITY_MARKER))
    line = J.parse_object(F.col("Log_s"))
    staged = cand.withColumn("_line", line)
    v = F.col("_line")
    detail = J.jstr(v, "detail")
    return staged.where(J.jstr(v, "msg") == F.lit(SECURITY_MARKER)).select(
        "*",
        F.coalesce(J.jstr(v, "decision"), F.lit("")).alias("decision"),
        F.coalesce(J.jstr(v, "pubkey"), F.lit("")).alias("pubkey"),
        F.coalesce(J.jstr(v, "remote"), F.lit("")).alias("remote"),
        F.coalesce(detail, F.lit("")).alias("detail"),
        F.coalesce(J.jstr(v, "domain"), F.lit("")).alias("domain"),
        F.regexp_extract(F.coalesce(detail, F.lit("")), r"method=([^ ]*)", 1).alias("method"),
    )


@session_cached
def rules(service: str = DEFAULT_SERVICE) -> list[Rule]:
    """Rules L1-L3, in order."""
    c = F.col
    op = c("decision")
    method = c("method")
    return [
        Rule("L1", op.isin(*PROBE_DECISIONS), [Emit("login_failure", [
            always("action", "allowlist_breach_probe"), put("decision", op), put("reason", c("detail")),
            *put_many(["ip", "source_ip"], c("remote")), put("domain", c("domain"))])]),
        Rule("L2", (op == ADMIN_CALL) & method.isin(*ACCESS_METHODS), [
            Emit("iam_policy_attach", [
                always("action", "admin_call"), put("resource_name", F.lit(service)), put("policy_name", method),
                put("change_description", F.concat(F.lit("NIP-86 admin call: "), c("detail")))]),
            Emit("role_assignment", [
                always("action", "role_assignment"), put("resource_name", F.lit(service)), put("role", method),
                *put_many(["target_user", "principal_id"], c("pubkey"))])]),
        Rule("L3", op.isin(*ROUTINE_DECISIONS) | (op == ADMIN_CALL), []),
    ]


@session_cached
def default_emit() -> list[Emit]:
    return [Emit("cloud_other", [always("action", F.concat(F.lit(SECURITY_MARKER + ":"), F.col("decision")))])]


def decision_lines(pages: DataFrame, app: str = DEFAULT_APP) -> DataFrame:
    """Decision lines with a parseable time (``_ts``); rows with a bad ``TimeGenerated`` are left out."""
    lines = extract_security_lines(security_rows(pages), app)
    return lines.withColumn("_ts", parse_rfc3339(F.col("TimeGenerated")))


def normalize_security_log(
    pages: DataFrame, app: str = DEFAULT_APP, service: str = DEFAULT_SERVICE, since=None
) -> DataFrame:
    """Security-log pages to events (not yet deduplicated). Source ``loganalytics``, org the workspace.

    ``pages`` has ``page_id``, ``workspace``, ``kind``, ``landed_at`` and ``page``.
    """
    lines = decision_lines(pages, app).where(F.col("_ts").isNotNull())
    if since is not None:
        lines = lines.where(F.col("_ts") >= as_of_col(since))
    red = redact_column(F.to_json(F.col("_line")))
    classified = classify(lines.withColumn("_raw", red["text"]), rules(service), default_emit())
    seed = F.concat(F.lit("loganalytics:"), F.col("TimeGenerated"), F.lit(":"), F.col("Log_s"))
    return finish_events(
        classified,
        source="loganalytics",
        seed=seed,
        actor=F.col("pubkey"),
        org=F.col("workspace"),
        timestamp=F.col("_ts"),
        ts_reliable=F.lit(True),
        raw=F.col("_raw"),
        scope=F.col("workspace"),
        ingested_at=F.col("landed_at"),
        id_from_hex=True,
        extra={"decision": F.col("decision")},
    )


