"""Container image pushes and deletes from log-workspace registry pages to supply-chain events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions.time import as_of_col, parse_rfc3339
from trailhead.session import session_cached
from trailhead.operators.classify import Emit, Rule, always, classify, put, put_many
from trailhead.operators.envelope import finish_events
from trailhead.operators.redact import redact_column
from trailhead.operators.tabular import read_query_tables

REGISTRY_REQUIRED = ("TimeGenerated", "OperationName")
REGISTRY_OPTIONAL = ("Repository", "Tag", "Digest", "Identity", "CallerIpAddress", "LoginServer", "ResultType")
# Registry operations the feed ingests (case-sensitive).
REGISTRY_OPERATIONS = ("Push", "Delete")


def registry_rows(pages: DataFrame) -> DataFrame:
    """Rows of registry pages bound by column name."""
    return read_query_tables(pages.where(F.col("kind") == "registry"), REGISTRY_REQUIRED, REGISTRY_OPTIONAL)


def in_scope(rows: DataFrame) -> DataFrame:
    """Only pushes and deletes."""
    return rows.where(F.col("OperationName").isin(*REGISTRY_OPERATIONS))


@session_cached
def rules() -> list[Rule]:
    c = F.col
    op = c("OperationName")
    return [
        Rule("R1", op.isin(*REGISTRY_OPERATIONS), [Emit("dependency_add", [
            always("action", F.lower(op)), always("package", c("Repository")), always("ecosystem", "oci"),
            put("new_version", c("Tag")), put("actual_hash", c("Digest")), put("registry", c("LoginServer")),
            *put_many(["ip", "source_ip"], c("CallerIpAddress")), put("identity", c("Identity")),
            put("result", c("ResultType")), put("direct", F.when(op == "Push", F.lit(True)))])]),
    ]


@session_cached
def default_emit() -> list[Emit]:
    return [Emit("cloud_other", [always("action", F.concat(F.lit("acr:"), F.col("OperationName")))])]


def normalize_registry(pages: DataFrame, since=None) -> DataFrame:
    """Registry pages to events (not yet deduplicated). Source ``acrpush``, org the workspace.

    Rows without a parseable ``TimeGenerated`` are skipped. Extra columns: package, new_version, actual_hash,
    registry, direct, action.
    """
    rows = in_scope(registry_rows(pages)).withColumn("_ts", parse_rfc3339(F.col("TimeGenerated")))
    rows = rows.where(F.col("_ts").isNotNull())
    if since is not None:
        rows = rows.where(F.col("_ts") >= as_of_col(since))
    names = ("TimeGenerated", "OperationName") + REGISTRY_OPTIONAL
    raw = redact_column(F.to_json(F.struct(*[F.col(n) for n in names])))["text"]
    classified = classify(rows.withColumn("_raw", raw), rules(), default_emit())
    seed = F.concat_ws(":", F.lit("acrpush"), *[F.col(n) for n in ("TimeGenerated", "OperationName", "Repository",
                                                                   "Digest")])
    return finish_events(
        classified,
        source="acrpush",
        seed=seed,
        actor=F.col("Identity"),
        org=F.col("workspace"),
        timestamp=F.col("_ts"),
        ts_reliable=F.lit(True),
        raw=F.col("_raw"),
        scope=F.col("workspace"),
        ingested_at=F.col("landed_at"),
        extra={
            "action": F.lower(F.col("OperationName")), "package": F.col("Repository"),
            "new_version": F.col("Tag"), "actual_hash": F.col("Digest"), "registry": F.col("LoginServer"),
            "direct": F.col("OperationName") == "Push",
        },
    )
