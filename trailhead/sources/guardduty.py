"""Threat findings (GuardDuty) to alert events with severity bands.

A finding that is updated later comes again with the same ``Id``; it keeps its event id, so deduplication picks one
version (the earliest landed for the ingest, the latest for the current state).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.time import parse_rfc3339, stamp
from trailhead.session import session_cached
from trailhead.operators.classify import Emit, always, classify, fixed, put
from trailhead.operators.envelope import finish_events, redact_and_parse, seed_or, seed_text

# Lower bounds of the severity bands, highest first.
SEVERITY_BANDS = (("high", 7.0), ("medium", 4.0), ("low", float("-inf")))

@session_cached
def finding_emit() -> list[Emit]:
    """The feed's one event shape (built once per session)."""
    c = F.col
    return [Emit("guardduty_finding", [
        always("signal_class", "alert"), always("finding_type", c("finding_type")), put("finding_id", c("gd_id")),
        put("title", c("gd_title")), put("description", c("gd_description")), put("account_id", c("gd_account")),
        put("region", c("gd_region")), put("arn", c("gd_arn")), put("created_at", c("gd_created")),
        put("updated_at", c("gd_updated")), fixed("severity", c("severity")), fixed("confidence", c("confidence")),
        put("resource_type", c("gd_resource_type")), put("principal", c("gd_user")),
        put("principal_id", c("gd_principal_id")), put("access_key_id", c("gd_access_key")),
        put("detector_id", c("gd_detector")), put("resource_role", c("gd_resource_role")),
        put("event_first_seen", c("gd_first_seen")), put("event_last_seen", c("gd_last_seen")),
        fixed("archived", c("archived")), fixed("count", c("count")), fixed("severity_label", c("severity_label")),
    ])]



def severity_label(severity: Column) -> Column:
    """``high`` from 7, ``medium`` from 4, ``low`` below; NULL without a severity."""
    out = None
    for label, lower in SEVERITY_BANDS:
        cond = severity >= F.lit(lower) if lower != float("-inf") else severity.isNotNull()
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def stage_findings(findings: DataFrame) -> DataFrame:
    """Parsed findings with the alert fields as columns, one row per landed finding."""
    staged = redact_and_parse(findings, "finding")
    v = F.col("_rec")
    res = J.node(v, "Resource")
    key = J.node(res, "AccessKeyDetails")
    svc = J.node(v, "Service")
    sev = J.jnum(v, "Severity")
    return staged.select(
        "*",
        J.jstr(v, "Id").alias("gd_id"),
        J.jstr(v, "AccountId").alias("gd_account"),
        J.jstr(v, "Region").alias("gd_region"),
        J.jstr(v, "Arn").alias("gd_arn"),
        J.jstr(v, "Type").alias("finding_type"),
        J.jstr(v, "Title").alias("gd_title"),
        J.jstr(v, "Description").alias("gd_description"),
        J.jstr(v, "CreatedAt").alias("gd_created"),
        J.jstr(v, "UpdatedAt").alias("gd_updated"),
        sev.alias("severity"),
        J.jnum(v, "Confidence").alias("confidence"),
        J.jstr(res, "ResourceType").alias("gd_resource_type"),
        J.jstr(key, "UserName").alias("gd_user"),
        J.jstr(key, "PrincipalId").alias("gd_principal_id"),
        J.jstr(key, "AccessKeyId").alias("gd_access_key"),
        J.jstr(svc, "DetectorId").alias("gd_detector"),
        J.jstr(svc, "ResourceRole").alias("gd_resource_role"),
        J.jstr(svc, "EventFirstSeen").alias("gd_first_seen"),
        J.jstr(svc, "EventLastSeen").alias("gd_last_seen"),
        J.jbool(svc, "Archived").alias("archived"),
        J.jlong(svc, "Count").alias("count"),
        severity_label(sev).alias("severity_label"),
        parse_rfc3339(J.jstr(v, "UpdatedAt")).alias("updated_at"),
    )


def normalize_guardduty(findings: DataFrame, as_of) -> DataFrame:
    """Findings to ``guardduty_finding`` alert events (not yet deduplicated).

    ``findings`` has ``detector_id``, ``landed_at`` and ``finding``. Extra columns: finding_type, severity,
    severity_label, archived, count, updated_at.
    """
    staged = stage_findings(findings).where(F.col("_rec").isNotNull())
    c = F.col
    emit = finding_emit()
    classified = classify(staged, [], emit)
    ts, reliable = stamp(c("updated_at"), as_of)
    seed = seed_or("aws:guardduty:", c("gd_id"), seed_text("aws:guardduty:", c("finding")))
    return finish_events(
        classified,
        source="guardduty",
        seed=seed,
        actor=c("gd_user"),
        org=c("gd_account"),
        timestamp=ts,
        ts_reliable=reliable,
        raw=c("_raw"),
        scope=c("detector_id"),
        ingested_at=c("landed_at"),
        extra={n: c(n) for n in ("finding_type", "severity", "severity_label", "archived", "count", "updated_at")},
    )
