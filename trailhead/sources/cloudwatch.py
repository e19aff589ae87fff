"""Metric alarm state transitions (CloudWatch alarm history) to alert events.

History items of type ``StateUpdate`` become ``cloudwatch_alarm`` alerts, enriched with the alarm's namespace and
metric from the alarm definitions of the same region. Items of alarms that no longer exist are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.time import epoch_nanos_text, parse_rfc3339, stamp
from trailhead.session import session_cached
from trailhead.operators.classify import Emit, always, classify, put
from trailhead.operators.envelope import finish_events, redact_and_parse

UNKNOWN_STATE = "unknown"

@session_cached
def alarm_emit() -> list[Emit]:
    """The feed's one event shape (built once per session)."""
    c = F.col
    return [Emit("cloudwatch_alarm", [
        always("signal_class", "alert"), put("alarm_name", c("alarm_name")), put("namespace", c("namespace")),
        put("metric_name", c("metric_name")), always("old_state", c("old_state")),
        always("new_state", c("new_state")), put("reason", c("reason")), always("severity", c("severity")),
    ])]



def alarm_dimension(alarms: DataFrame) -> DataFrame:
    """One row per (region, alarm name): the definition listed last wins; nameless definitions are ignored.

    ``alarms`` has ``region``, ``pos`` and ``alarm`` (JSON text). The result is small (one row per alarm) and
    is joined by Spark's size-checked broadcast when it fits, by a shuffle join otherwise.
    """
    v = J.parse_object(F.col("alarm"))
    parsed = alarms.select(
        "region",
        "pos",
        J.jstr(v, "AlarmName").alias("alarm_name"),
        J.jstr(v, "Namespace").alias("namespace"),
        J.jstr(v, "MetricName").alias("metric_name"),
    ).where(F.coalesce(F.col("alarm_name"), F.lit("")) != "")
    best = F.max_by(F.struct("namespace", "metric_name"), F.col("pos"))
    return parsed.groupBy("region", "alarm_name").agg(best.alias("_d")).select(
        "region", "alarm_name", "_d.namespace", "_d.metric_name"
    )


def enrich_alarms(history: DataFrame, alarms: DataFrame, name_col: str = "alarm_name") -> DataFrame:
    """Left join of history rows to the alarm dimension on region and alarm name (namespace, metric_name added)."""
    dim = alarm_dimension(alarms).withColumnRenamed("alarm_name", name_col)
    return history.join(dim, ["region", name_col], "left")


def _state_parse(data_text: Column) -> tuple[Column, Column, Column, Column]:
    """(ok, old_state, new_state, new_reason) from HistoryData text, reading keys the way a case-folding decoder does."""
    d = J.parse_object(data_text)

    def part(name: str) -> Column:
        cap = name[0].upper() + name[1:]
        return F.coalesce(J.node(d, name), J.node(d, cap), J.node(d, name.lower()))

    def field(obj: Column, name: str) -> Column:
        cap = name[0].upper() + name[1:]
        return F.coalesce(J.node(obj, name), J.node(obj, cap), J.node(obj, name.lower()))

    old, new = part("oldState"), part("newState")

    def well_typed(x: Column) -> Column:
        k = F.schema_of_variant(x)
        return x.isNull() | k.isin("STRING", "VOID")

    def obj_ok(o: Column) -> Column:
        k = F.schema_of_variant(o)
        return o.isNull() | (k == "VOID") | (
            k.startswith("OBJECT") & well_typed(field(o, "stateValue")) & well_typed(field(o, "stateReason"))
        )

    ok = d.isNotNull() & obj_ok(old) & obj_ok(new)
    old_v = F.coalesce(J.as_str(field(old, "stateValue")), F.lit(""))
    new_v = F.coalesce(J.as_str(field(new, "stateValue")), F.lit(""))
    reason = J.as_str(field(new, "stateReason"))
    return ok, old_v, new_v, reason


def stage_history(history: DataFrame, alarms: DataFrame) -> DataFrame:
    """State-update history items, parsed and enriched, one row per landed item."""
    staged = redact_and_parse(history, "item")
    v = F.col("_rec")
    data = J.jstr(v, "HistoryData")
    ok, old_v, new_v, reason = _state_parse(data)
    summary = J.jstr(v, "HistorySummary")
    both_empty = (old_v == "") & (new_v == "")
    bad = ~ok | both_empty
    staged = staged.select(
        "*",
        J.jstr(v, "AlarmName").alias("alarm_name"),
        J.jstr(v, "Timestamp").alias("cw_time"),
        J.jstr(v, "HistoryItemType").alias("cw_item_type"),
        summary.alias("cw_summary"),
        data.alias("cw_data"),
        F.when(bad, F.lit(UNKNOWN_STATE)).otherwise(old_v).alias("old_state"),
        F.when(bad, F.lit(UNKNOWN_STATE)).otherwise(new_v).alias("new_state"),
        F.coalesce(F.when(~bad, F.nullif(reason, F.lit(""))), summary, F.lit("")).alias("reason"),
    ).where(F.col("cw_item_type") == F.lit("StateUpdate"))
    return enrich_alarms(staged, alarms)


def normalize_cloudwatch(history: DataFrame, alarms: DataFrame, as_of) -> DataFrame:
    """Alarm history items to ``cloudwatch_alarm`` alert events (not yet deduplicated).

    ``history`` has ``region``, ``landed_at`` and ``item``; ``alarms`` has ``region``, ``pos`` and ``alarm``.
    Extra columns: alarm_name, namespace, metric_name, old_state, new_state, reason, severity.
    """
    staged = stage_history(history, alarms).withColumn("_ts", parse_rfc3339(F.col("cw_time")))
    staged = staged.withColumn(
        "severity", F.when(F.col("new_state") == "ALARM", F.lit("high")).otherwise(F.lit("info"))
    ).withColumn("namespace", F.coalesce("namespace", F.lit(""))).withColumn(
        "metric_name", F.coalesce("metric_name", F.lit(""))
    )
    c = F.col
    emit = alarm_emit()
    classified = classify(staged, [], emit)
    ts, reliable = stamp(c("_ts"), as_of)
    org = c("region")
    ns = F.when(c("_ts").isNotNull(), epoch_nanos_text(c("_ts"), c("cw_time"))).otherwise(c("item"))
    content = F.sha2(F.concat(F.coalesce(c("cw_data"), F.lit("")), F.coalesce(c("cw_summary"), F.lit(""))), 256)
    seed = F.concat(
        F.lit("aws:cloudwatch:"), org, F.lit(":"), F.coalesce(c("alarm_name"), F.lit("")), F.lit(":"), ns,
        F.lit(":"), content,
    )
    return finish_events(
        classified,
        source="cloudwatch",
        seed=seed,
        actor=F.lit(""),
        org=org,
        timestamp=ts,
        ts_reliable=reliable,
        raw=c("_raw"),
        scope=org,
        ingested_at=c("landed_at"),
        extra={n: c(n) for n in ("alarm_name", "namespace", "metric_name", "old_state", "new_state", "reason",
                                 "severity")},
    )
