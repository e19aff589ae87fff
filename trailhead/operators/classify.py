"""Rule-driven classification, fan-out and payload building.

A feed's mapping is an ordered list of :class:`Rule`. Each rule is a Column predicate plus the events it emits
(zero, one or two). The first rule whose predicate holds wins. Everything compiles to one CASE over a rule index,
so the whole mapping runs inside whole-stage code generation, with no Python per row.

Payload fields come in two kinds, mirroring how the flat payload is written:

* :func:`put` fields are left out when their value is NULL or the empty string;
* :func:`always` text fields are always written (NULL becomes ``""``);
* :func:`fixed` fields (numbers, booleans, arrays) are always written, NULL becoming ``default`` when one is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from trailhead.schema import CATCH_ALL

RESULT_TYPE = ArrayType(StructType([StructField("type", StringType()), StructField("flat", StringType())]))


@dataclass(frozen=True)
class Field:
    name: str
    value: Column
    keep_empty: bool = False
    default: object = None


def put(name: str, value) -> Field:
    """A flat field written only when its value is non-empty."""
    return Field(name, value if isinstance(value, Column) else F.lit(value))


def put_many(names: Sequence[str], value) -> list[Field]:
    """The same non-empty value under several field names."""
    return [put(n, value) for n in names]


def always(name: str, value) -> Field:
    """A text field that is always written; NULL becomes ``""``."""
    return Field(name, value if isinstance(value, Column) else F.lit(value), True, "")


def fixed(name: str, value, default=None) -> Field:
    """A number, boolean or array field that is always written; NULL becomes ``default`` when given."""
    return Field(name, value if isinstance(value, Column) else F.lit(value), True, default)


def vol(bytes_transferred, files_accessed, resource_count) -> list[Field]:
    """The three data-volume counters, always written, 0 when a number is missing."""
    return [
        fixed("bytes_transferred", bytes_transferred, 0),
        fixed("files_accessed", files_accessed, 0),
        fixed("resource_count", resource_count, 0),
    ]


@dataclass(frozen=True)
class Emit:
    """One event produced by a rule: its type and its flat payload fields."""

    type: object
    fields: Sequence[Field] = field(default_factory=tuple)


@dataclass(frozen=True)
class Rule:
    """An ordered mapping rule. Several rules may share a ``rule_id`` when one rule has branches."""

    rule_id: str
    when: Column
    emits: Sequence[Emit]


def _field_value(f: Field) -> Column:
    v = f.value
    if f.keep_empty:
        return v if f.default is None else F.coalesce(v, F.lit(f.default))
    # Text vanishes when empty; a number or an array is never empty text, so it vanishes only when NULL.
    return F.when(v.cast("string") != F.lit(""), v)


def flat_json(fields: Sequence[Field]) -> Column:
    """JSON text of one event's flat fields (keys sorted, NULL fields left out)."""
    if not fields:
        return F.lit("{}")
    ordered = sorted(fields, key=lambda f: f.name)
    seen: dict[str, Field] = {}
    for f in ordered:
        seen[f.name] = f
    return F.to_json(F.struct(*[_field_value(f).alias(n) for n, f in seen.items()]))


def _emit_struct(e: Emit) -> Column:
    t = e.type if isinstance(e.type, Column) else F.lit(e.type)
    return F.struct(t.cast("string").alias("type"), flat_json(e.fields).alias("flat"))


def _emit_array(emits: Sequence[Emit]) -> Column:
    if not emits:
        return F.array().cast(RESULT_TYPE)
    return F.array(*[_emit_struct(e) for e in emits])


def rule_index(rules: Sequence[Rule]) -> Column:
    """Index of the first rule whose predicate holds, or -1 (the default)."""
    expr = None
    for i, r in enumerate(rules):
        cond = F.coalesce(r.when, F.lit(False))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.lit(-1) if expr is None else expr.otherwise(F.lit(-1))


_COMPILED: dict = {}


def _compiled(rules: Sequence[Rule], default: Sequence[Emit]) -> tuple[Column, Column, Column]:
    """(rule index, rule id, results) expressions of a rule set, built once per rule-set object and context."""
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = (id(rules), id(default), id(sc))
    hit = _COMPILED.get(key)
    if hit is not None and hit[0] is rules and hit[1] is default and hit[2] is sc:
        return hit[3]
    rid = None
    res = None
    for i, r in enumerate(rules):
        cond = F.col("_rule") == F.lit(i)
        rid = F.when(cond, F.lit(r.rule_id)) if rid is None else rid.when(cond, F.lit(r.rule_id))
        arr = _emit_array(r.emits)
        res = F.when(cond, arr) if res is None else res.when(cond, arr)
    default_arr = _emit_array(default)
    rid = F.lit("default") if rid is None else rid.otherwise(F.lit("default"))
    res = default_arr if res is None else res.otherwise(default_arr)
    out = (rule_index(rules), rid, res)
    # The rule set objects are kept with the entry so their ids cannot be reused while it lives.
    _COMPILED[key] = (rules, default, sc, out)
    return out


def classify(
    df: DataFrame,
    rules: Sequence[Rule],
    default: Sequence[Emit] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Label rows by the first matching rule.

    Adds ``rule_id`` (``default`` when no rule holds) and ``results``, an array of ``(type, flat)`` structs,
    one per event the row yields. When ``keep`` is given, rows where it does not hold yield no events; folding
    a filter into the result array keeps Spark from copying the record parse below the filter.
    """
    if default is None:
        default = [Emit(CATCH_ALL, [])]
    index, rid, res = _compiled(rules, default)
    indexed = df.withColumn("_rule", index)
    if keep is not None:
        res = F.when(F.coalesce(keep, F.lit(False)), res).otherwise(F.array().cast(RESULT_TYPE))
    return indexed.withColumn("rule_id", rid).withColumn("results", res).drop("_rule")


def fan_out(df: DataFrame) -> DataFrame:
    """One row per event: explodes ``results`` into ``ordinal``, ``type`` and ``flat``.

    A record yields zero, one or two events; the position in the result array is the ordinal that makes
    each event's id distinct.
    """
    # The outer form keeps Spark from inferring a ``size(results) > 0`` filter and pushing it below the
    # record parse, which would copy every rule expression into the scan; empty results are dropped above
    # the generator instead.
    exploded = (
        df.select("*", F.posexplode_outer("results").alias("ordinal", "_r"))
        .drop("results")
        .where(F.col("ordinal").isNotNull())
    )
    return (
        exploded.withColumn("ordinal", F.col("ordinal").cast("int"))
        .withColumn("type", F.col("_r.type"))
        .withColumn("flat", F.col("_r.flat"))
        .drop("_r")
    )


def build_payload(flat: Column, raw: Column) -> Column:
    """Payload JSON: the flat fields plus ``raw`` (JSON text of the redacted record) as a nested object."""
    raw_json = F.coalesce(raw, F.lit("{}"))
    inner = F.substr(flat, F.lit(2), F.length(flat) - F.lit(2))
    return F.when(flat == F.lit("{}"), F.concat(F.lit('{"raw":'), raw_json, F.lit("}"))).otherwise(
        F.concat(F.lit("{"), inner, F.lit(',"raw":'), raw_json, F.lit("}"))
    )
