"""Text helpers used inside mapping rules and envelopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(*cols: Column) -> Column:
    """First value that is neither NULL nor the empty string; NULL when none is."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def or_empty(*cols: Column) -> Column:
    """First non-empty value, or ``""``."""
    return F.coalesce(non_empty(*cols), F.lit(""))


def last_segment(s: Column, sep: str) -> Column:
    """Text after the last ``sep``; the whole text when ``sep`` is absent."""
    return F.substring_index(s, sep, -1)


def arn_account(arn: Column) -> Column:
    """Account of an ARN: its fifth ``:`` field, or ``""`` when the ARN has fewer fields."""
    parts = F.split(arn, ":")
    return F.when(F.size(parts) >= 5, F.element_at(parts, 5)).otherwise(F.lit(""))


def first_bytes(s: Column, n: int) -> Column:
    """The first ``n`` bytes of UTF-8 text, dropping a multi-byte character cut in half."""
    b = F.encode(s, "UTF-8")
    cut = F.substring(b, 1, n)
    return F.when(F.octet_length(s) <= n, s).otherwise(F.make_valid_utf8(cut.cast("string")))


def event_id(seed: Column, ordinal: Column) -> Column:
    """Replay-stable event id: SHA-256 of the seed for ordinal 0, of ``seed:i`` for ordinal i."""
    return F.when(ordinal == 0, F.sha2(seed, 256)).otherwise(
        F.sha2(F.concat(seed, F.lit(":"), ordinal.cast("string")), 256)
    )
