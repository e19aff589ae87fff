"""Event-time parsing.

Vendor times are RFC 3339 text with ``Z`` or an offset and 0 to 9 fraction digits; a few feeds send zone-less
text that means UTC, or epoch milliseconds. Spark's own cast accepts much more (a bare ``2024`` or a date), so
the shape is checked by regular expression first. Times are cut to microseconds and are absolute instants,
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time with an optional 1-9 digit fraction and a required zone.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# The same without a zone, read as UTC.
ZONELESS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def parse_rfc3339(text: Column) -> Column:
    """RFC 3339 text to TIMESTAMP (UTC instant, microseconds); NULL for any other shape."""
    return F.when(text.rlike(RFC3339_PATTERN), text.try_cast("timestamp"))


def parse_rfc3339_or_zoneless(text: Column) -> Column:
    """Zone-less ``YYYY-MM-DDTHH:MM:SS[.f]`` read as UTC, else RFC 3339; NULL otherwise."""
    return F.when(text.rlike(ZONELESS_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")).otherwise(
        parse_rfc3339(text)
    )


def from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds (a number, truncated) to TIMESTAMP."""
    return F.timestamp_millis(ms.try_cast("bigint"))


def epoch_nanos_text(ts: Column, text: Column) -> Column:
    """Decimal text of the event time in epoch nanoseconds.

    Seconds come from the parsed instant and the fraction from the original text, padded to nine digits,
    so no precision is lost to Spark's microsecond timestamps.
    """
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")
    frac = F.rpad(F.regexp_extract(text, r"T\d{2}:\d{2}:\d{2}\.(\d{1,9})", 1), 9, "0").cast("bigint")
    return (seconds * F.lit(1_000_000_000) + frac).cast("string")


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def stamp(parsed: Column, as_of) -> tuple[Column, Column]:
    """(timestamp, ts_reliable): the parsed time, or the run time ``as_of`` flagged unreliable."""
    return F.coalesce(parsed, as_of_col(as_of)), parsed.isNotNull()


def as_of_col(as_of) -> Column:
    """A run time given as a Column, a datetime or RFC 3339 text, as a TIMESTAMP literal."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.lit(as_of).try_cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def time_problem(*texts: Column) -> Column:
    """Why a record has no parseable time: ``missing_time`` if all its time texts are absent or empty, else ``bad_time``."""
    return F.when(F.concat_ws("", *texts) == "", F.lit("missing_time")).otherwise(F.lit("bad_time"))
