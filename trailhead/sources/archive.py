"""The landed audit-trail archive: file manifest, entries of selected files, and late-file reruns.

The archive table holds one row per entry of each landed file (``path``, ``file_modified``, ``pos``, ``record``).
Only files under ``CloudTrail`` log folders are read; digest and insight folders are left out by their path alone,
before any record is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.time import as_of_col, parse_rfc3339, utc_day
from trailhead.sources.cloudtrail import is_log_path, path_account, path_day, path_region


def _select_files(frame: DataFrame, as_of, since=None, mark=None) -> DataFrame:
    """Rows of ``frame`` (with ``account``, ``day`` and ``file_modified``) whose file the listing rule keeps.

    Days run from ``since``'s day, else the mark's day, else ``as_of``'s day, through ``as_of``'s day. With a
    mark, only files modified strictly after it are kept. ``mark`` is one time for every account, or a DataFrame
    of ``(account, mark_ts)``: one row per account, joined by Spark's size-checked broadcast when small.
    """
    last_day = utc_day(as_of_col(as_of))
    if isinstance(mark, DataFrame):
        frame = frame.join(mark.select("account", F.col("mark_ts").alias("_mark")), "account", "left")
        mark_col = F.col("_mark")
    else:
        mark_col = F.lit(None).cast("timestamp") if mark is None else as_of_col(mark)
    first_day = utc_day(as_of_col(since)) if since is not None else F.coalesce(utc_day(mark_col), last_day)
    keep = (F.col("day") >= first_day) & (F.col("day") <= last_day)
    keep = keep & (mark_col.isNull() | (F.col("file_modified") > mark_col))
    out = frame.where(keep)
    return out.drop("_mark") if "_mark" in out.columns else out


def _with_path_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("account", path_account(F.col("path"))).withColumn("region", path_region(F.col("path"))) \
        .withColumn("day", path_day(F.col("path")))


def list_trail_files(trail: DataFrame, as_of, since=None, mark=None) -> DataFrame:
    """Manifest of log files to read: ``path``, ``account``, ``region``, ``day``, ``file_modified``.

    Only the path and modification time are read, and each file's rows collapse on the map side.
    """
    files = (
        trail.where(is_log_path(F.col("path")))
        .groupBy("path")
        .agg(F.max("file_modified").alias("file_modified"))
    )
    return _select_files(_with_path_parts(files), as_of, since, mark).select(
        "path", "account", "region", "day", "file_modified"
    )


def select_trail_entries(trail: DataFrame, as_of, since=None, mark=None) -> DataFrame:
    """Entries of the files :func:`list_trail_files` would list, selected row by row.

    The listing rule is applied as predicates on each entry's path and modification time (and a join with the
    small per-account mark table), so reading never joins the archive with its own file manifest.
    """
    logs = _with_path_parts(trail.where(is_log_path(F.col("path"))))
    return _select_files(logs, as_of, since, mark).drop("region", "day")


def read_trail_archive(trail: DataFrame, manifest: DataFrame | None = None, since=None, fail_on_bad: bool = True,
                       selected: DataFrame | None = None) -> DataFrame:
    """One row per entry of each selected file: ``path``, ``pos``, ``account``, ``event_id``, ``event_time``,
    ``record`` and ``file_modified``.

    Files are those of ``manifest`` (a semi join), or the entries come already ``selected`` by
    :func:`select_trail_entries`. A file landed twice gives its entries once. Entries whose ``eventTime`` is
    before ``since`` are dropped; entries without a time are kept. An entry that is not a JSON object fails the
    job.
    """
    rows = selected if selected is not None else trail.join(manifest.select("path"), "path", "left_semi")
    entries = rows.groupBy("path", "pos").agg(
        F.min_by(F.struct("record", "file_modified"), F.col("file_modified")).alias("_e")
    ).select("path", "pos", "_e.record", "_e.file_modified")
    v = J.parse_object(F.col("record"))
    staged = entries.withColumn("_v", v)
    bad = F.col("_v").isNull()
    checked = F.when(bad, F.raise_error(F.lit("archive log entry is not a JSON object"))) if fail_on_bad else None
    out = staged.select(
        "path",
        "pos",
        path_account(F.col("path")).alias("account"),
        J.jstr(F.col("_v"), "eventID").alias("event_id"),
        J.jstr(F.col("_v"), "eventTime").alias("event_time"),
        (F.coalesce(checked, F.col("record")) if fail_on_bad else F.col("record")).alias("record"),
        "file_modified",
    )
    if not fail_on_bad:
        out = out.where(~bad)
    if since is not None:
        ts = parse_rfc3339(F.col("event_time"))
        out = out.where(ts.isNull() | (ts >= as_of_col(since)))
    return out


# Object keys of archive log files under any root folder (the key starts at AWSLogs/).
_KEY_IN_PATH = r"(AWSLogs/(o-[^/]+/)?[0-9]{12}/CloudTrail/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+\.json\.gz)$"


def archive_rows(files: DataFrame, fail_on_bad: bool = True) -> DataFrame:
    """Whole log files (``_full`` path, ``file_modified``, ``value`` text) to entries in the landed-table shape.

    Files outside log folders are dropped by their path before their text is parsed.
    """
    logs = files.where(F.col("_full").rlike(_KEY_IN_PATH))
    doc = F.try_parse_json(F.col("value"))
    records = F.try_variant_get(doc, "$.Records", "array<variant>")
    checked = records
    if fail_on_bad:
        checked = F.when(records.isNull(), F.raise_error(F.lit("archive log file is not JSON with a Records array")))\
            .otherwise(records)
    parsed = logs.select(
        F.regexp_extract("_full", _KEY_IN_PATH, 1).alias("path"), "file_modified", checked.alias("_records")
    )
    return parsed.select("path", "file_modified", F.posexplode("_records").alias("pos", "_r")).select(
        "path", "file_modified", F.col("pos").cast("int").alias("pos"), F.to_json("_r").alias("record")
    )


def whole_files(reader, root: str) -> DataFrame:
    """Every file under ``root`` as one row of text with its path and modification time (batch or stream)."""
    files = reader.option("recursiveFileLookup", "true").text(root, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("_full"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        "value",
    )


def read_archive_files(spark, root: str, fail_on_bad: bool = True) -> DataFrame:
    """Entries of the gzipped log files under ``root``, in the landed-table shape: ``path`` (the object key),
    ``file_modified``, ``pos`` and ``record`` (one JSON object per entry of the file's ``Records`` array).

    The path filter on the file metadata prunes the listing, so digest and insight folders are never read. Each
    file is one task (gzip does not split); a log file that is not JSON with a ``Records`` array fails the job.
    """
    return archive_rows(whole_files(spark.read, root), fail_on_bad)
