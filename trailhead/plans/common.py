"""Helpers shared by the jobs: landed tables, the run time, deduplication and per-run output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailhead.operators.sets import dedupe_events
from trailhead.session import new_run_dir, prepare
from trailhead.sources.landed import latest_landing, read_table

__all__ = ["table", "run_time", "one_per_id", "run_folder", "prepare"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def run_time(spark: SparkSession, folder: str, as_of, *tables: str):
    """The run time: ``as_of`` when given, else the latest landing time of the tables the job reads.

    Using the data's own landing time keeps reruns over the same input identical.
    """
    if as_of is not None:
        return as_of
    return latest_landing(spark, folder, *tables)


def one_per_id(events: DataFrame, keep: str = "first") -> DataFrame:
    """One row per event id, the first (or last) arrival by ``ingested_at`` then ``timestamp``."""
    return dedupe_events(events, keep=keep)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the session's shared checkpoint folder."""
    return new_run_dir(spark, job)
