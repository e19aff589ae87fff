"""trailhead: Spark jobs that turn landed audit logs, alerts and ledger feeds into one event table.

Every public function is a ``DataFrame -> DataFrame`` step (or a job that reads a folder of landed
Parquet tables), so the same code serves batch backfills, incremental runs and Structured Streaming.
"""

from trailhead.schema import CANONICAL_TYPES, ENVELOPE_COLUMNS

__all__ = ["CANONICAL_TYPES", "ENVELOPE_COLUMNS"]
