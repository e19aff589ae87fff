"""Every DuckDB statement of a job's result, by the name the job is registered under."""

from trailhead.plans.ingest import BANK_EVENTS_SQL, FINDING_EVENTS_SQL, WALLET_EVENTS_SQL
from trailhead.plans.steps import (
    BLOB_RECORDS_SQL,
    EVENT_TIME_STAMPS_SQL,
    FUNDED_WALLETS_SQL,
    NEW_BLOBS_SQL,
    NEXT_BLOB_MARKS_SQL,
    TRAIL_ACTORS_SQL,
    TRAIL_ENTRIES_SQL,
    TRAIL_FILES_SQL,
)

ORACLES: dict[str, str] = {
    "select_wallets": FUNDED_WALLETS_SQL,
    "resolve_actors": TRAIL_ACTORS_SQL,
    "list_trail_files": TRAIL_FILES_SQL,
    "read_trail_archive": TRAIL_ENTRIES_SQL,
    "select_new_blobs": NEW_BLOBS_SQL,
    "join_blob_records": BLOB_RECORDS_SQL,
    "blob_high_water": NEXT_BLOB_MARKS_SQL,
    "guardduty_finding_ingest": FINDING_EVENTS_SQL,
    "mercury_ingest": BANK_EVENTS_SQL,
    "coinbase_ingest": WALLET_EVENTS_SQL,
    "stamp_event_time": EVENT_TIME_STAMPS_SQL,
}
