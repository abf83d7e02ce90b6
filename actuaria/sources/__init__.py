"""Readers for the insurance tables and their change feeds."""

from actuaria.sources.tables import read_table, table_exists, ENTITY_KEYS, LOG_TABLES, ALL_TABLES
from actuaria.sources.changefeed import current_state, distinct_changes, snapshot_at, latest_changes

__all__ = [
    "read_table", "table_exists", "ENTITY_KEYS", "LOG_TABLES", "ALL_TABLES",
    "current_state", "distinct_changes", "snapshot_at", "latest_changes",
]
