"""Reading the raw export and reading or writing the flat event table."""

from clickpath.sources.export import read_event_shards, read_raw_events, shard_suffix
from clickpath.sources.flat_table import (
    backfill_flat_events,
    filter_report_window,
    read_flat_events,
    refresh_flat_events,
    scan_lookback,
    write_flat_events,
)

__all__ = [
    "backfill_flat_events",
    "filter_report_window",
    "read_event_shards",
    "read_flat_events",
    "read_raw_events",
    "refresh_flat_events",
    "scan_lookback",
    "shard_suffix",
    "write_flat_events",
]
