"""Sources and sinks: raw tables, bar files, API pages, snapshot and history stores."""

from parcelmark.sources.files import (
    scan_csv_mapped,
    scan_json_pages,
    scan_ticker_files,
    sink_csv_overwrite,
)
from parcelmark.sources.store import QualityHistory, SnapshotStore, read_or_empty
from parcelmark.sources.tables import RawTables, read_table, with_line_numbers

__all__ = [
    "QualityHistory", "RawTables", "SnapshotStore", "read_or_empty", "read_table",
    "scan_csv_mapped", "scan_json_pages", "scan_ticker_files", "sink_csv_overwrite",
    "with_line_numbers",
]
