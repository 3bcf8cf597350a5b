"""Sinks: CSV exports and reports, external database tables."""

from tallyhouse.sinks.csv import export_csv, write_report

__all__ = [
    "export_csv",
    "write_report",
]
