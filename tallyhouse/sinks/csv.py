"""CSV sinks: hand-off exports and small reports.

Spark's CSV writer trims spaces and escapes quotes with a backslash by
default; these writers keep values exactly (no trimming) and double quotes
inside quoted fields, quote only where needed, end lines with LF, and write a
null as an empty field (an empty string as ``""``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def export_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write a folder of CSV files, one per partition, written in parallel."""
    df.write.options(**WRITE_OPTIONS).option("header", header).mode(mode).csv(path)


def write_report(df: DataFrame, path: str, order_by: Sequence[str | Column], columns: Sequence[str] | None = None,
                 mode: str = "errorifexists") -> None:
    """Write a small result as one CSV file with a header, rows in ``order_by`` order.

    ``columns`` picks the written columns (the sort may use others, such as a
    rank). Everything goes through one task, so this is for bounded results
    only (a top-k report), never for a table that grows with the data.
    """
    ordered = df.coalesce(1).sortWithinPartitions(*order_by)
    if columns is not None:
        ordered = ordered.select(*columns)
    ordered.write.options(**WRITE_OPTIONS).option("header", True).mode(mode).csv(path)
