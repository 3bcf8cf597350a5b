"""Column expressions shared by the summary jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Money as the summaries store it.
MONEY = "decimal(18,2)"

SECONDS_PER_DAY = 86400


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def total(c: str | Column) -> Column:
    """SQL ``SUM``: skips nulls, null when every input is null (or there is none)."""
    return F.sum(as_col(c))


def strict_total(c: str | Column) -> Column:
    """Sum that turns null as soon as one input is null.

    This is what ``target + excluded`` does in an additive upsert: adding a
    null total to a stored one gives null, and it stays null afterwards.
    """
    c = as_col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def count_nonnull(c: str | Column) -> Column:
    return F.count(as_col(c))


def utc_midnight(day: str | dt.date | Column) -> Column:
    """The instant 00:00 UTC that starts ``day``, independent of the session time zone."""
    d = F.lit(as_date(day)) if not isinstance(day, Column) else day
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * SECONDS_PER_DAY)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / SECONDS_PER_DAY).cast("int"))


def in_window(c: str | Column, ds: str | dt.date, prev_ds: str | dt.date | None = None,
              window: str = "closed") -> Column:
    """Dates a run on ``ds`` reads.

    ``closed`` keeps ``prev_ds <= d <= ds`` (both ends, as the daily jobs do, so
    consecutive daily runs read every date twice). ``disjoint`` keeps
    ``prev_ds < d <= ds`` so each date is read by one run. ``prev_ds``
    defaults to the day before ``ds``. Null dates never match.
    """
    ds = as_date(ds)
    prev = as_date(prev_ds) if prev_ds is not None else ds - dt.timedelta(days=1)
    d = as_col(c)
    if window == "closed":
        return (d >= F.lit(prev)) & (d <= F.lit(ds))
    if window == "disjoint":
        return (d > F.lit(prev)) & (d <= F.lit(ds))
    raise ValueError(f"window must be 'closed' or 'disjoint', not {window!r}")


def on_date(c: str | Column, ds: str | dt.date) -> Column:
    """Rows of the run date only."""
    return as_col(c) == F.lit(as_date(ds))


def loaded_before_run(loaded_at: str | Column, run_date: str | dt.date | Column) -> Column:
    """Rows a run on ``run_date`` can see: it executes at ``run_date + 1 day`` 00:00 UTC."""
    rd = F.lit(as_date(run_date)) if not isinstance(run_date, Column) else run_date
    return as_col(loaded_at) < utc_midnight(F.date_add(rd, 1))


def run_dates(first_ds: str | dt.date, last_ds: str | dt.date) -> list[dt.date]:
    """Every calendar day from ``first_ds`` to ``last_ds``, both included (a daily schedule)."""
    first, last = as_date(first_ds), as_date(last_ds)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
