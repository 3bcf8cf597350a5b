"""Months and days without gaps, for reports that show quiet times too."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def every_month(per_month: DataFrame, keys: Sequence[str], month: str) -> DataFrame:
    """Add the missing months of each key, with nulls in all other columns.

    ``per_month`` has one row per key and month (its first day), at most. A
    key's months run from its first one through the latest month of any key.
    """
    return _without_gaps(per_month, keys, month, "INTERVAL 1 MONTH")


def every_day(per_day: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Like :func:`every_month`, for one row per key and day."""
    return _without_gaps(per_day, keys, day, "INTERVAL 1 DAY")


def _without_gaps(rows: DataFrame, keys: Sequence[str], date_col: str, step: str) -> DataFrame:
    # The calendar is built from one row per key, whatever the number of facts.
    latest = rows.agg(F.max(date_col)).first()[0]
    calendar = rows.groupBy(*keys).agg(F.min(date_col).alias("_first")).select(
        *keys, F.explode(F.sequence("_first", F.lit(latest).cast("date"), F.expr(step))).alias(date_col))
    return calendar.join(rows, [*keys, date_col], "left")
