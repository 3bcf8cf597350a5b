"""Grouped counts and sums.

Every aggregation here is a built-in aggregate, planned as partial
(map-side) plus final ``HashAggregate``. A hot key -- one product holding a
tenth of all sale lines -- is folded to one row per task before the shuffle,
so skew costs nothing at the exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import as_col


def summarize(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """``SELECT keys, measures... GROUP BY keys``; a null key forms its own group."""
    return df.groupBy(*keys).agg(*[c.alias(name) for name, c in measures.items()])


def value_counts(df: DataFrame, column: str | Column, name: str = "value", count_name: str = "count") -> DataFrame:
    """Exact frequency of every value of a column (null counts as a value)."""
    return df.groupBy(as_col(column).alias(name)).agg(F.count(F.lit(1)).alias(count_name))
