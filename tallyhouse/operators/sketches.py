"""Frequency sketches: counts per value and frequent values in bounded memory.

``count_min``
    A count-min sketch built with built-in expressions: each row adds one to
    ``depth`` cells, one per hash row, and the cells are summed by a normal
    aggregation whose size is ``depth x width`` whatever the data. A value's
    estimate is the smallest of its cells. It never undercounts, and with
    ``width = ceil(e / eps)`` and ``depth = ceil(ln(1 / delta))`` it
    overcounts by more than ``eps * N`` with probability below ``delta``.

``frequent_values``, ``top_frequent``
    Spark's own ``approx_top_k``: one pass, memory fixed by the number of
    values it keeps track of.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_min(df: DataFrame, column: str, eps: float = 1e-4, delta: float = 1e-4,
              estimate_name: str = "est_rows") -> DataFrame:
    """Estimated row count of every distinct value of ``column`` (null is a value)."""
    width = int(math.ceil(math.e / eps))
    depth = int(math.ceil(math.log(1.0 / delta)))
    c = F.col(column)

    def cells(value: Column) -> Column:
        return F.array(*[
            F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(i), value), F.lit(width)).alias("cell"))
            for i in range(depth)
        ])

    sketch = (df.select(F.explode(cells(c)).alias("h"))
              .groupBy(F.col("h.row").alias("row"), F.col("h.cell").alias("cell"))
              .agg(F.count(F.lit(1)).alias("n")))
    values = df.select(c).distinct()
    probes = values.select(c, F.explode(cells(c)).alias("h")).select(
        c, F.col("h.row").alias("row"), F.col("h.cell").alias("cell"))
    # The sketch has at most depth x width rows, fixed by eps and delta, never by the data.
    joined = probes.join(F.broadcast(sketch), ["row", "cell"], "inner")
    return joined.groupBy(c).agg(F.min("n").alias(estimate_name))


def _most_frequent(df: DataFrame, column: str, k: int, tracked: int, count_name: str) -> DataFrame:
    """Up to k values with their estimated counts, and the number of all rows as ``_total``."""
    top = F.expr(f"approx_top_k(`{column}`, {k}, {max(k, tracked)})")
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("_total")).select(F.explode("top").alias("top"), "_total")
    return found.select(F.col("top.item").alias(column), F.col("top.count").alias(count_name), "_total")


def frequent_values(df: DataFrame, column: str, min_share: float, tracked: int = 20_000,
                    count_name: str = "count") -> DataFrame:
    """Values holding at least ``min_share`` of all rows, null included, with estimated counts.

    Counts are exact while there are fewer than ``tracked`` values, and off by
    a few rows in ``tracked`` otherwise. Values up to 5% below the share may be
    reported; none above it is missed.
    """
    found = _most_frequent(df, column, math.ceil(1 / (0.95 * min_share)), tracked, count_name)
    return found.where(F.col(count_name) >= 0.95 * min_share * F.col("_total")).select(column, count_name)


def top_frequent(df: DataFrame, column: str, k: int, tracked: int = 20_000, count_name: str = "count") -> DataFrame:
    """The k most frequent values with estimated counts, found in bounded memory."""
    found = _most_frequent(df, column, k, tracked, count_name).select(column, count_name)
    return found.orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last())
