"""Top-k, overall and per group.

The global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those reach the final merge, so no global sort and no shuffle of the input.

The per-group top-k filters ``row_number() <= k`` over a window; Spark plans
a partial ``WindowGroupLimit`` before the exchange, so each task ships at most
k rows per group and one busy group never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import written


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (give a unique tie-break last), optionally numbered 1..k."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # At most k rows: numbering them in one partition is bounded by k.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *best.columns)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k within the group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def most_frequent(df: DataFrame, column: str | Column, k: int, position: str | Column | None = None,
                  value_name: str = "value", count_name: str = "count", with_rank: bool = False) -> DataFrame:
    """The ``k`` most frequent values, by count descending.

    Equal counts rank by first appearance when ``position`` (a sortable
    per-row position, e.g. file order) is given, else by value. Counting is a
    partial + final aggregate; ranking keeps k rows per task.
    """
    col = F.col(column) if isinstance(column, str) else column
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if position is not None:
        pos = F.col(position) if isinstance(position, str) else position
        aggs.append(F.min(pos).alias("_first"))
        tie = F.col("_first").asc()
    else:
        tie = F.col(value_name).asc_nulls_last()
    counted = df.groupBy(col.alias(value_name)).agg(*aggs)
    order = [F.col(count_name).desc(), tie]
    best = counted.orderBy(*order).limit(k)
    if not with_rank:
        return best.select(value_name, count_name)
    # At most k rows: numbering them in one partition is bounded by k.
    return best.select(value_name, count_name, F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def shared_rank(df: DataFrame, groups: Sequence[str], value: str, rank_col: str = "rank") -> DataFrame:
    """Rank every row by ``value`` within its group: 1 + the number of rows with a higher one; null for a null value.

    A window over the group would sort each group in one task. Here the rows
    are dealt by ranges of (group, value) instead, equal values together. The
    rank is the place within the range plus the rows of the ranges above.
    """
    dealt = df.repartitionByRange(*groups, F.desc_nulls_last(value)).withColumn("_range", F.spark_partition_id())
    ranged = written(dealt, "ranges")
    # One row per group and range: few, however many rows are ranked.
    sizes = ranged.where(F.col(value).isNotNull()).groupBy(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_range").alias("_own")).count()
    above = F.coalesce(F.sum("count").over(Window.partitionBy(*[f"_{g}" for g in groups]).orderBy("_own").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.withColumn("_above", above).drop("count")
    place = F.rank().over(Window.partitionBy(*groups, "_range").orderBy(F.desc_nulls_last(value)))
    same = [ranged[g].eqNullSafe(sizes[f"_{g}"]) for g in groups] + [ranged["_range"] == sizes["_own"]]
    ranked = ranged.withColumn("_place", place).join(sizes, same, "left")
    return ranked.select(*df.columns, F.when(F.col(value).isNotNull(), F.col("_place") + F.col("_above")).cast("bigint").alias(rank_col))


def running_total(df: DataFrame, order: Sequence[Column], value: str, place_col: str = "place", earlier_col: str = "earlier") -> DataFrame:
    """Number the rows from 1 in ``order`` and add up ``value`` over all rows before each one (0 for the first).

    ``order`` must tell all rows apart. The rows are dealt by ranges of it, so
    no task sorts them all: a row's figures are those within its range plus
    the totals of the ranges before.
    """
    dealt = written(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    # One row per range: few, however many rows are numbered.
    before = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"))
    within = Window.partitionBy("_range").orderBy(*order)
    numbered = dealt.withColumn("_place", F.row_number().over(within)).withColumn(
        "_earlier", F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return numbered.join(totals, "_range").select(
        *df.columns, (F.col("_place") + F.col("_rows_before")).alias(place_col), (F.col("_earlier") + F.col("_sum_before")).alias(earlier_col))
