"""Dimension lookups: add attributes of a dimension row to each input row.

Inner equi-joins with no hint: the planner broadcasts the dimension when its
statistics put it under the broadcast threshold and shuffles both sides
otherwise, and adaptive execution revisits that choice with measured sizes.
Callers aggregate facts per key before looking up, so the fact side of a
lookup is one row per key, never the raw fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, on: str, dim_key: str, columns: Mapping[str, str],
           how: str = "inner") -> DataFrame:
    """``df JOIN dim ON df.on = dim.dim_key``, adding ``dim`` columns renamed as ``columns`` maps them.

    Both sides may have columns of the same name (``name``): the dimension's
    are renamed before the join. A dimension key listed twice yields two rows.
    """
    picked = dim.select(F.col(dim_key).alias("_lookup_key"), *[F.col(src).alias(dst) for dst, src in columns.items()])
    return df.join(picked, df[on] == picked["_lookup_key"], how).drop("_lookup_key")
