"""Additive upsert of one keyed table into another.

Semantics of ``INSERT ... ON CONFLICT (keys) DO UPDATE SET m = t.m + excluded.m``:
a key only in ``delta`` is inserted, a key only in ``target`` is kept, a key in
both gets every measure added -- and ``+`` with a null gives null, which then
stays null in later merges.

Parquet tables have no ``MERGE``, so this is ``union`` + ``groupBy``: both sides
are shuffled once on the keys and the cost is proportional to
``|target| + |delta|`` -- the summary and the delta, never the fact history.
Both inputs must be unique on ``keys`` (checked by ``catalog`` before a
publish); a null key is an ordinary key value here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import strict_total


def merge_additive(target: DataFrame, delta: DataFrame, keys: Sequence[str], measures: Sequence[str],
                   strict: bool = True) -> DataFrame:
    """Insert new keys, add measures on existing keys, keep the rest.

    ``strict`` (the upsert's ``+``): a null on either side makes the sum null.
    Otherwise nulls are skipped like ``SUM`` does, so the result does not
    depend on how the input was split into deltas.
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    cols = [*keys, *measures]
    both = target.select(*cols).unionByName(delta.select(*cols))
    add = strict_total if strict else F.sum
    merged = both.groupBy(*keys).agg(*[add(m).alias(m) for m in measures])
    return merged.select(*keys, *[F.col(m).cast(types[m]).alias(m) for m in measures])
