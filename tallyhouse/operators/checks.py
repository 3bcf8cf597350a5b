"""Key checks, as queries that return the violations.

``PRIMARY KEY`` and ``REFERENCES`` become validation queries. Each returns the
violating keys or rows as a DataFrame (empty when the data is clean), so the
check runs distributed and a writer can refuse to publish when it is not
empty. None of them collects anything to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def key_violations(df: DataFrame, keys: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Key values held by more than one row, or containing a null, with their row counts.

    One ``groupBy`` with partial aggregation: a key repeated a million times
    is folded map-side before the shuffle.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return counted.where((F.col(count_name) > 1) | _any_null(keys))


def key_violations_with_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`key_violations`, also telling how many different rows share each bad key.

    ``n_distinct_rows == 1`` means the key was loaded as exact copies of one
    row; more means genuinely conflicting rows. Rows are compared on all
    columns with nulls equal. Only the key columns are shuffled to find the
    bad keys; whole rows are compared for those keys alone, which are few.
    """
    bad = key_violations(df, keys)
    suspects = rows_with_keys(df, bad, keys)
    per_row = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )


def rows_with_keys(df: DataFrame, key_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (nulls equal) is among ``key_rows``; a semi-join, each row once."""
    ks = key_rows.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    return df.join(ks, [df[k].eqNullSafe(ks[f"_k{i}"]) for i, k in enumerate(keys)], "left_semi")


def rows_with_key_violations(df: DataFrame, keys: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Every row whose key is repeated or null, with the number of rows sharing its key."""
    bad = key_violations(df, keys, count_name).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], count_name)
    return df.join(bad, [df[k].eqNullSafe(bad[f"_k{i}"]) for i, k in enumerate(keys)], "inner").select(
        *df.columns, count_name)


def orphan_keys(child: DataFrame, parent: DataFrame, child_key: str | Sequence[str],
                parent_key: str | Sequence[str]) -> DataFrame:
    """Distinct non-null reference values of ``child`` that match no parent key.

    The child side is first folded to its distinct reference values (partial
    aggregation: a reference held by a third of all rows costs one row per
    task), so the anti-join only sees key sets, never fact rows.
    """
    ck = [child_key] if isinstance(child_key, str) else list(child_key)
    pk = [parent_key] if isinstance(parent_key, str) else list(parent_key)
    refs = child.select(*ck)
    for k in ck:
        refs = refs.where(F.col(k).isNotNull())
    refs = refs.distinct()
    parent_keys = parent.select(*[F.col(p).alias(f"_pk{i}") for i, p in enumerate(pk)]).distinct()
    cond = [refs[c] == parent_keys[f"_pk{i}"] for i, c in enumerate(ck)]
    return refs.join(parent_keys, cond, "left_anti")


def orphans(child: DataFrame, parent: DataFrame, child_key: str | Sequence[str], parent_key: str | Sequence[str]) -> DataFrame:
    """Child rows whose non-null reference matches no parent row (``REFERENCES``).

    A null reference is allowed and passes; each child row appears once.
    The dangling values are found on key sets (:func:`orphan_keys`); the
    child rows are then picked by a semi-join against that set, which adaptive
    execution broadcasts when its measured size is small, as it usually is.
    """
    ck = [child_key] if isinstance(child_key, str) else list(child_key)
    bad = orphan_keys(child, parent, ck, parent_key).select(*[F.col(c).alias(f"_ok{i}") for i, c in enumerate(ck)])
    return child.join(bad, [child[c] == bad[f"_ok{i}"] for i, c in enumerate(ck)], "left_semi")


def without_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows loaded more than once kept once (all columns compared); rows that only share ``keys`` all stay.

    Only rows whose key repeats are compared whole; the rest pass through
    untouched, so the full-row shuffle is limited to the repeated keys.
    """
    repeated = key_violations(df, keys)
    own = repeated.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    single = df.join(own, [df[k].eqNullSafe(own[f"_k{i}"]) for i, k in enumerate(keys)], "left_anti")
    return single.unionByName(rows_with_keys(df, repeated, keys).distinct())


def exact_copies(df: DataFrame, count_name: str = "copies", narrow_by: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows that occur two or more times (all columns compared, nulls equal).

    Copies agree on every column, so they also share the ``narrow_by``
    columns: when given, only rows whose ``narrow_by`` value repeats are
    compared whole, and the first shuffle carries just those columns.
    """
    if narrow_by:
        df = rows_with_keys(df, key_violations(df, list(narrow_by)).where(F.col("n_rows") > 1), list(narrow_by))
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
    return counted.where(F.col(count_name) > 1)
