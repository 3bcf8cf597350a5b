"""What a sequence of daily runs leaves behind, computed in one job.

A daily job on run date ``ds`` reads the dates of its window (``ds - 1`` and
``ds`` for a closed window, ``ds`` alone for a disjoint one), aggregates them
per key and adds the result into a summary, where a null sum wipes the total
for good. Running that job once per day over a year is 365 scans and 365
publishes. The same result follows from one scan:

1. every fact row is sent to the runs whose window holds its date -- at most
   two, generated in the scan stage, no shuffle;
2. rows the run could not see yet (loaded after the run executed) are dropped;
3. one aggregation per (key, run) gives each run's delta, exactly as the
   daily job would compute it (partial aggregation folds hot keys map-side);
4. a second aggregation per key folds the deltas with the additive merge
   rule: counts add, and a sum is null once any run's sum was null.

Step 4 works on the per-run deltas, whose size is keys x runs, not fact rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import as_col, as_date, loaded_before_run

RUN = "run_date"


def rows() -> tuple[str, None]:
    """Measure: number of rows (every copy counts)."""
    return ("rows", None)


def count_of(c: str | Column) -> tuple[str, Column]:
    """Measure: number of non-null values."""
    return ("count", as_col(c))


def sum_of(c: str | Column) -> tuple[str, Column]:
    """Measure: sum, null when all values are null; across runs null once any run's sum was."""
    return ("sum", as_col(c))


def runs_reading(date_col: str | Column, window: str = "closed") -> Column:
    """The run dates whose window holds a row's date, as an array."""
    d = as_col(date_col)
    if window == "closed":
        return F.array(d, F.date_add(d, 1))
    if window == "disjoint":
        return F.array(d)
    raise ValueError(f"window must be 'closed' or 'disjoint', not {window!r}")


def run_deltas(df: DataFrame, date_col: str, keys: Sequence[str], measures: Mapping[str, tuple],
               first_ds: str | dt.date, last_ds: str | dt.date, window: str = "closed",
               loaded_col: str | None = None) -> DataFrame:
    """Each run's delta: one row per (keys, ``run_date``) as the daily job would aggregate it.

    With ``loaded_col`` a run only sees rows loaded before it executed
    (``run_date + 1`` 00:00 UTC). Null dates are read by no run.
    """
    first, last = as_date(first_ds), as_date(last_ds)
    # Dates that no run reads are left out before the rows multiply, so the scan can skip them.
    earliest = first - dt.timedelta(days=1) if window == "closed" else first
    exploded = (
        df.where(F.col(date_col).between(F.lit(earliest), F.lit(last)))
        .select("*", F.explode(runs_reading(date_col, window)).alias(RUN))
        .where(F.col(RUN).between(F.lit(first), F.lit(last)))
    )
    if loaded_col is not None:
        exploded = exploded.where(loaded_before_run(loaded_col, F.col(RUN)))
    aggs = []
    for name, (kind, c) in measures.items():
        if kind == "rows":
            aggs.append(F.count(F.lit(1)).alias(name))
        elif kind == "count":
            aggs.append(F.count(c).alias(name))
        elif kind == "sum":
            aggs += [F.sum(c).alias(name), F.count(c).alias(f"_{name}_n")]
        else:
            raise ValueError(f"unknown measure kind {kind!r}")
    return exploded.groupBy(*keys, RUN).agg(*aggs)


def fold_runs(deltas: DataFrame, keys: Sequence[str], measures: Mapping[str, tuple]) -> DataFrame:
    """Fold per-run deltas into the summary the additive merges would leave."""
    aggs = []
    for name, (kind, _) in measures.items():
        if kind in ("rows", "count"):
            aggs.append(F.sum(name).alias(name))
        else:
            aggs.append(F.when(F.min(f"_{name}_n") > 0, F.sum(name)).alias(name))
    return deltas.groupBy(*keys).agg(*aggs)


def replay(df: DataFrame, date_col: str, keys: Sequence[str], measures: Mapping[str, tuple],
           first_ds: str | dt.date, last_ds: str | dt.date, window: str = "closed",
           loaded_col: str | None = None) -> DataFrame:
    """The summary left by daily runs ``first_ds`` .. ``last_ds`` applied in order to an empty one."""
    deltas = run_deltas(df, date_col, keys, measures, first_ds, last_ds, window, loaded_col)
    return fold_runs(deltas, keys, measures)


def first_null_run(deltas: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Per key, the first run whose delta of ``measure`` was null (the run that wiped the total)."""
    return deltas.groupBy(*keys).agg(
        F.min(F.when(F.col(f"_{measure}_n") == 0, F.col(RUN))).alias("wiped_on")
    ).where(F.col("wiped_on").isNotNull())


def missed_by_runs(date_col: str, loaded_col: str, window: str = "closed", last_ds: str | dt.date | None = None) -> Column:
    """Rows no daily run ever counts: loaded after the last run whose window holds their date.

    With a closed window the last such run is ``d + 1``, executing at
    ``d + 2`` 00:00 UTC; with a disjoint window it is ``d`` itself. Where the
    runs end on ``last_ds``, that run is the last chance of its own date.
    """
    last_run = F.date_add(F.col(date_col), 1 if window == "closed" else 0)
    if last_ds is not None:
        last_run = F.least(last_run, F.lit(as_date(last_ds)))
    return F.col(date_col).isNotNull() & ~loaded_before_run(loaded_col, last_run)
