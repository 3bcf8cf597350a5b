"""Visits per store: the daily snapshot and its backfills and checks.

The daily job replaces ``store_visits_summary`` with one row per store for
the run date: the number of counter readings and the sum of visitors. It keeps
no history, so a day without readings leaves the summary empty. Readings with
a null ``store_id`` would break the summary's key: they are set aside and
reported. Visitor sums are computed in 64 bits; a separate check finds
store-days whose totals would overflow the 32-bit columns older summaries used.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import SummaryStore, TableSpec
from tallyhouse.functions import as_date, loaded_before_run, on_date, run_dates
from tallyhouse.operators import every_day, rows, run_deltas, sum_of, summarize, top_k_per_group
from tallyhouse.operators.replay import RUN
from tallyhouse.plans.orders import LAST_RUN, SPAN_END, SPAN_START
from tallyhouse.session import workspace, written
from tallyhouse.sources import read_table

STORE_VISITS_SUMMARY = TableSpec(
    "store_visits_summary", "store_id bigint, total_visits bigint, store_visitor_count bigint", key=("store_id",))

SNAPSHOT_HISTORY = TableSpec(
    "store_visits_history", "run_date date, store_id bigint, total_visits bigint, store_visitor_count bigint",
    key=("run_date", "store_id"))

#: Readings a daily snapshot set aside for having no store, with the run that did.
SET_ASIDE = TableSpec(
    "visits_without_store",
    "run_date date, visit_id bigint, store_id bigint, visit_date date, visitor_count int, loaded_at timestamp",
)

INT32_MAX = 2147483647

#: The month a snapshot backfill replays unless told otherwise.
BACKFILL_START = dt.date(2023, 4, 1)
BACKFILL_END = dt.date(2023, 4, 30)


def _visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "daily_visits")


def visitors() -> F.Column:
    """Sum of visitor counts in 64 bits (no 32-bit overflow), null when all are null."""
    return F.sum(F.col("visitor_count").cast("bigint"))


def snapshot(visits: DataFrame, ds, as_loaded: bool = False) -> DataFrame:
    """Per store, the run date's readings and visitors (null stores excluded)."""
    picked = visits.where(on_date("visit_date", ds) & F.col("store_id").isNotNull())
    if as_loaded:
        picked = picked.where(loaded_before_run("loaded_at", ds))
    return summarize(picked, ["store_id"], {"total_visits": F.count(F.lit(1)), "store_visitor_count": visitors()})


def null_store_rows(visits: DataFrame, ds) -> DataFrame:
    """The run date's readings that have no store and are left out of the snapshot."""
    return visits.where(on_date("visit_date", ds) & F.col("store_id").isNull())


def run_snapshot(store: SummaryStore, visits: DataFrame, ds, as_loaded: bool = False,
                 record_set_aside: bool = True, stores: DataFrame | None = None) -> DataFrame:
    """Daily job for ``ds``: replace ``store_visits_summary`` in full; return the set-aside readings.

    With ``record_set_aside`` the readings without a store are appended,
    tagged with the run date, to ``visits_without_store`` (once per run date).
    ``stores`` is the snapshot, where it has been summed before.
    """
    aside = null_store_rows(visits, ds)
    if as_loaded:
        aside = aside.where(loaded_before_run("loaded_at", ds))
    store.load(SET_ASIDE.name, STORE_VISITS_SUMMARY.name)
    with ThreadPoolExecutor(max_workers=2) as pool:
        # The snapshot and the set-aside report are different tables: publish them side by side.
        pending = [pool.submit(store.replace, STORE_VISITS_SUMMARY, snapshot(visits, ds, as_loaded) if stores is None else stores, str(ds))]
        if record_set_aside and not store.is_applied(SET_ASIDE.name, str(ds)):
            pending.append(pool.submit(store.append, SET_ASIDE, aside.withColumn("run_date", F.lit(as_date(ds))),
                                       str(ds), False))
        for job in pending:
            job.result()
    return aside


def run_snapshot_history(store: SummaryStore, visits: DataFrame, ds) -> bool:
    """Daily job keeping history: append the run date's snapshot to ``store_visits_history``.

    Keyed by (run_date, store_id); only the new day's rows are written, and a
    run date already appended is skipped.
    """
    if store.is_applied(SNAPSHOT_HISTORY.name, str(ds)):
        return False
    rows = snapshot(visits, ds).select(F.lit(as_date(ds)).alias("run_date"), "*")
    store.append(SNAPSHOT_HISTORY, rows, batch_id=str(ds))
    return True


def run_snapshot_history_as_loaded(store: SummaryStore, visits: DataFrame, first_ds, last_ds) -> int:
    """Catch up the kept history: every run date not applied yet, each as its own run would have seen it.

    All missing run dates are one scan and one write, which records each of
    them as applied; stored snapshots never change. Readings without a store
    go to ``visits_without_store``. Returns the number of run dates added.
    """
    dates = run_dates(first_ds, last_ds)
    measures = {"total_visits": rows(), "store_visitor_count": sum_of(F.col("visitor_count").cast("bigint"))}
    applied = store.applied_ids(SNAPSHOT_HISTORY.name)
    missing = [ds for ds in dates if str(ds) not in applied]
    if missing:
        seen = run_deltas(visits.where(F.col("store_id").isNotNull()), "visit_date", ["store_id"], measures, missing[0], missing[-1],
                          window="disjoint", loaded_col="loaded_at")
        store.append(SNAPSHOT_HISTORY, seen.where(F.col(RUN).isin(missing)), [str(ds) for ds in missing])
    applied = store.applied_ids(SET_ASIDE.name)
    unreported = [ds for ds in dates if str(ds) not in applied]
    if unreported:
        aside = visits.where(F.col("store_id").isNull() & F.col("visit_date").isin(unreported) & loaded_before_run("loaded_at", F.col("visit_date")))
        store.append(SET_ASIDE, aside.withColumn("run_date", F.col("visit_date")), [str(ds) for ds in unreported], check_key=False)
    return len(missing)


def history_with_late_readings(history: DataFrame, visits: DataFrame, first_ds, last_ds) -> DataFrame:
    """The kept snapshots beside the readings that came too late for them, per run date and store."""
    late = visits.where(F.col("store_id").isNotNull() & F.col("visit_date").between(F.lit(as_date(first_ds)), F.lit(as_date(last_ds)))
                        & ~loaded_before_run("loaded_at", F.col("visit_date")))
    per_day = summarize(late.withColumnRenamed("visit_date", RUN), [RUN, "store_id"],
                        {"late_visits": F.count(F.lit(1)), "late_visitor_count": visitors()})
    joined = history.join(per_day, [RUN, "store_id"], "full")
    return joined.select(RUN, "store_id", F.coalesce("total_visits", F.lit(0)).alias("total_visits"), "store_visitor_count",
                         F.coalesce("late_visits", F.lit(0)).alias("late_visits"), "late_visitor_count")


def daily_visits_per_store(visits: DataFrame) -> DataFrame:
    """Backfill: the snapshot of every date at once, per (store_id, visit_date)."""
    known = visits.where(F.col("store_id").isNotNull() & F.col("visit_date").isNotNull())
    return summarize(known, ["store_id", "visit_date"],
                     {"total_visits": F.count(F.lit(1)), "store_visitor_count": visitors()})


def snapshot_sequence(visits: DataFrame, first_ds, last_ds) -> DataFrame:
    """The snapshots runs ``first_ds .. last_ds`` publish, stacked and tagged by ``run_date``."""
    deltas = run_deltas(visits.where(F.col("store_id").isNotNull()), "visit_date", ["store_id"],
                        {"total_visits": rows(), "store_visitor_count": sum_of(F.col("visitor_count").cast("bigint"))},
                        first_ds, last_ds, window="disjoint")
    return deltas.select(RUN, "store_id", "total_visits", "store_visitor_count")


def top_stores(visits: DataFrame, k: int = 3) -> DataFrame:
    """Per visit date, the k stores with the most visitors; ties by smaller store_id."""
    per_day = daily_visits_per_store(visits).where(F.col("store_visitor_count").isNotNull())
    ranked = top_k_per_group(per_day, ["visit_date"],
                             [F.col("store_visitor_count").desc(), F.col("store_id").asc()], k)
    return ranked.select("visit_date", "rank", "store_id", "store_visitor_count")


def null_store_check(visits: DataFrame) -> DataFrame:
    """Per visit date (null included), readings without a store and their visitors."""
    return summarize(visits.where(F.col("store_id").isNull()), ["visit_date"],
                     {"n_rows": F.count(F.lit(1)), "visitors": visitors()})


def overflow_check(visits: DataFrame, limit: int = INT32_MAX) -> DataFrame:
    """Store-days (null keys included) whose reading count or visitor sum exceeds a 32-bit column."""
    per_day = summarize(visits, ["store_id", "visit_date"],
                        {"total_visits": F.count(F.lit(1)), "store_visitor_count": visitors()})
    return per_day.where((F.col("total_visits") > limit) | (F.col("store_visitor_count") > limit))


def visitor_norms(visits: DataFrame, weeks: int = 8) -> DataFrame:
    """Each store's visitors per day beside what it usually sees on that weekday.

    Days run without gaps from a store's first reading, so a counter that has
    fallen silent shows as days without visits. The usual number is the median
    of the same weekday in the ``weeks`` weeks before; the day itself has no say.
    """
    days = every_day(written(daily_visits_per_store(visits), "store-days"), ["store_id"], "visit_date")
    # Without gaps, the rows before a day on its weekday are the weeks before it.
    weeks_before = Window.partitionBy("store_id", F.weekday("visit_date")).orderBy("visit_date").rowsBetween(-weeks, -1)
    return days.select(
        "store_id", "visit_date", F.coalesce("total_visits", F.lit(0)).alias("total_visits"), "store_visitor_count",
        F.count("store_visitor_count").over(weeks_before).cast("int").alias("n_compared"),
        F.percentile("store_visitor_count", F.lit(0.5)).over(weeks_before).alias("usual_visitors"))


# -- jobs over a folder of source tables ------------------------------------

def snapshot_job(spark: SparkSession, source_dir: str, ds=LAST_RUN, root: str | None = None,
                 as_loaded: bool = False) -> DataFrame:
    """Run the daily snapshot for ``ds``; return the published summary."""
    store = SummaryStore(spark, root or workspace(spark, "store_visits_summary"))
    run_snapshot(store, _visits(spark, source_dir), ds, as_loaded=as_loaded)
    return store.read(STORE_VISITS_SUMMARY.name)


def snapshot_as_loaded_job(spark: SparkSession, source_dir: str, ds=LAST_RUN) -> DataFrame:
    return snapshot_job(spark, source_dir, ds, as_loaded=True)


def snapshot_history_job(spark: SparkSession, source_dir: str, first_ds=BACKFILL_START, last_ds=BACKFILL_END,
                         root: str | None = None) -> DataFrame:
    """Run the history-keeping snapshot for each run date in order; return the history table."""
    store = SummaryStore(spark, root or workspace(spark, "store_visits_history"))
    visits = _visits(spark, source_dir)
    for ds in run_dates(first_ds, last_ds):
        run_snapshot_history(store, visits, ds)
    return store.read(SNAPSHOT_HISTORY.name)


def history_as_loaded_job(spark: SparkSession, source_dir: str, first_ds=SPAN_START, last_ds=SPAN_END,
                          root: str | None = None) -> DataFrame:
    """Catch up the kept history over the span; return it with the readings it missed."""
    store = SummaryStore(spark, root or workspace(spark, "store_visits_history"))
    visits = _visits(spark, source_dir)
    run_snapshot_history_as_loaded(store, visits, first_ds, last_ds)
    return history_with_late_readings(store.read(SNAPSHOT_HISTORY.name), visits, first_ds, last_ds)


def daily_visits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_visits_per_store(_visits(spark, source_dir))


def snapshot_sequence_job(spark: SparkSession, source_dir: str, first_ds=BACKFILL_START,
                          last_ds=BACKFILL_END) -> DataFrame:
    return snapshot_sequence(_visits(spark, source_dir), first_ds, last_ds)


def top_stores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_stores(_visits(spark, source_dir))


def visitor_norms_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitor_norms(_visits(spark, source_dir))


def null_store_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_store_check(_visits(spark, source_dir))


def overflow_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return overflow_check(_visits(spark, source_dir))


# -- the same results stated in SQL (DuckDB, tables registered as views under their names) --
# Used by the tests to check the jobs above on whole tables.

SNAPSHOT_SQL = """
SELECT store_id, COUNT(*)::BIGINT AS total_visits, SUM(visitor_count)::BIGINT AS store_visitor_count
FROM daily_visits WHERE visit_date = DATE '2023-05-04' AND store_id IS NOT NULL GROUP BY store_id
"""

SNAPSHOT_AS_LOADED_SQL = """
SELECT store_id, COUNT(*)::BIGINT AS total_visits, SUM(visitor_count)::BIGINT AS store_visitor_count
FROM daily_visits
WHERE visit_date = DATE '2023-05-04' AND store_id IS NOT NULL
  AND epoch(loaded_at) < epoch(TIMESTAMP '2023-05-05 00:00:00')
GROUP BY store_id
"""

DAILY_VISITS_SQL = """
SELECT store_id, visit_date, COUNT(*)::BIGINT AS total_visits, SUM(visitor_count)::BIGINT AS store_visitor_count
FROM daily_visits WHERE store_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY store_id, visit_date
"""

SNAPSHOT_SEQUENCE_SQL = """
SELECT visit_date AS run_date, store_id, COUNT(*)::BIGINT AS total_visits,
       SUM(visitor_count)::BIGINT AS store_visitor_count
FROM daily_visits
WHERE store_id IS NOT NULL AND visit_date BETWEEN DATE '2023-04-01' AND DATE '2023-04-30'
GROUP BY visit_date, store_id
"""

TOP_STORES_SQL = """
SELECT visit_date, CAST(ROW_NUMBER() OVER (PARTITION BY visit_date ORDER BY v DESC, store_id) AS INTEGER) AS rank,
       store_id, v AS store_visitor_count
FROM (SELECT visit_date, store_id, SUM(visitor_count)::BIGINT AS v FROM daily_visits
      WHERE store_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY visit_date, store_id) d
WHERE v IS NOT NULL
QUALIFY rank <= 3
"""

NULL_STORE_CHECK_SQL = """
SELECT visit_date, COUNT(*)::BIGINT AS n_rows, SUM(visitor_count)::BIGINT AS visitors
FROM daily_visits WHERE store_id IS NULL GROUP BY visit_date
"""

OVERFLOW_CHECK_SQL = """
SELECT store_id, visit_date, COUNT(*)::BIGINT AS total_visits, SUM(visitor_count)::BIGINT AS store_visitor_count
FROM daily_visits GROUP BY store_id, visit_date
HAVING COUNT(*) > 2147483647 OR SUM(visitor_count) > 2147483647
"""

HISTORY_AS_LOADED_SQL = """
SELECT visit_date AS run_date, store_id, COUNT(*) FILTER (seen)::BIGINT AS total_visits,
       CAST(SUM(visitor_count) FILTER (seen) AS BIGINT) AS store_visitor_count,
       COUNT(*) FILTER (NOT seen)::BIGINT AS late_visits, CAST(SUM(visitor_count) FILTER (NOT seen) AS BIGINT) AS late_visitor_count
FROM (SELECT *, epoch(loaded_at) < epoch(CAST(visit_date + 1 AS TIMESTAMP)) AS seen FROM daily_visits
      WHERE store_id IS NOT NULL AND visit_date IS NOT NULL) v
GROUP BY visit_date, store_id
"""

VISITOR_NORMS_SQL = """
WITH per_day AS (""" + DAILY_VISITS_SQL + """),
days AS (SELECT store_id, CAST(UNNEST(generate_series(MIN(visit_date), (SELECT MAX(visit_date) FROM per_day), INTERVAL 1 DAY)) AS DATE) AS visit_date
         FROM per_day GROUP BY store_id),
usual AS (SELECT d.store_id, d.visit_date, COUNT(p.store_visitor_count)::INTEGER AS n_compared, MEDIAN(p.store_visitor_count)::DOUBLE AS usual_visitors
          FROM days d LEFT JOIN per_day p ON p.store_id = d.store_id AND p.visit_date BETWEEN d.visit_date - 56 AND d.visit_date - 7
               AND (d.visit_date - p.visit_date) % 7 = 0 GROUP BY ALL)
SELECT u.store_id, u.visit_date, COALESCE(p.total_visits, 0) AS total_visits, p.store_visitor_count, u.n_compared, u.usual_visitors
FROM usual u LEFT JOIN per_day p ON p.store_id = u.store_id AND p.visit_date = u.visit_date
"""
