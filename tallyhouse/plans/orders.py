"""Orders per day: the daily orders summary and its audits.

The daily job reads the orders of its run's window, counts them and sums
their amounts per order date, and adds the result into ``orders_summary``.
With the closed window (``ds - 1 .. ds``, the default, as the scheduled job
does) consecutive runs read every date twice, so the summary holds twice the
true totals; ``window="disjoint"`` reads each date once. ``orders_daily_totals``
is the full rebuild with each order once; the audits compare the two and
find orders loaded too late for any run.

Orders come from ``shop_orders`` (``order_id``, ``order_date``,
``total_amount``, ``channel``, ``loaded_at``). Repeated rows each count;
channel plays no part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import SummaryStore, TableSpec
from tallyhouse.functions import MONEY, in_window, run_dates, utc_date
from tallyhouse.operators import exact_copies, missed_by_runs, replay, rows, sum_of, summarize
from tallyhouse.session import workspace
from tallyhouse.sources import read_table

ORDERS_SUMMARY = TableSpec(
    "orders_summary",
    "summary_date date, total_orders bigint, total_revenue decimal(18,2)",
    key=("summary_date",),
)

#: The daily schedule's first week, used by the jobs below unless told otherwise.
FIRST_RUN = dt.date(2023, 4, 28)
LAST_RUN = dt.date(2023, 5, 4)
#: The whole span of business dates a backfill replays.
SPAN_START = dt.date(2022, 5, 1)
SPAN_END = dt.date(2023, 6, 30)


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "shop_orders")


def window_delta(orders: DataFrame, ds, window: str = "closed", amount_name: str = "total_amount") -> DataFrame:
    """One run's aggregate per order date over its window, before any merge."""
    picked = orders.where(in_window("order_date", ds, window=window))
    return summarize(picked, ["order_date"], {
        "total_orders": F.count(F.lit(1)),
        amount_name: F.sum("total_amount").cast(MONEY),
    })


def run_daily_summary(store: SummaryStore, orders: DataFrame, ds, window: str = "closed") -> bool:
    """Run the daily job for run date ``ds``: add its window into ``orders_summary``.

    Idempotent per run date: a run already applied returns False and writes
    nothing, and a run that fails before its publish leaves the summary as it was.
    """
    delta = window_delta(orders, ds, window, amount_name="total_revenue").withColumnRenamed(
        "order_date", "summary_date")
    return store.add(ORDERS_SUMMARY, delta, batch_id=str(ds))


def daily_totals(orders: DataFrame) -> DataFrame:
    """Full rebuild: per non-null order date, every order once."""
    dated = orders.where(F.col("order_date").isNotNull())
    return summarize(dated, ["order_date"], {
        "total_orders": F.count(F.lit(1)),
        "total_revenue": F.sum("total_amount").cast(MONEY),
    }).withColumnRenamed("order_date", "summary_date")


def replayed_summary(orders: DataFrame, first_ds, last_ds, window: str = "closed",
                     as_loaded: bool = False) -> DataFrame:
    """The summary daily runs ``first_ds .. last_ds`` leave, in one job (see ``operators.replay``)."""
    out = replay(orders, "order_date", ["order_date"],
                 {"total_orders": rows(), "total_revenue": sum_of("total_amount")},
                 first_ds, last_ds, window, loaded_col="loaded_at" if as_loaded else None)
    return out.select(F.col("order_date").alias("summary_date"), "total_orders",
                      F.col("total_revenue").cast(MONEY).alias("total_revenue"))


def overcount(summary: DataFrame, orders: DataFrame) -> DataFrame:
    """Per summarised date: what the runs stored against the true totals, and the ratio."""
    truth = daily_totals(orders).select(
        "summary_date", F.col("total_orders").alias("true_orders"), F.col("total_revenue").alias("true_revenue"))
    stored = summary.select("summary_date", F.col("total_orders").alias("stored_orders"),
                            F.col("total_revenue").alias("stored_revenue"))
    joined = stored.join(truth, "summary_date", "left")
    return joined.select(
        "summary_date", "stored_orders", "true_orders", "stored_revenue", "true_revenue",
        (F.col("stored_orders") / F.col("true_orders")).cast("int").alias("factor"),
    )


def late_corrections(orders: DataFrame, first_ds, last_ds, window: str = "closed") -> DataFrame:
    """Per date, what the daily runs would have stored had every order been loaded in time, minus
    what they stored seeing only the orders loaded before each run -- the corrections to re-apply.

    Dates where the two agree are left out, also when both have a null revenue.
    A null revenue on one side makes the revenue correction null; a date that
    no run saw is corrected by its full revenue.
    """
    full = replayed_summary(orders, first_ds, last_ds, window)
    seen = replayed_summary(orders, first_ds, last_ds, window, as_loaded=True).withColumn("stored", F.lit(True))
    joined = full.alias("f").join(seen.alias("s"), "summary_date", "left")
    return joined.select(
        "summary_date",
        (F.col("f.total_orders") - F.coalesce(F.col("s.total_orders"), F.lit(0))).alias("missing_orders"),
        F.when(F.col("stored"), F.col("f.total_revenue") - F.col("s.total_revenue")).otherwise(F.col("f.total_revenue"))
        .cast(MONEY).alias("missing_revenue"),
        F.col("f.total_revenue").eqNullSafe(F.col("s.total_revenue")).alias("same_revenue"),
    ).where((F.col("missing_orders") != 0) | ~F.col("same_revenue")).drop("same_revenue")


def late_missed(orders: DataFrame, window: str = "closed", last_ds=SPAN_END) -> DataFrame:
    """Per order date, the orders no daily run up to ``last_ds`` counts because they were loaded too late."""
    missed = orders.where(missed_by_runs("order_date", "loaded_at", window, last_ds))
    return summarize(missed, ["order_date"], {
        "n_missed": F.count(F.lit(1)),
        "amount_missed": F.sum("total_amount").cast(MONEY),
        "max_delay_days": F.max(F.datediff(utc_date("loaded_at"), F.col("order_date"))).cast("int"),
    })


def repeated_rows(orders: DataFrame) -> DataFrame:
    """Order rows loaded more than once as exact copies, with the number of copies."""
    return exact_copies(orders.select("order_id", "order_date", "total_amount", "channel", "loaded_at"),
                        narrow_by=["order_id"])


def channel_totals(orders: DataFrame) -> DataFrame:
    """Orders and revenue per sales channel, with spellings folded.

    The feed writes one channel several ways ("web", "Web ", ...); they are
    folded by trimming and lower-casing, and ``n_spellings`` tells how many raw
    spellings each channel had. A null channel is its own group.
    """
    folded = orders.select(F.lower(F.trim(F.col("channel"))).alias("channel_key"), "channel", "total_amount")
    return summarize(folded, ["channel_key"], {
        "total_orders": F.count(F.lit(1)),
        "total_revenue": F.sum("total_amount").cast(MONEY),
        "n_spellings": F.countDistinct("channel"),
    }).withColumnRenamed("channel_key", "channel")


# -- jobs over a folder of source tables ------------------------------------

def channel_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return channel_totals(_orders(spark, source_dir))


def window_delta_job(spark: SparkSession, source_dir: str, ds=LAST_RUN) -> DataFrame:
    """One run's per-date aggregate over the closed two-day window."""
    return window_delta(_orders(spark, source_dir), ds)


def daily_summary_job(spark: SparkSession, source_dir: str, first_ds=FIRST_RUN, last_ds=LAST_RUN,
                      window: str = "closed", root: str | None = None) -> DataFrame:
    """Run the daily job for each run date in order, from an empty summary; return the summary."""
    store = SummaryStore(spark, root or workspace(spark, "orders_summary"))
    orders = _orders(spark, source_dir)
    for ds in run_dates(first_ds, last_ds):
        run_daily_summary(store, orders, ds, window)
    return store.read(ORDERS_SUMMARY.name)


def daily_summary_disjoint_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily job with non-overlapping windows: each date counted once."""
    return daily_summary_job(spark, source_dir, window="disjoint")


def daily_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_totals(_orders(spark, source_dir))


def replay_job(spark: SparkSession, source_dir: str, first_ds=SPAN_START, last_ds=SPAN_END) -> DataFrame:
    """The summary a year of daily closed-window runs leaves, in one job."""
    return replayed_summary(_orders(spark, source_dir), first_ds, last_ds)


def as_loaded_job(spark: SparkSession, source_dir: str, first_ds=FIRST_RUN, last_ds=LAST_RUN) -> DataFrame:
    """The summary the daily runs leave when each sees only rows loaded before it executes."""
    return replayed_summary(_orders(spark, source_dir), first_ds, last_ds, as_loaded=True)


def overcount_job(spark: SparkSession, source_dir: str, first_ds=FIRST_RUN, last_ds=LAST_RUN) -> DataFrame:
    orders = _orders(spark, source_dir)
    return overcount(replayed_summary(orders, first_ds, last_ds), orders)


def late_corrections_job(spark: SparkSession, source_dir: str, first_ds=SPAN_START, last_ds=SPAN_END) -> DataFrame:
    return late_corrections(_orders(spark, source_dir), first_ds, last_ds)


def late_missed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_missed(_orders(spark, source_dir))


def repeated_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_rows(_orders(spark, source_dir))


# -- the same results stated in SQL (DuckDB, tables registered as views under their names) --
# Used by the tests to check the jobs above on whole tables.

_RUNS_SQL = """runs AS (
    SELECT CAST(r.range AS DATE) AS ds
    FROM range(TIMESTAMP '{first}', TIMESTAMP '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r)"""

WINDOW_DELTA_SQL = """
SELECT order_date, COUNT(*)::BIGINT AS total_orders, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_amount
FROM shop_orders
WHERE order_date BETWEEN DATE '2023-05-03' AND DATE '2023-05-04'
GROUP BY order_date
"""

#: Daily runs over [first, last]: join every order to the runs whose window holds it.
RUNS_SUMMARY_SQL = """
WITH """ + _RUNS_SQL + """,
hits AS (
    SELECT o.order_date, r.ds, o.total_amount
    FROM shop_orders o JOIN runs r ON o.order_date {window} {visible}),
per_run AS (SELECT order_date, ds, COUNT(*) AS n, SUM(total_amount) AS s FROM hits GROUP BY order_date, ds)
SELECT order_date AS summary_date, SUM(n)::BIGINT AS total_orders,
       CAST(CASE WHEN COUNT(s) = COUNT(*) THEN SUM(s) END AS DECIMAL(18,2)) AS total_revenue
FROM per_run GROUP BY order_date
"""

CLOSED = "BETWEEN r.ds - 1 AND r.ds"
DISJOINT = "= r.ds"
VISIBLE = "AND epoch(o.loaded_at) < epoch(CAST(r.ds + 1 AS TIMESTAMP))"

DAILY_SUMMARY_SQL = RUNS_SUMMARY_SQL.format(first="2023-04-28", last="2023-05-04", window=CLOSED, visible="")
DAILY_SUMMARY_DISJOINT_SQL = RUNS_SUMMARY_SQL.format(first="2023-04-28", last="2023-05-04", window=DISJOINT,
                                                     visible="")
AS_LOADED_SQL = RUNS_SUMMARY_SQL.format(first="2023-04-28", last="2023-05-04", window=CLOSED, visible=VISIBLE)
REPLAY_SQL = RUNS_SUMMARY_SQL.format(first="2022-05-01", last="2023-06-30", window=CLOSED, visible="")

DAILY_TOTALS_SQL = """
SELECT order_date AS summary_date, COUNT(*)::BIGINT AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_revenue
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY order_date
"""

OVERCOUNT_SQL = """
WITH stored AS (""" + DAILY_SUMMARY_SQL + """), truth AS (""" + DAILY_TOTALS_SQL + """)
SELECT s.summary_date, s.total_orders AS stored_orders, t.total_orders AS true_orders,
       s.total_revenue AS stored_revenue, t.total_revenue AS true_revenue,
       CAST(s.total_orders // t.total_orders AS INTEGER) AS factor
FROM stored s JOIN truth t USING (summary_date)
"""

LATE_MISSED_SQL = """
SELECT order_date, COUNT(*)::BIGINT AS n_missed, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS amount_missed,
       CAST(MAX(CAST(timezone('UTC', loaded_at) AS DATE) - order_date) AS INTEGER) AS max_delay_days
FROM shop_orders
WHERE order_date IS NOT NULL AND epoch(loaded_at) >= epoch(CAST(LEAST(order_date + 2, DATE '2023-07-01') AS TIMESTAMP))
GROUP BY order_date
"""

REPEATED_ROWS_SQL = """
SELECT order_id, order_date, total_amount, channel, loaded_at, COUNT(*)::BIGINT AS copies
FROM shop_orders GROUP BY ALL HAVING COUNT(*) > 1
"""

CHANNEL_TOTALS_SQL = """
SELECT lower(trim(channel)) AS channel, COUNT(*)::BIGINT AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_revenue, COUNT(DISTINCT channel)::BIGINT AS n_spellings
FROM shop_orders GROUP BY lower(trim(channel))
"""

LATE_CORRECTIONS_SQL = """
WITH full_runs AS (""" + REPLAY_SQL + """),
seen_runs AS (""" + RUNS_SUMMARY_SQL.format(first="2022-05-01", last="2023-06-30", window=CLOSED, visible=VISIBLE) + """)
SELECT f.summary_date, (f.total_orders - COALESCE(s.total_orders, 0))::BIGINT AS missing_orders,
       CAST(CASE WHEN s.summary_date IS NULL THEN f.total_revenue ELSE f.total_revenue - s.total_revenue END
            AS DECIMAL(18,2)) AS missing_revenue
FROM full_runs f LEFT JOIN seen_runs s ON f.summary_date = s.summary_date
WHERE f.total_orders - COALESCE(s.total_orders, 0) <> 0
   OR f.total_revenue IS DISTINCT FROM s.total_revenue
"""
