"""Monthly closing of the sales figures.

A month closes at 00:00 UTC on the 6th of the month after it. Rows loaded by
then are booked in their own month. Later ones are adjustments: they are
booked in the earliest month still open when they were loaded. So a closed
month never changes, and every row is booked exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import SummaryStore, TableSpec
from tallyhouse.functions import MONEY, as_date, utc_date, utc_midnight
from tallyhouse.operators import without_copies
from tallyhouse.session import workspace
from tallyhouse.sources import read_table

SALES_CLOSE = TableSpec(
    "sales_close",
    "feed string, booked_month date, n_regular bigint, amount_regular decimal(18,2), n_adjusted bigint, amount_adjusted decimal(18,2)",
    key=("feed", "booked_month"))

#: Per feed: key, date and amount.
FEEDS = {"shop_orders": ("order_id", "order_date", "total_amount"), "transactions": ("id", "transaction_date", "amount")}

#: Days a month stays open after its end.
DAYS_OPEN = 5


def booked_month(date: Column) -> Column:
    """The month that a row of this date, loaded at ``loaded_at``, is booked in."""
    # The earliest month open at an instant is that of the date DAYS_OPEN days before.
    return F.greatest(F.trunc(date, "month"), F.trunc(F.date_sub(utc_date("loaded_at"), DAYS_OPEN), "month"))


def month_figures(rows: DataFrame, feed: str, after: dt.date | None, through: dt.date) -> DataFrame:
    """Figures of a feed's months later than ``after``, up to ``through``; a row loaded twice counts once."""
    key, date, amount = FEEDS[feed]

    def closes(month: dt.date) -> Column:
        return utc_midnight(F.date_add(F.add_months(F.lit(month), 1), DAYS_OPEN))

    # What the months can hold, in terms of stored columns, so that the scan skips the rest.
    wanted = (F.col(date) < F.add_months(F.lit(through), 1)) & (F.col("loaded_at") < closes(through))
    if after:
        wanted &= (F.col(date) >= F.add_months(F.lit(after), 1)) | (F.col("loaded_at") >= closes(after))
    once = without_copies(rows.where(wanted), [key])
    booked = once.select(booked_month(F.col(date)).alias("booked_month"), F.trunc(date, "month").alias("own_month"), F.col(amount).alias("amount"))
    regular = F.col("booked_month") == F.col("own_month")
    return booked.groupBy(F.lit(feed).alias("feed"), "booked_month").agg(
        F.count(F.when(regular, 1)).alias("n_regular"), F.sum(F.when(regular, F.col("amount"))).cast(MONEY).alias("amount_regular"),
        F.count(F.when(~regular, 1)).alias("n_adjusted"), F.sum(F.when(~regular, F.col("amount"))).cast(MONEY).alias("amount_adjusted"))


def close_month(store: SummaryStore, feeds: dict[str, DataFrame], month: str | dt.date) -> bool:
    """Close ``month`` and any earlier month still open; call it once the month's closing time has passed.

    All figures are one write, so a closing that fails can be repeated. A month
    already closed stays as it is; returns whether there was anything to close.
    """
    month = as_date(month).replace(day=1)
    last = max(map(as_date, store.applied_ids(SALES_CLOSE.name)), default=None)
    if last and month <= last:
        return False
    orders, transactions = (month_figures(feeds[feed], feed, last, month) for feed in FEEDS)
    store.append(SALES_CLOSE, orders.unionByName(transactions), batch_id=str(month))
    return True


def sales_close_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Close every month that has a booked row; return the closed figures."""
    feeds = {feed: read_table(spark, source_dir, feed) for feed in FEEDS}
    store = SummaryStore(spark, root or workspace(spark, "sales-close"))
    latest = [feeds[feed].agg(F.max(booked_month(F.col(date)))).first()[0] for feed, (_, date, _) in FEEDS.items()]
    if any(latest):
        close_month(store, feeds, max(filter(None, latest)))
    return store.read_or_empty(SALES_CLOSE)


#: The same result stated in SQL (DuckDB), used by the tests to check the job on whole tables.
SALES_CLOSE_SQL = """
WITH facts AS (
    SELECT DISTINCT 'shop_orders' AS feed, order_id AS id, order_date AS day, total_amount AS amount, epoch(loaded_at) AS loaded FROM shop_orders
    UNION ALL SELECT DISTINCT 'transactions', id, transaction_date, amount, epoch(loaded_at) FROM transactions),
months AS (SELECT CAST(m.range AS DATE) AS month, epoch(m.range + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS closes
           FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2050-01-01', INTERVAL 1 MONTH) m),
booked AS (
    SELECT f.*, own.closes > f.loaded AS regular,
           CASE WHEN own.closes > f.loaded THEN own.month ELSE open_.month END AS booked_month
    FROM facts f JOIN months own ON own.month = date_trunc('month', f.day)
    ASOF JOIN (SELECT month, LAG(closes) OVER (ORDER BY month) AS opens FROM months) open_ ON f.loaded >= open_.opens)
SELECT feed, booked_month, COUNT(*) FILTER (regular)::BIGINT AS n_regular, CAST(SUM(amount) FILTER (regular) AS DECIMAL(18,2)) AS amount_regular,
       COUNT(*) FILTER (NOT regular)::BIGINT AS n_adjusted, CAST(SUM(amount) FILTER (NOT regular) AS DECIMAL(18,2)) AS amount_adjusted
FROM booked GROUP BY feed, booked_month
"""
