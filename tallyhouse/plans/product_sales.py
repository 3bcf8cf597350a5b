"""Sold quantity per product: the daily product summary, rebuilds and checks.

The daily job reads the sale lines of its run's window and adds the quantity
per product into ``product_sales_summary``. The summary's key references
``products.id``, so lines whose ``product_id`` is null or unknown would break
it: they are set aside (and reported per run), not summed.

Aggregation happens before the products join: the fact side is folded to one
row per product (partial aggregation absorbs the best-selling product, which
holds about a tenth of all lines) and only that result meets ``products``.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import SummaryStore, TableSpec, conform
from tallyhouse.functions import MONEY, as_date, in_window, run_dates
from tallyhouse.operators import (
    key_violations,
    run_deltas,
    missed_by_runs,
    orphans,
    replay,
    rows,
    running_total,
    shared_rank,
    sum_of,
    summarize,
    top_k,
)
from tallyhouse.operators.replay import RUN
from tallyhouse.operators.sketches import frequent_values
from tallyhouse.plans.orders import FIRST_RUN, LAST_RUN, SPAN_END, SPAN_START
from tallyhouse.session import workspace, written
from tallyhouse.sources import read_table

PRODUCT_SALES_SUMMARY = TableSpec(
    "product_sales_summary", "product_id bigint, total_quantity bigint", key=("product_id",))

#: Sale lines a daily run set aside, with the run that did.
SET_ASIDE = TableSpec(
    "product_sales_set_aside",
    "run_date date, id bigint, product_id bigint, quantity int, sale_date date, loaded_at timestamp",
)

PRODUCT_SALES = TableSpec(
    "product_sales",
    "id bigint, product_id bigint, quantity int, sale_date date, loaded_at timestamp",
    key=("id",),
)


#: Lines that a batch append refused, and why.
REJECTED = TableSpec("product_sales_rejected", f"{PRODUCT_SALES.schema}, reason string, batch_id string")


def _tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "product_sales"), read_table(spark, source_dir, "products")


def known_products(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of a per-product aggregate whose product_id names a product.

    Applied after aggregation, so the join sees one row per product, not the
    sale lines; ``products.id`` is unique, and the semi-join keeps each row once.
    """
    ids = products.select(F.col("id").alias("_pid"))
    return per_product.join(ids, per_product["product_id"] == ids["_pid"], "left_semi")


def set_aside(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines that break the summary key: null or unknown product_id."""
    return sales.where(F.col("product_id").isNull()).unionByName(
        orphans(sales, products, "product_id", "id"))


def window_delta(sales: DataFrame, ds, window: str = "closed") -> DataFrame:
    """One run's raw quantity per product_id (null and unknown ids included), before key checks."""
    picked = sales.where(in_window("sale_date", ds, window=window))
    return summarize(picked, ["product_id"], {"total_quantity": F.sum("quantity").cast("bigint")})


def run_daily_summary(store: SummaryStore, sales: DataFrame, products: DataFrame, ds,
                      window: str = "closed", record_set_aside: bool = True, delta: DataFrame | None = None) -> DataFrame:
    """Daily job for run date ``ds``; returns the lines it set aside (null or unknown product).

    The kept lines are aggregated and added into ``product_sales_summary``
    once per run date (a retried run writes nothing). With
    ``record_set_aside`` the set-aside lines are also appended, tagged with
    the run date, to ``product_sales_set_aside`` -- the run's report, kept
    once per run date as well. ``delta`` is the run's quantity per product,
    where it has been summed before.
    """
    aside = set_aside(sales.where(in_window("sale_date", ds, window=window)), products)
    if delta is None:
        delta = known_products(window_delta(sales, ds, window), products)
    store.load(SET_ASIDE.name, PRODUCT_SALES_SUMMARY.name)
    with ThreadPoolExecutor(max_workers=2) as pool:
        # The two tables are independent: their Spark jobs run side by side.
        pending = [pool.submit(store.add, PRODUCT_SALES_SUMMARY, delta, str(ds))]
        if record_set_aside and not store.is_applied(SET_ASIDE.name, str(ds)):
            pending.append(pool.submit(store.append, SET_ASIDE, aside.withColumn("run_date", F.lit(as_date(ds))),
                                       str(ds), False))
        for job in pending:
            job.result()
    return aside


def set_aside_per_run(sales: DataFrame, products: DataFrame, first_ds, last_ds, window: str = "closed") -> DataFrame:
    """The daily job's run report: per run date, the lines it set aside and why.

    One job for all runs: lines are aggregated per (product_id, run) first,
    so the products lookup sees product ids, never sale lines.
    """
    per_run = run_deltas(sales, "sale_date", ["product_id"], {"n": rows()}, first_ds, last_ds, window)
    ids = products.select(F.col("id").alias("_pid"), F.lit(True).alias("_known")).distinct()
    flagged = per_run.join(ids, per_run["product_id"] == ids["_pid"], "left")
    return flagged.groupBy(RUN).agg(
        F.sum(F.when(F.col("product_id").isNull(), F.col("n")).otherwise(0)).alias("n_null_product"),
        F.sum(F.when(F.col("product_id").isNotNull() & F.col("_known").isNull(), F.col("n")).otherwise(0))
        .alias("n_unknown_product"),
    ).select(RUN, (F.col("n_null_product") + F.col("n_unknown_product")).alias("n_set_aside"),
             "n_null_product", "n_unknown_product")


def quantity_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """All-time quantity and line count per known product, with its name and price."""
    per_product = summarize(sales.where(F.col("product_id").isNotNull()), ["product_id"], {
        "total_quantity": F.sum("quantity").cast("bigint"),
        "n_lines": F.count(F.lit(1)),
    })
    named = products.select(F.col("id").alias("product_id"), "name", "price")
    return per_product.join(named, "product_id", "inner").select(
        "product_id", "name", "price", "total_quantity", "n_lines")


def monthly_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and returned, revenue and revenue rank of each known product and calendar month.

    Quantities are summed before the price is looked up, which is the same
    for one price per product and keeps sale lines out of the join.
    """
    sold = F.sum(F.when(F.col("quantity") > 0, F.col("quantity")))
    returned = F.sum(F.when(F.col("quantity") < 0, -F.col("quantity").cast("bigint")))
    per_month = sales.where(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull()).groupBy(
        F.trunc("sale_date", "month").alias("month"), "product_id").agg(
        F.coalesce(sold, F.lit(0)).alias("units_sold"), F.coalesce(returned, F.lit(0)).alias("units_returned"), F.sum("quantity").alias("net"))
    priced = per_month.join(products.select(F.col("id").alias("product_id"), "name", "price"), "product_id")
    revenue = (F.col("net").cast("decimal(19,0)") * F.col("price")).cast(MONEY)
    return shared_rank(priced.select("month", "product_id", "name", "units_sold", "units_returned", revenue.alias("revenue")),
                       ["month"], "revenue", "revenue_rank")


def replayed_summary(sales: DataFrame, products: DataFrame, first_ds, last_ds, window: str = "closed",
                     as_loaded: bool = False) -> DataFrame:
    """The summary daily runs ``first_ds .. last_ds`` leave, in one job."""
    out = replay(sales, "sale_date", ["product_id"],
                 {"n": rows(), "total_quantity": sum_of("quantity")}, first_ds, last_ds, window,
                 loaded_col="loaded_at" if as_loaded else None)
    return known_products(out, products).select("product_id", F.col("total_quantity").cast("bigint").alias("total_quantity"))


def late_missed(sales: DataFrame, window: str = "closed", last_ds=SPAN_END) -> DataFrame:
    """Per product (null included), sale lines no daily run up to ``last_ds`` counts because they loaded too late."""
    missed = sales.where(missed_by_runs("sale_date", "loaded_at", window, last_ds))
    return summarize(missed, ["product_id"], {
        "n_missed": F.count(F.lit(1)),
        "quantity_missed": F.sum("quantity").cast("bigint"),
    })


def top_by_quantity(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k known products with the largest all-time quantity; ties by smaller product_id."""
    totals = quantity_totals(sales, products).where(F.col("total_quantity").isNotNull())
    best = top_k(totals, [F.col("total_quantity").desc(), F.col("product_id").asc()], k)
    return best.select("rank", "product_id", "name", "total_quantity")


def append_batch(store: SummaryStore, batch: DataFrame, products: DataFrame,
                 batch_id: str | None = None) -> DataFrame:
    """Append a batch of sale lines to the stored ``product_sales`` table.

    The batch is cast to the table's types. Lines whose id is already stored
    or repeated within the batch, or whose non-null product_id names no
    product, are kept in the stored table ``product_sales_rejected`` with a
    ``reason``; the rest are appended and published atomically. A batch id
    already applied changes nothing. Returns the batch's rejected lines.
    """
    batch_id = batch_id or uuid.uuid4().hex
    if not store.is_applied(PRODUCT_SALES.name, batch_id):
        _append_new_batch(store, batch, products, batch_id)
    return store.read(REJECTED.name).where(F.col("batch_id") == batch_id).drop("batch_id")


def _append_new_batch(store: SummaryStore, batch: DataFrame, products: DataFrame, batch_id: str) -> None:
    typed = conform(batch, PRODUCT_SALES)
    stored_ids = store.read(PRODUCT_SALES.name).select(F.col("id").alias("_sid"))
    repeated = key_violations(typed, ["id"]).select(F.col("id").alias("_rid"))
    unknown = orphans(typed, products, "product_id", "id").select(F.col("id").alias("_oid")).distinct()
    flagged = (
        typed.join(stored_ids, typed["id"] == stored_ids["_sid"], "left")
        .join(repeated, typed["id"].eqNullSafe(repeated["_rid"]), "left")
        .join(unknown, typed["id"].eqNullSafe(unknown["_oid"]), "left")
        .withColumn("reason", F.when(F.col("_rid").isNotNull() | F.col("id").isNull(), F.lit("repeated_id"))
                    .when(F.col("_sid").isNotNull(), F.lit("stored_id"))
                    .when(F.col("_oid").isNotNull(), F.lit("unknown_product")))
        .drop("_sid", "_rid", "_oid")
    )
    # Rejected lines first: an attempt that stops in between is completed by its retry.
    if not store.is_applied(REJECTED.name, batch_id):
        rejected = flagged.where(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id))
        store.append(REJECTED, rejected, batch_id=batch_id, check_key=False)
    store.append(PRODUCT_SALES, flagged.where(F.col("reason").isNull()).drop("reason"), batch_id=batch_id, check_key=False)


def range_review(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with its all-time revenue, its place by revenue and its class: A, B or C.

    Returns reduce a product's revenue. Class A are the best sellers that bring
    in the first 80% of all revenue, B those up to 95%, C the long tail.
    Products without revenue, or without a price, have no place.
    """
    per_product = summarize(sales.where(F.col("product_id").isNotNull()), ["product_id"], {
        "quantity": F.sum("quantity"), "last_sold": F.max(F.when(F.col("quantity") > 0, F.col("sale_date")))})
    revenue = (F.coalesce("quantity", F.lit(0)) * F.col("price")).cast(MONEY)
    review = written(products.withColumnRenamed("id", "product_id").join(per_product, "product_id", "left").select(
        "product_id", "name", "last_sold", revenue.alias("revenue")), "product-revenue")
    selling = review.where(F.col("revenue") > 0).select("product_id", "revenue")
    whole = F.lit(selling.agg(F.sum("revenue")).first()[0]).cast("decimal(38,2)")
    earlier = F.col("earlier").cast("decimal(38,2)")
    placed = running_total(selling, [F.desc("revenue"), F.asc("product_id")], "revenue").select(
        "product_id", F.col("place").cast("bigint").alias("place"),
        ((earlier + F.col("revenue")).cast("double") / whole.cast("double")).alias("revenue_share"),
        F.when(earlier * 100 < whole * 80, "A").when(earlier * 100 < whole * 95, "B").otherwise("C").alias("abc_class"))
    return review.join(placed, "product_id", "left")


# -- jobs over a folder of source tables ------------------------------------

def window_delta_job(spark: SparkSession, source_dir: str, ds=LAST_RUN) -> DataFrame:
    sales, _ = _tables(spark, source_dir)
    return window_delta(sales, ds)


def daily_summary_job(spark: SparkSession, source_dir: str, first_ds=FIRST_RUN, last_ds=LAST_RUN,
                      window: str = "closed", root: str | None = None) -> DataFrame:
    """Run the daily job for each run date in order, from an empty summary; return the summary."""
    store = SummaryStore(spark, root or workspace(spark, "product_sales_summary"))
    sales, products = _tables(spark, source_dir)
    for ds in run_dates(first_ds, last_ds):
        run_daily_summary(store, sales, products, ds, window)
    return store.read(PRODUCT_SALES_SUMMARY.name)


def daily_summary_disjoint_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_summary_job(spark, source_dir, window="disjoint")


def as_loaded_job(spark: SparkSession, source_dir: str, first_ds=FIRST_RUN, last_ds=LAST_RUN) -> DataFrame:
    sales, products = _tables(spark, source_dir)
    return replayed_summary(sales, products, first_ds, last_ds, as_loaded=True)


def replay_job(spark: SparkSession, source_dir: str, first_ds=SPAN_START, last_ds=SPAN_END) -> DataFrame:
    sales, products = _tables(spark, source_dir)
    return replayed_summary(sales, products, first_ds, last_ds)


def quantity_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_totals(*_tables(spark, source_dir))


def late_missed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    sales, _ = _tables(spark, source_dir)
    return late_missed(sales)


def top_by_quantity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_by_quantity(*_tables(spark, source_dir))


def key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    sales, _ = _tables(spark, source_dir)
    return key_violations(sales, ["id"])


def set_aside_per_run_job(spark: SparkSession, source_dir: str, first_ds=FIRST_RUN, last_ds=LAST_RUN) -> DataFrame:
    return set_aside_per_run(*_tables(spark, source_dir), first_ds, last_ds)


def heavy_hitters_job(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products (null included) holding at least ``min_share`` of all sale lines, in bounded memory."""
    sales, _ = _tables(spark, source_dir)
    return frequent_values(sales, "product_id", min_share, count_name="n_lines")


def orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    sales, products = _tables(spark, source_dir)
    return orphans(sales, products, "product_id", "id")


def monthly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue(*_tables(spark, source_dir))


def range_review_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return range_review(*_tables(spark, source_dir))


# -- the same results stated in SQL (DuckDB, tables registered as views under their names) --
# Used by the tests to check the jobs above on whole tables.

WINDOW_DELTA_SQL = """
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM product_sales WHERE sale_date BETWEEN DATE '2023-05-03' AND DATE '2023-05-04'
GROUP BY product_id
"""

#: Daily runs over [first, last] on the lines whose product exists.
RUNS_SUMMARY_SQL = """
WITH runs AS (
    SELECT CAST(r.range AS DATE) AS ds
    FROM range(TIMESTAMP '{first}', TIMESTAMP '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r),
kept AS (SELECT * FROM product_sales WHERE product_id IN (SELECT id FROM products)),
hits AS (SELECT k.product_id, r.ds, k.quantity FROM kept k JOIN runs r ON k.sale_date {window} {visible}),
per_run AS (SELECT product_id, ds, SUM(quantity) AS s FROM hits GROUP BY product_id, ds)
SELECT product_id, CAST(CASE WHEN COUNT(s) = COUNT(*) THEN SUM(s) END AS BIGINT) AS total_quantity
FROM per_run GROUP BY product_id
"""

_CLOSED = "BETWEEN r.ds - 1 AND r.ds"
_VISIBLE = "AND epoch(k.loaded_at) < epoch(CAST(r.ds + 1 AS TIMESTAMP))"

DAILY_SUMMARY_SQL = RUNS_SUMMARY_SQL.format(first="2023-04-28", last="2023-05-04", window=_CLOSED, visible="")
DAILY_SUMMARY_DISJOINT_SQL = RUNS_SUMMARY_SQL.format(first="2023-04-28", last="2023-05-04", window="= r.ds",
                                                     visible="")
AS_LOADED_SQL = RUNS_SUMMARY_SQL.format(first="2023-04-28", last="2023-05-04", window=_CLOSED, visible=_VISIBLE)
REPLAY_SQL = RUNS_SUMMARY_SQL.format(first="2022-05-01", last="2023-06-30", window=_CLOSED, visible="")

QUANTITY_TOTALS_SQL = """
SELECT s.product_id, p.name, p.price, CAST(SUM(s.quantity) AS BIGINT) AS total_quantity, COUNT(*)::BIGINT AS n_lines
FROM product_sales s JOIN products p ON s.product_id = p.id
GROUP BY s.product_id, p.name, p.price
"""

LATE_MISSED_SQL = """
SELECT product_id, COUNT(*)::BIGINT AS n_missed, CAST(SUM(quantity) AS BIGINT) AS quantity_missed
FROM product_sales
WHERE sale_date IS NOT NULL AND epoch(loaded_at) >= epoch(CAST(LEAST(sale_date + 2, DATE '2023-07-01') AS TIMESTAMP))
GROUP BY product_id
"""

TOP_BY_QUANTITY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_quantity DESC, product_id) AS INTEGER) AS rank,
       product_id, name, total_quantity
FROM (""" + QUANTITY_TOTALS_SQL + """) t
WHERE total_quantity IS NOT NULL
ORDER BY total_quantity DESC, product_id LIMIT 10
"""

KEY_VIOLATIONS_SQL = """
SELECT id, COUNT(*)::BIGINT AS n_rows FROM product_sales GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
"""

ORPHANS_SQL = """
SELECT * FROM product_sales s
WHERE s.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = s.product_id)
"""

SET_ASIDE_PER_RUN_SQL = """
WITH runs AS (
    SELECT CAST(r.range AS DATE) AS ds
    FROM range(TIMESTAMP '2023-04-28', TIMESTAMP '2023-05-04' + INTERVAL 1 DAY, INTERVAL 1 DAY) r),
hits AS (SELECT r.ds, s.product_id FROM product_sales s JOIN runs r ON s.sale_date BETWEEN r.ds - 1 AND r.ds)
SELECT ds AS run_date,
       (COUNT(*) FILTER (WHERE product_id IS NULL)
        + COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)))::BIGINT
           AS n_set_aside,
       COUNT(*) FILTER (WHERE product_id IS NULL)::BIGINT AS n_null_product,
       COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products))::BIGINT
           AS n_unknown_product
FROM hits GROUP BY ds
"""

MONTHLY_REVENUE_SQL = """
SELECT *, CASE WHEN revenue IS NOT NULL THEN RANK() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) END AS revenue_rank
FROM (SELECT date_trunc('month', s.sale_date)::DATE AS month, s.product_id, p.name,
             COALESCE(SUM(s.quantity) FILTER (s.quantity > 0), 0)::BIGINT AS units_sold,
             COALESCE(-SUM(s.quantity) FILTER (s.quantity < 0), 0)::BIGINT AS units_returned,
             CAST(SUM(s.quantity * p.price) AS DECIMAL(18,2)) AS revenue
      FROM product_sales s JOIN products p ON p.id = s.product_id WHERE s.sale_date IS NOT NULL GROUP BY ALL) m
"""

RANGE_REVIEW_SQL = """
WITH review AS (
    SELECT p.id AS product_id, p.name, MAX(s.sale_date) FILTER (s.quantity > 0) AS last_sold,
           CAST(COALESCE(SUM(s.quantity), 0) * p.price AS DECIMAL(18,2)) AS revenue
    FROM products p LEFT JOIN product_sales s ON s.product_id = p.id GROUP BY p.id, p.name, p.price),
placed AS (
    SELECT product_id, revenue, ROW_NUMBER() OVER best AS place, SUM(revenue) OVER best AS so_far, SUM(revenue) OVER () AS whole
    FROM review WHERE revenue > 0 WINDOW best AS (ORDER BY revenue DESC, product_id))
SELECT r.*, p.place, p.so_far::DOUBLE / p.whole::DOUBLE AS revenue_share,
       CASE WHEN (p.so_far - p.revenue) * 100 < p.whole * 80 THEN 'A' WHEN (p.so_far - p.revenue) * 100 < p.whole * 95 THEN 'B'
            WHEN p.place IS NOT NULL THEN 'C' END AS abc_class
FROM review r LEFT JOIN placed p ON p.product_id = r.product_id
"""
