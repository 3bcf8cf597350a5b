"""The nightly batch: all four daily summaries in one store, with a report of what each run did.

A night sums the facts of its window once per job into a small working table,
one row per key. The report is counted from the working tables and the
summaries as they stand, and recorded first; then the summaries are published.
A night that stops half way can be repeated: what was recorded or published
stays as it is, and the rest follows. At the end the working tables are dropped
and the storage that no reader needs is freed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import SummaryStore, TableSpec
from tallyhouse.functions import MONEY, as_date, in_window, on_date, run_dates
from tallyhouse.plans import orders, product_sales, rep_sales, store_visits
from tallyhouse.plans.orders import FIRST_RUN, LAST_RUN
from tallyhouse.session import workspace
from tallyhouse.sources import read_table

FACTS = ("shop_orders", "product_sales", "products", "transactions", "sales_reps", "regions", "daily_visits")

REPORT = TableSpec(
    "nightly_report",
    "run_date date, job string, rows_taken bigint, rows_left_out bigint, keys_added bigint, keys_updated bigint", key=("run_date", "job"))

SUMMARIES = {
    "orders_daily_summary": orders.ORDERS_SUMMARY,
    "product_sales_summary": product_sales.PRODUCT_SALES_SUMMARY,
    "rep_region_sales_summary": rep_sales.SALES_SUMMARY,
    "store_visits_snapshot": store_visits.STORE_VISITS_SUMMARY,
}


def working_rows(tables: dict[str, DataFrame], ds) -> dict[str, DataFrame]:
    """Per job, one row per key of the run's facts: the summary's columns, ``n_rows``, and whether the summary can hold the key."""
    n_rows = F.count(F.lit(1)).alias("n_rows")
    by_date = tables["shop_orders"].where(in_window("order_date", ds)).groupBy(F.col("order_date").alias("summary_date")).agg(
        n_rows, F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").cast(MONEY).alias("total_revenue"))

    known = tables["products"].select(F.col("id").alias("product_id"), F.lit(True).alias("kept"))
    by_product = tables["product_sales"].where(in_window("sale_date", ds)).groupBy("product_id").agg(
        n_rows, F.sum("quantity").cast("bigint").alias("total_quantity")).join(known, "product_id", "left")

    # A region listed twice counts double in the summary, but not in the number of rows.
    times = tables["regions"].groupBy(F.col("id").alias("region_id")).agg(F.count(F.lit(1)).alias("times"))
    placed = tables["sales_reps"].select(F.col("id").alias("sales_rep_id"), "region_id").join(times, "region_id")
    by_rep = tables["transactions"].where(in_window("transaction_date", ds)).groupBy("sales_rep_id").agg(
        n_rows, F.count("id").alias("sales"), F.sum("amount").alias("amount")).join(placed, "sales_rep_id", "left")

    by_store = tables["daily_visits"].where(on_date("visit_date", ds)).groupBy("store_id").agg(
        n_rows, F.count(F.lit(1)).alias("total_visits"), store_visits.visitors().alias("store_visitor_count"))
    return {
        "orders_daily_summary": by_date.withColumn("kept", F.lit(True)),
        "product_sales_summary": by_product.withColumn("kept", F.col("kept").isNotNull()),
        "rep_region_sales_summary": by_rep.select(
            "sales_rep_id", "region_id", (F.col("sales") * F.col("times")).alias("num_transactions"),
            (F.col("amount") * F.col("times")).cast(MONEY).alias("total_amount"), "n_rows", F.col("times").isNotNull().alias("kept")),
        "store_visits_snapshot": by_store.withColumn("kept", F.col("store_id").isNotNull()),
    }


def night_report(store: SummaryStore, work: dict[str, DataFrame], ds) -> DataFrame:
    """What the night's runs will do to the summaries as they stand, one row per job."""
    def row(job: str, rows: DataFrame) -> DataFrame:
        spec = SUMMARIES[job]
        if job == "store_visits_snapshot":
            marked = rows.withColumn("stored", F.lit(False))  # its table is replaced, so every key is new
        else:
            stored = store.read_or_empty(spec).select(*spec.key, F.lit(True).alias("stored"))
            marked = rows.join(stored, list(spec.key), "left").withColumn("stored", F.col("stored").isNotNull())

        def count(condition, value=1):
            return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint")

        return marked.agg(count(F.lit(True), F.col("n_rows")).alias("rows_taken"), count(~F.col("kept"), F.col("n_rows")).alias("rows_left_out"),
                          count(F.col("kept") & ~F.col("stored")).alias("keys_added"), count(F.col("kept") & F.col("stored")).alias("keys_updated")
                          ).select(F.lit(as_date(ds)).alias("run_date"), F.lit(job).alias("job"), "*")

    return reduce(DataFrame.unionByName, [row(job, rows) for job, rows in work.items()])


def run_night(store: SummaryStore, tables: dict[str, DataFrame], ds) -> None:
    """Run all four daily jobs for run date ``ds``, record what they did and clean up. A repeated night changes nothing."""
    store.load(REPORT.name, *[spec.name for spec in SUMMARIES.values()], *[f"working_{job}" for job in SUMMARIES],
               product_sales.SET_ASIDE.name, store_visits.SET_ASIDE.name)
    pending = [job for job, spec in SUMMARIES.items() if not store.is_applied(spec.name, str(ds))]
    if not pending and store.is_applied(REPORT.name, str(ds)):
        return
    with ThreadPoolExecutor(max_workers=len(SUMMARIES)) as pool:
        # Each table has one writer; different ones are written side by side.
        for written in [pool.submit(store.create_as, f"working_{job}", rows, None, "replace") for job, rows in working_rows(tables, ds).items()]:
            written.result()
        work = {job: store.read(f"working_{job}") for job in SUMMARIES}
        if not store.is_applied(REPORT.name, str(ds)):
            store.append(REPORT, night_report(store, work, ds), batch_id=str(ds))
        deltas = {job: work[job].where("kept").select(*SUMMARIES[job].columns) for job in pending}
        runs = {
            "orders_daily_summary": lambda delta: store.add(orders.ORDERS_SUMMARY, delta, str(ds)),
            "product_sales_summary": lambda delta: product_sales.run_daily_summary(store, tables["product_sales"], tables["products"], ds, delta=delta),
            "rep_region_sales_summary": lambda delta: store.add(rep_sales.SALES_SUMMARY, delta, str(ds)),
            "store_visits_snapshot": lambda delta: store_visits.run_snapshot(store, tables["daily_visits"], ds, stores=delta),
        }
        for published in [pool.submit(runs[job], delta) for job, delta in deltas.items()]:
            published.result()
    for job in SUMMARIES:
        store.drop(f"working_{job}")
    store.free()


def nightly_job(spark: SparkSession, source_dir: str, first_ds=FIRST_RUN, last_ds=LAST_RUN, root: str | None = None) -> DataFrame:
    """Run the nights of a range in order; return their report."""
    store = SummaryStore(spark, root or workspace(spark, "nightly"))
    tables = {name: read_table(spark, source_dir, name) for name in FACTS}
    for ds in run_dates(first_ds, last_ds):
        run_night(store, tables, ds)
    return store.read(REPORT.name)


def _run_sql(job: str, fact: str, day: str, key: str, known: str, days_back: int) -> str:
    window = f"f.{day} BETWEEN r.ds - {days_back} AND r.ds"
    # A key is new on the first run whose window holds a row of it; the snapshot starts afresh every day.
    new = f"NOT EXISTS (SELECT 1 FROM {fact} o WHERE o.{key} = k.k AND k.ds > DATE '2023-04-28' AND o.{day} BETWEEN DATE '2023-04-27' AND k.ds - 1)" if days_back else "TRUE"
    return f"""
SELECT r.ds AS run_date, '{job}' AS job,
       (SELECT COUNT(*) FROM {fact} f WHERE {window})::BIGINT AS rows_taken,
       (SELECT COUNT(*) FROM {fact} f WHERE {window} AND ({known}) IS NOT TRUE)::BIGINT AS rows_left_out,
       (SELECT COUNT(*) FROM keys_{fact} k WHERE k.ds = r.ds AND {new})::BIGINT AS keys_added,
       (SELECT COUNT(*) FROM keys_{fact} k WHERE k.ds = r.ds AND NOT ({new}))::BIGINT AS keys_updated
FROM runs r"""


_JOBS_IN_SQL = [
    ("orders_daily_summary", "shop_orders", "order_date", "order_date", "TRUE", 1),
    ("product_sales_summary", "product_sales", "sale_date", "product_id", "f.product_id IN (SELECT id FROM products)", 1),
    ("rep_region_sales_summary", "transactions", "transaction_date", "sales_rep_id",
     "f.sales_rep_id IN (SELECT id FROM sales_reps WHERE region_id IN (SELECT id FROM regions))", 1),
    ("store_visits_snapshot", "daily_visits", "visit_date", "store_id", "f.store_id IS NOT NULL", 0),
]

#: The report of the first week's nights stated in SQL (DuckDB), used by the tests.
NIGHTLY_SQL = ("WITH runs AS (SELECT CAST(r.range AS DATE) AS ds FROM range(TIMESTAMP '2023-04-28', TIMESTAMP '2023-05-05', INTERVAL 1 DAY) r)" + "".join(
    f",\nkeys_{fact} AS (SELECT DISTINCT r.ds, f.{key} AS k FROM runs r JOIN {fact} f ON f.{day} BETWEEN r.ds - {back} AND r.ds WHERE {known})"
    for _, fact, day, key, known, back in _JOBS_IN_SQL) + "\nUNION ALL".join(_run_sql(*job) for job in _JOBS_IN_SQL))
