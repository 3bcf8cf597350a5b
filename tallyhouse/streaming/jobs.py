"""The streaming versions of the summary jobs.

Each function processes the files available under ``source`` (a folder or a
glob of parquet files) into a summary in the store at ``root``, keeping its
stream checkpoint under ``root/_checkpoints``. Calling it again later -- after
more files arrived, or after a crash -- resumes from the checkpoint: only
new files are read, and no micro-batch is applied twice. Each returns the
published summary.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.catalog import SummaryStore, TableSpec
from tallyhouse.functions import MONEY
from tallyhouse.operators import summarize
from tallyhouse.plans import accounts, orders, product_sales, rep_sales, store_visits
from tallyhouse.plans.occupations import read_report
from tallyhouse.plans.rep_sales import through_regions
from tallyhouse.sinks import write_report
from tallyhouse.streaming.summaries import batch_key, file_stream, maintain_summary, merge_counts_and_first

STORE_DAY_VISITS = TableSpec(
    "store_day_visits", "store_id bigint, visit_date date, total_visits bigint, store_visitor_count bigint",
    key=("store_id", "visit_date"))

PRODUCT_LINES = TableSpec(
    "product_sales_summary", "product_id bigint, total_quantity bigint, n_lines bigint", key=("product_id",))

PRODUCT_QUARANTINE = TableSpec(
    "product_sales_quarantine", product_sales.PRODUCT_SALES.schema)

VISITS_SET_ASIDE = TableSpec(
    "visits_without_store", "visit_id bigint, store_id bigint, visit_date date, visitor_count int, loaded_at timestamp")

REPORT_LOCATION = TableSpec("occupation_report", "folder string")

OCCUPATION_STATE = TableSpec(
    "occupation_counts", "occupation string, count bigint, "
    "first_seen struct<arrived: timestamp, file: string, row: bigint>", key=("occupation",))


def _run(spark: SparkSession, source: str, schema: StructType, root: str, spec: TableSpec, delta,
         max_files_per_trigger: int | None, **kwargs) -> DataFrame:
    store = SummaryStore(spark, root)
    stream = file_stream(spark, source, schema, max_files_per_trigger)
    maintain_summary(stream, store, spec, delta, f"{root}/_checkpoints/{spec.name}", **kwargs)
    store.refresh(spec.name)
    return store.read(spec.name)


def orders_daily_summary(spark: SparkSession, source: str, schema: StructType, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per order date: arrived orders and the sum of their amounts (null dates set aside)."""
    def delta(batch: DataFrame) -> DataFrame:
        return orders.daily_totals(batch)
    return _run(spark, source, schema, root, orders.ORDERS_SUMMARY, delta, max_files_per_trigger)


def product_sales_summary(spark: SparkSession, source: str, schema: StructType, products: DataFrame, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per known product: quantity and lines; null or unknown products go to a quarantine table."""
    ids = products.select(F.col("id").alias("_pid"))

    def kept(batch: DataFrame) -> DataFrame:
        return batch.join(ids, batch["product_id"] == ids["_pid"], "left_semi")

    def quarantine(batch: DataFrame) -> DataFrame:
        return batch.join(ids, batch["product_id"] == ids["_pid"], "left_anti")

    def delta(batch: DataFrame) -> DataFrame:
        return summarize(kept(batch), ["product_id"], {
            "total_quantity": F.sum("quantity").cast("bigint"), "n_lines": F.count(F.lit(1))})

    return _run(spark, source, schema, root, PRODUCT_LINES, delta, max_files_per_trigger,
                quarantine=quarantine, quarantine_spec=PRODUCT_QUARANTINE)


def rep_region_sales_summary(spark: SparkSession, source: str, schema: StructType, reps: DataFrame,
                             regions: DataFrame, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (rep, region): joined transactions and their amounts."""
    def delta(batch: DataFrame) -> DataFrame:
        per_rep = summarize(batch.where(F.col("sales_rep_id").isNotNull()), ["sales_rep_id"], {
            "num_transactions": F.count(F.lit(1)), "total_amount": F.sum("amount")})
        joined = through_regions(per_rep, reps, regions)
        return summarize(joined, ["sales_rep_id", "region_id"], {
            "num_transactions": F.sum("num_transactions"), "total_amount": F.sum("total_amount").cast(MONEY)})
    return _run(spark, source, schema, root, rep_sales.SALES_SUMMARY, delta, max_files_per_trigger)


def account_totals(spark: SparkSession, source: str, schema: StructType, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Per account: arrived movements and the sum of their amounts."""
    return _run(spark, source, schema, root, accounts.ACCOUNT_SUMMARY, accounts.account_totals,
                max_files_per_trigger)


def store_visits_summary(spark: SparkSession, source: str, schema: StructType, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per store, over every arrived reading whatever its date; readings without a store are set aside."""
    def delta(batch: DataFrame) -> DataFrame:
        return summarize(batch.where(F.col("store_id").isNotNull()), ["store_id"], {
            "total_visits": F.count(F.lit(1)), "store_visitor_count": store_visits.visitors()})

    def quarantine(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("store_id").isNull())

    return _run(spark, source, schema, root, store_visits.STORE_VISITS_SUMMARY, delta, max_files_per_trigger,
                quarantine=quarantine, quarantine_spec=VISITS_SET_ASIDE)


def store_day_visits(spark: SparkSession, source: str, schema: StructType, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (store, visit date): late readings add to the store-day they belong to when they arrive.

    The table is kept per visit date; a micro-batch rewrites only the dates
    its readings carry, so a late reading touches its own date alone.
    """
    def merge(store: SummaryStore, spec: TableSpec, delta: DataFrame, key: str) -> None:
        store.add_to_partitions(spec, delta, "visit_date", batch_id=key, strict=False)

    return _run(spark, source, schema, root, STORE_DAY_VISITS, store_visits.daily_visits_per_store,
                max_files_per_trigger, merge=merge)


def counts_and_first(batch: DataFrame) -> DataFrame:
    """Rows per category and the first arrival of each.

    Rows are counted per file first: there the first one is a plain number, so
    memory follows the number of categories. Positions of several parts would
    have to be sorted with all rows.
    """
    per_file = batch.groupBy("category", "_arrived", "_file").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("_row"))
    seen = F.struct(F.col("_arrived").alias("arrived"), F.col("_file").alias("file"), F.col("_row").alias("row"))
    return per_file.groupBy(F.col("category").alias("occupation")).agg(F.sum("n").alias("count"), F.min(seen).alias("first_seen"))


def top_occupations(spark: SparkSession, source: str, schema: StructType, root: str, report_path: str,
                    k: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts per category with each value's first arrival; a fresh top-k CSV report after each batch.

    A row's arrival position is (file's time, file, row in file), so equal
    counts rank by earlier first arrival however the files were batched.
    Each micro-batch writes its report to a new folder under ``report_path``
    (nothing is overwritten) and then publishes that folder's location in the
    store table ``occupation_report``; the published location is the current
    report, and the function returns it. A batch replayed after a crash
    writes a fresh folder, so a half-written one is never published.
    """
    def report(store: SummaryStore, key: str) -> None:
        order = [F.col("count").desc(), F.col("first_seen").asc()]
        best = store.read(OCCUPATION_STATE.name).orderBy(*order).limit(k)
        folder = f"{report_path}/{key}-{uuid.uuid4().hex[:8]}"
        write_report(best, folder, order, columns=["occupation", "count"])
        store.replace(REPORT_LOCATION, spark.createDataFrame([(folder,)], REPORT_LOCATION.struct),
                      batch_id=key)

    store = SummaryStore(spark, root)
    stream = file_stream(spark, source, schema, max_files_per_trigger).select(
        "category", F.col("_metadata.file_modification_time").alias("_arrived"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    maintain_summary(stream, store, OCCUPATION_STATE, counts_and_first, f"{root}/_checkpoints/{OCCUPATION_STATE.name}",
                     merge=merge_counts_and_first, after_batch=report)
    return read_report(spark, store.read(REPORT_LOCATION.name).first()["folder"])
