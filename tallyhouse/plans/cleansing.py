"""Cleansing load of the dated feeds.

Every row of a feed goes unchanged to its clean table or, with the reason, to
its quarantine. The reasons, of which the first that applies counts: a further
copy of a row (``repeated``), no date (``no_date``), no key (``no_key``), a key
that its dimension does not know (``unknown_key``). Null, zero and negative
measures are no fault, nor is a late load.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import SummaryStore, TableSpec
from tallyhouse.operators import key_violations, orphan_keys, rows_with_keys
from tallyhouse.session import workspace, written
from tallyhouse.sources import read_table


@dataclass(frozen=True)
class Feed:
    """A dated feed: its row id, its date, the key it is summed by, and the dimension that knows the keys."""

    name: str
    row_id: str
    date: str
    key: str | None = None
    dimension: str | None = None


FEEDS = (
    Feed("product_sales", "id", "sale_date", "product_id", "products"),
    Feed("transactions", "id", "transaction_date", "sales_rep_id", "sales_reps"),
    Feed("shop_orders", "order_id", "order_date"),
    Feed("daily_visits", "visit_id", "visit_date", "store_id"),
)

REPORT = TableSpec("cleansing_report", "feed string, n_read bigint, n_clean bigint, n_quarantined bigint", key=("feed",))


def first_copies(rows: DataFrame, row_id: str) -> DataFrame:
    """Mark further copies: adds ``is_repeat`` and ``n_rows``, the number of equal rows that one row stands for.

    Of the rows that share an id, one is no repeat. Repeats are folded to one
    row with their number, so an id loaded a million times is no task's burden.
    Rows whose id is unique are neither shuffled nor compared.
    """
    repeated = written(key_violations(rows, [row_id]).where("n_rows > 1").select(F.col(row_id).alias("_id")), "repeated-ids")
    single = rows.join(repeated, rows[row_id].eqNullSafe(repeated["_id"]), "left_anti").select(
        "*", F.lit(False).alias("is_repeat"), F.lit(1).cast("bigint").alias("n_rows"))
    variants = rows_with_keys(rows, repeated.withColumnRenamed("_id", row_id), [row_id]).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    is_first = F.row_number().over(Window.partitionBy(row_id).orderBy(*rows.columns)) == 1
    shares = F.array(F.struct(F.lit(False).alias("is_repeat"), F.col("_first").cast("bigint").alias("n_rows")),
                     F.struct(F.lit(True).alias("is_repeat"), (F.col("_copies") - F.col("_first").cast("bigint")).alias("n_rows")))
    shared = variants.withColumn("_first", is_first).select(*rows.columns, F.inline(shares)).where("n_rows > 0")
    return single.unionByName(shared)


def with_reason(rows: DataFrame, feed: Feed, dimension: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`first_copies` with ``reason``: why a row is unfit, null for a clean one."""
    marked = first_copies(rows, feed.row_id)
    reason = F.when(F.col("is_repeat"), "repeated").when(F.col(feed.date).isNull(), "no_date")
    if feed.key:
        reason = reason.when(F.col(feed.key).isNull(), "no_key")
    if dimension is None:
        return marked.withColumn("reason", reason).drop("is_repeat")
    unknown = written(orphan_keys(rows, dimension, feed.key, "id").select(F.col(feed.key).alias("_unknown")), "unknown-keys")
    flagged = marked.join(unknown, marked[feed.key] == unknown["_unknown"], "left")
    return flagged.withColumn("reason", reason.when(F.col("_unknown").isNotNull(), "unknown_key")).drop("is_repeat", "_unknown")


def publish_clean(store: SummaryStore, feed: Feed, rows: DataFrame, dimension: DataFrame | None = None) -> tuple[str, int, int, int]:
    """Replace the feed's clean table and its quarantine; returns its line of the report.

    Fails if the two do not add up to the feed. A repeated run leaves the same tables.
    """
    judged = with_reason(rows, feed, dimension)
    clean = TableSpec(f"clean_{feed.name}", rows.schema, key=(feed.row_id,))
    n_clean = store.replace(clean, judged.where(F.col("reason").isNull())).row_count
    store.publish(f"quarantined_{feed.name}", judged.where(F.col("reason").isNotNull()))
    n_quarantined = store.read(f"quarantined_{feed.name}").agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    n_read = rows.count()
    if n_read != n_clean + n_quarantined:
        raise RuntimeError(f"{feed.name}: {n_read} rows read, but {n_clean} clean and {n_quarantined} quarantined")
    return feed.name, n_read, n_clean, n_quarantined


def publish_clean_feeds(store: SummaryStore, tables: dict[str, DataFrame], feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Cleanse all feeds side by side; returns the published report, one row per feed."""
    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        lines = list(pool.map(lambda feed: publish_clean(store, feed, tables[feed.name], tables.get(feed.dimension)), feeds))
    store.replace(REPORT, store.spark.createDataFrame(lines, REPORT.struct))
    return store.read(REPORT.name)


def quarantine(store: SummaryStore, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """The quarantined rows of all feeds, counted per row id and reason."""
    return reduce(DataFrame.unionByName, [
        store.read(f"quarantined_{feed.name}").groupBy(F.lit(feed.name).alias("feed"), F.col(feed.row_id).alias("row_id"), "reason").agg(
            F.sum("n_rows").alias("n_rows")) for feed in feeds])


def clean_feeds_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the clean feeds; return the quarantine."""
    names = {name for feed in FEEDS for name in (feed.name, feed.dimension) if name}
    store = SummaryStore(spark, root or workspace(spark, "clean-feeds"))
    publish_clean_feeds(store, {name: read_table(spark, source_dir, name) for name in names})
    return quarantine(store)


def _quarantine_sql(feed: Feed) -> str:
    no_key = f"WHEN {feed.key} IS NULL THEN 'no_key'" if feed.key else ""
    unknown = f"WHEN {feed.key} NOT IN (SELECT id FROM {feed.dimension}) THEN 'unknown_key'" if feed.dimension else ""
    return f"""
SELECT '{feed.name}' AS feed, {feed.row_id} AS row_id, reason, COUNT(*)::BIGINT AS n_rows FROM (
    SELECT {feed.row_id}, CASE WHEN ROW_NUMBER() OVER (PARTITION BY {feed.row_id}) > 1 THEN 'repeated'
                               WHEN {feed.date} IS NULL THEN 'no_date' {no_key} {unknown} END AS reason FROM {feed.name}) r
WHERE reason IS NOT NULL GROUP BY ALL"""


#: The same result stated in SQL (DuckDB), used by the tests to check the job on whole tables.
QUARANTINE_SQL = " UNION ALL ".join(map(_quarantine_sql, FEEDS))
