"""Reports across feeds: quality of every column, delays, and one sheet per business day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from tallyhouse.functions import MONEY, utc_date
from tallyhouse.operators import without_copies
from tallyhouse.sources import read_table

#: The business date of each dated feed.
BUSINESS_DATE = {"product_sales": "sale_date", "transactions": "transaction_date", "shop_orders": "order_date", "daily_visits": "visit_date"}
#: All feeds, with the text that stands for a missing value in each, if any.
FEEDS = {"regions": None, "sales_reps": None, "products": None, "product_sales": None, "transactions": None, "shop_orders": None,
         "daily_visits": None, "trans": None, "principals": "\\N"}


#: A task folds about this many values at once, which bounds its memory.
VALUES_PER_TASK = 2_000_000


def column_quality(df: DataFrame, missing_text: str | None = None) -> DataFrame:
    """Per column: rows, missing values, different values as stored and folded, and untidy ones.

    Rows become (column, value) pairs, which are folded to their different
    values per task before they are shuffled, so a value that half of all rows
    share costs no more than a rare one. Large tables are first dealt out
    evenly, since a task holds all values of a column that never repeats.
    Folded values have no spaces at their ends and no upper case; untidy is
    text that is empty or has such spaces. Values other than text are compared
    as they are.
    """
    def value(field) -> F.Column:
        # The text of an instant can repeat when clocks are put back.
        return F.unix_micros(field.name) if isinstance(field.dataType, TimestampType) else F.col(f"`{field.name}`")

    fields = df.schema.fields
    tasks = -(-df.count() * len(fields) // VALUES_PER_TASK)
    if tasks > 1:
        df = df.withColumn("_row", F.monotonically_increasing_id()).repartition(tasks, "_row").drop("_row")
    pairs = F.array(*[F.struct(F.lit(i).alias("at"), value(f).cast("string").alias("value")) for i, f in enumerate(fields)])
    values = df.select(F.explode(pairs).alias("p")).groupBy("p.at", "p.value").agg(F.count(F.lit(1)).alias("n"))
    # Each column has its row even if the table has none.
    names = df.sparkSession.range(len(fields)).select(F.col("id").cast("int").alias("at"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"))
    is_text = F.array(*[F.lit(isinstance(f.dataType, StringType)) for f in fields])[F.col("at")]
    missing = F.col("value").isNull() | F.coalesce(F.col("value") == F.lit(missing_text), F.lit(False))
    untidy = is_text & ((F.col("value") == "") | F.col("value").startswith(" ") | F.col("value").endswith(" "))
    # Only text can fold, so other columns need no second look at each value.
    per_folded = values.unionByName(names).groupBy("at", missing.alias("missing"), F.when(~missing & is_text, F.lower(F.trim("value"))).alias("folded")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("values"), F.sum(F.when(untidy, F.col("n")).otherwise(0)).alias("untidy"))

    def present(c: str) -> F.Column:
        return F.sum(F.when(F.col("missing"), 0).otherwise(F.col(c)))

    measured = per_folded.groupBy("at").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("n_missing"), present("values").alias("n_distinct"),
        F.count(F.when(~F.col("missing"), 1)).alias("n_texts"), present("untidy").alias("n_untidy"))
    name = F.array(*[F.lit(f.name) for f in fields])[F.col("at")]
    return measured.select(name.alias("column_name"), "n_rows", "n_missing", "n_distinct",
                           F.when(is_text, F.col("n_texts")).otherwise(F.col("n_distinct")).alias("n_folded"), "n_untidy")


def delay_profile(df: DataFrame, date_col: str, loaded_col: str = "loaded_at") -> DataFrame:
    """How many days rows take to arrive: rows per delay, and the share that has arrived by then.

    The running sum is over one row per delay, not over the rows of the feed.
    """
    delay = F.datediff(utc_date(loaded_col), F.col(date_col)).alias("delay_days")
    counted = df.where(F.col(date_col).isNotNull()).groupBy(delay).agg(F.count(F.lit(1)).alias("n_rows"))
    whole = Window.partitionBy(F.lit(0))
    so_far = F.sum("n_rows").over(whole.orderBy("delay_days"))
    return counted.select("delay_days", "n_rows", (so_far / F.sum("n_rows").over(whole)).alias("share_loaded"))


def day_overview(orders: DataFrame, sales: DataFrame, transactions: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per business date found in any feed, with the figures of all of them.

    Each feed is summed per date by itself; the few rows that are left are
    lined up by one more aggregation. Orders and transactions loaded twice
    count once.
    """
    measures = {"orders": "bigint", "order_revenue": MONEY, "net_units": "bigint", "rep_sales": "bigint", "rep_amount": MONEY, "store_visitors": "bigint"}

    def per_day(df: DataFrame, date_col: str, **sums) -> DataFrame:
        summed = df.where(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("business_date")).agg(*[c.alias(name) for name, c in sums.items()])
        return summed.select("business_date", *[(F.col(m) if m in sums else F.lit(None)).cast(kind).alias(m) for m, kind in measures.items()])

    feeds = [
        per_day(without_copies(orders, ["order_id"]), "order_date", orders=F.count(F.lit(1)), order_revenue=F.sum("total_amount")),
        per_day(sales, "sale_date", net_units=F.sum(F.col("quantity").cast("bigint"))),
        per_day(without_copies(transactions, ["id"]), "transaction_date", rep_sales=F.count(F.lit(1)), rep_amount=F.sum("amount")),
        per_day(visits, "visit_date", store_visitors=F.sum(F.col("visitor_count").cast("bigint"))),
    ]
    days = reduce(DataFrame.unionByName, feeds).groupBy("business_date").agg(*[F.sum(m).cast(kind).alias(m) for m, kind in measures.items()])
    return days.fillna(0, ["orders", "rep_sales"])


# -- jobs over a folder of source tables ------------------------------------

def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every column of all feeds."""
    reports = [column_quality(read_table(spark, source_dir, feed), text).select(F.lit(feed).alias("feed"), "*") for feed, text in FEEDS.items()]
    return reduce(DataFrame.unionByName, reports)


def delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delays of all dated feeds."""
    profiles = [delay_profile(read_table(spark, source_dir, feed), day).select(F.lit(feed).alias("feed"), "*") for feed, day in BUSINESS_DATE.items()]
    return reduce(DataFrame.unionByName, profiles)


def day_overview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return day_overview(*[read_table(spark, source_dir, feed) for feed in ("shop_orders", "product_sales", "transactions", "daily_visits")])


# -- the same results stated in SQL (DuckDB, tables registered as views under their names) --
# Used by the tests to check the jobs above on whole tables.

DELAYS_SQL = "\nUNION ALL\n".join(f"""
SELECT feed, delay_days, n_rows, SUM(n_rows) OVER (ORDER BY delay_days) / SUM(n_rows) OVER () AS share_loaded
FROM (SELECT '{feed}' AS feed, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - {day} AS INTEGER) AS delay_days, COUNT(*)::BIGINT AS n_rows
      FROM {feed} WHERE {day} IS NOT NULL GROUP BY ALL) d""" for feed, day in BUSINESS_DATE.items())

DAY_OVERVIEW_SQL = """
WITH o AS (SELECT order_date AS d, COUNT(*) AS orders, SUM(total_amount) AS order_revenue FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY ALL),
s AS (SELECT sale_date AS d, SUM(quantity) AS net_units FROM product_sales GROUP BY ALL),
t AS (SELECT transaction_date AS d, COUNT(*) AS rep_sales, SUM(amount) AS rep_amount FROM (SELECT DISTINCT * FROM transactions) GROUP BY ALL),
v AS (SELECT visit_date AS d, SUM(visitor_count) AS store_visitors FROM daily_visits GROUP BY ALL),
days AS (SELECT d FROM o UNION SELECT d FROM s UNION SELECT d FROM t UNION SELECT d FROM v)
SELECT days.d AS business_date, COALESCE(orders, 0)::BIGINT AS orders, CAST(order_revenue AS DECIMAL(18,2)) AS order_revenue,
       net_units::BIGINT AS net_units, COALESCE(rep_sales, 0)::BIGINT AS rep_sales, CAST(rep_amount AS DECIMAL(18,2)) AS rep_amount,
       store_visitors::BIGINT AS store_visitors
FROM days LEFT JOIN o ON o.d = days.d LEFT JOIN s ON s.d = days.d LEFT JOIN t ON t.d = days.d LEFT JOIN v ON v.d = days.d
WHERE days.d IS NOT NULL
"""


def quality_sql(columns: dict[str, dict[str, bool]]) -> str:
    """The quality report for the given columns of each feed; the flag tells whether a column is text."""
    parts = []
    for feed, of_feed in columns.items():
        for c, is_text in of_feed.items():
            here = f"{c} IS NOT NULL" + (f" AND CAST({c} AS VARCHAR) <> '{FEEDS[feed]}'" if FEEDS[feed] else "")
            folded = f"lower(trim({c}, ' '))" if is_text else c
            untidy = f"COUNT(*) FILTER ({here} AND ({c} = '' OR {c} LIKE ' %' OR {c} LIKE '% '))" if is_text else "0"
            parts.append(f"SELECT '{feed}' AS feed, '{c}' AS column_name, COUNT(*)::BIGINT AS n_rows, COUNT(*) FILTER (NOT ({here}))::BIGINT AS n_missing, "
                         f"COUNT(DISTINCT {c}) FILTER ({here})::BIGINT AS n_distinct, COUNT(DISTINCT {folded}) FILTER ({here})::BIGINT AS n_folded, "
                         f"{untidy}::BIGINT AS n_untidy FROM {feed}")
    return "\nUNION ALL\n".join(parts)


QUALITY_SQL = quality_sql({
    "regions": {"id": False, "name": True},
    "sales_reps": {"id": False, "name": True, "region_id": False},
    "products": {"id": False, "name": True, "price": False},
    "product_sales": dict.fromkeys(["id", "product_id", "quantity", "sale_date", "loaded_at"], False),
    "transactions": dict.fromkeys(["id", "sales_rep_id", "amount", "transaction_date", "loaded_at"], False),
    "shop_orders": {"order_id": False, "order_date": False, "total_amount": False, "channel": True, "loaded_at": False},
    "daily_visits": dict.fromkeys(["visit_id", "store_id", "visit_date", "visitor_count", "loaded_at"], False),
    "trans": {"trans_id": False, "account_id": False, "trans_date": False, "kind": True, "amount": False, "balance": False},
    "principals": {"title_id": True, "ordering": False, "person_id": True, "category": True, "job": True, "characters": True},
})
