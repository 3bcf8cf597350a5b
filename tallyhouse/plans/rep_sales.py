"""Sales per rep and region: the daily rep/region summary, the all-time rep
report, and the checks on reps, regions and transactions.

Transactions reach a region through their rep: ``transactions.sales_rep_id
-> sales_reps.id -> sales_reps.region_id -> regions.id``. Both joins are
inner, so transactions with a null or unknown rep, and reps with a null or
unknown region, drop out; ``regions`` has no declared key, and an id listed
twice doubles the rows that join to it.

Every job aggregates the transactions per rep *before* joining: the join then
sees one row per rep (or per rep and run) instead of every transaction, and
the busiest rep, with about 8% of all rows, is folded map-side by the partial
aggregate instead of skewing a join. Counts and sums distribute over the
joins (a doubled region doubles both), so the result is the same as joining
first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import SummaryStore, TableSpec
from tallyhouse.functions import MONEY, in_window, run_dates
from tallyhouse.operators import (
    first_null_run,
    fold_runs,
    key_violations,
    key_violations_with_copies,
    orphan_keys,
    orphans,
    rows,
    run_deltas,
    sum_of,
    summarize,
    top_k,
    without_copies,
)
from tallyhouse.operators.checks import rows_with_key_violations
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.replay import RUN
from tallyhouse.operators.sketches import count_min
from tallyhouse.plans.orders import FIRST_RUN, LAST_RUN, SPAN_END, SPAN_START
from tallyhouse.session import workspace
from tallyhouse.sources import read_table

SALES_SUMMARY = TableSpec(
    "sales_summary",
    "sales_rep_id bigint, region_id bigint, num_transactions bigint, total_amount decimal(18,2)",
    key=("sales_rep_id", "region_id"),
)

REP_REPORT = TableSpec(
    "sales_reps_final",
    "sales_rep_id bigint, name string, country string, total_sales decimal(18,2), no_transactions bigint",
)

#: Per-rep totals keyed by sales_rep_id, where a null rep is one more key value.
REP_TOTALS = TableSpec("rep_totals", "sales_rep_id bigint, n bigint, total decimal(18,2)", key=("sales_rep_id",),
                       null_key=True)


def _tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, source_dir, "transactions"), read_table(spark, source_dir, "sales_reps"),
            read_table(spark, source_dir, "regions"))


def through_regions(per_rep: DataFrame, reps: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach ``region_id`` (and ``country``) to per-rep rows through the rep -> region chain.

    Inner joins: reps without a region row drop out, and a region id listed
    twice yields two rows per rep.
    """
    with_region = lookup(per_rep, reps, "sales_rep_id", "id", {"region_id": "region_id"})
    return lookup(with_region, regions, "region_id", "id", {"country": "name"})


def _per_rep_region(per_rep: DataFrame, reps: DataFrame, regions: DataFrame, extra_keys=()) -> DataFrame:
    """Sum per-rep partial counts and sums to (sales_rep_id, region_id)."""
    joined = through_regions(per_rep, reps, regions)
    return summarize(joined, ["sales_rep_id", "region_id", *extra_keys], {
        "num_transactions": F.sum("num_transactions"),
        "total_amount": F.sum("total_amount").cast(MONEY),
    })


def window_delta(transactions: DataFrame, reps: DataFrame, regions: DataFrame, ds,
                 window: str = "closed") -> DataFrame:
    """One run's count and amount per (rep, region) over its window."""
    picked = transactions.where(in_window("transaction_date", ds, window=window))
    per_rep = summarize(picked.where(F.col("sales_rep_id").isNotNull()), ["sales_rep_id"], {
        "num_transactions": F.count("id"),
        "total_amount": F.sum("amount"),
    })
    return _per_rep_region(per_rep, reps, regions)


def run_daily_summary(store: SummaryStore, transactions: DataFrame, reps: DataFrame, regions: DataFrame, ds,
                      window: str = "closed") -> bool:
    """Daily job for run date ``ds``: add its window into ``sales_summary`` (once per run date)."""
    return store.add(SALES_SUMMARY, window_delta(transactions, reps, regions, ds, window), batch_id=str(ds))


def rep_region_totals(transactions: DataFrame, reps: DataFrame, regions: DataFrame) -> DataFrame:
    """Full rebuild over all history: count and amount per (rep, region)."""
    per_rep = summarize(transactions.where(F.col("sales_rep_id").isNotNull()), ["sales_rep_id"], {
        "num_transactions": F.count(F.lit(1)),
        "total_amount": F.sum("amount"),
    })
    return _per_rep_region(per_rep, reps, regions)


def deduplicated_totals(transactions: DataFrame, reps: DataFrame, regions: DataFrame) -> DataFrame:
    """Count and amount per (rep, region) over all history, each repeated load counted once."""
    return rep_region_totals(without_copies(transactions, ["id"]), reps, regions)


def region_totals(transactions: DataFrame, reps: DataFrame, regions: DataFrame) -> DataFrame:
    """All-time sales per region row (region_id, name as stored)."""
    per_rep = summarize(transactions.where(F.col("sales_rep_id").isNotNull()), ["sales_rep_id"], {
        "num_transactions": F.count(F.lit(1)),
        "n_amounts": F.count("amount"),
        "total_amount": F.sum("amount"),
    })
    joined = through_regions(per_rep, reps, regions)
    return summarize(joined, ["region_id", "country"], {
        "num_transactions": F.sum("num_transactions"),
        "n_amounts": F.sum("n_amounts"),
        "total_amount": F.sum("total_amount").cast(MONEY),
        "n_reps": F.countDistinct("sales_rep_id"),
    })


def _run_deltas(transactions: DataFrame, reps: DataFrame, regions: DataFrame, first_ds, last_ds,
                window: str) -> DataFrame:
    measures = {"num_transactions": rows(), "total_amount": sum_of("amount")}
    per_rep = run_deltas(transactions.where(F.col("sales_rep_id").isNotNull()), "transaction_date",
                         ["sales_rep_id"], measures, first_ds, last_ds, window)
    joined = through_regions(per_rep, reps, regions)
    return summarize(joined, ["sales_rep_id", "region_id", RUN], {
        "num_transactions": F.sum("num_transactions"),
        "total_amount": F.sum("total_amount"),
        "_total_amount_n": F.sum("_total_amount_n"),
    })


def replayed_summary(transactions: DataFrame, reps: DataFrame, regions: DataFrame, first_ds, last_ds,
                     window: str = "closed") -> DataFrame:
    """The summary daily runs ``first_ds .. last_ds`` leave, in one job."""
    deltas = _run_deltas(transactions, reps, regions, first_ds, last_ds, window)
    out = fold_runs(deltas, ["sales_rep_id", "region_id"],
                    {"num_transactions": rows(), "total_amount": sum_of("amount")})
    return out.select("sales_rep_id", "region_id", "num_transactions",
                      F.col("total_amount").cast(MONEY).alias("total_amount"))


def null_wipes(transactions: DataFrame, reps: DataFrame, regions: DataFrame, first_ds, last_ds,
               window: str = "closed") -> DataFrame:
    """Keys whose total the daily runs wiped to null, the first run that did it, and the final count."""
    deltas = _run_deltas(transactions, reps, regions, first_ds, last_ds, window)
    keys = ["sales_rep_id", "region_id"]
    wiped = first_null_run(deltas, keys, "total_amount")
    counts = deltas.groupBy(*keys).agg(F.sum("num_transactions").alias("num_transactions"))
    return wiped.join(counts, keys, "inner").select(*keys, "wiped_on", "num_transactions")


def rep_report(transactions: DataFrame, reps: DataFrame, regions: DataFrame) -> DataFrame:
    """All-time report per rep: name, region name as ``country``, total and count of amounts."""
    totals = summarize(transactions.where(F.col("sales_rep_id").isNotNull()), ["sales_rep_id"], {
        "total_sales": F.sum("amount").cast(MONEY),
        "no_transactions": F.count("amount"),
    })
    named = lookup(totals, reps, "sales_rep_id", "id", {"name": "name", "region_id": "region_id"})
    return lookup(named, regions, "region_id", "id", {"country": "name"}).select(
        "sales_rep_id", "name", "country", "total_sales", "no_transactions")


def region_months(transactions: DataFrame, reps: DataFrame, regions: DataFrame) -> DataFrame:
    """Sales of each region and calendar month, with refunds, the best rep and the month before.

    No sale is lost: those without a known rep and region form the region
    null. Transactions loaded twice count once. Facts are folded per rep and
    month first, so the lookups see reps, and each rep's region once.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    sales = without_copies(transactions, ["id"]).where(F.col("transaction_date").isNotNull())
    per_rep = sales.groupBy("sales_rep_id", month).agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("total_amount"),
        F.sum(F.when(F.col("amount") < 0, -F.col("amount"))).alias("refunds"))
    known = reps.join(regions.select(F.col("id").alias("region_id")), "region_id", "left_semi").select(F.col("id").alias("sales_rep_id"), "region_id")
    best = F.min(F.when(F.col("sales_rep_id").isNotNull() & F.col("total_amount").isNotNull(),
                        F.struct((-F.col("total_amount")).alias("behind"), "sales_rep_id", "total_amount")))
    per_region = per_rep.join(known, "sales_rep_id", "left").groupBy("region_id", "month").agg(
        F.sum("n_sales").alias("n_sales"), F.sum("total_amount").cast(MONEY).alias("total_amount"),
        F.coalesce(F.sum("refunds"), F.lit(0)).cast(MONEY).alias("refunds"),
        F.count("sales_rep_id").alias("n_reps"), best.alias("best"))  # a rep has one row per month here
    by_month = Window.partitionBy("region_id").orderBy("month")
    previous = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag("total_amount").over(by_month))
    return per_region.select("region_id", "month", "n_sales", "total_amount", "refunds", "n_reps", F.col("best.sales_rep_id").alias("best_rep"),
                             F.col("best.total_amount").cast(MONEY).alias("best_rep_amount"), previous.alias("previous_amount"))


def publish_rep_report(store: SummaryStore, transactions: DataFrame, reps: DataFrame, regions: DataFrame,
                       refresh: bool = False) -> bool:
    """Store the report as ``sales_reps_final``.

    By default the table is created once and then left as it is, as a
    create-if-absent job does (later runs do not update it). With ``refresh``
    every run replaces it in full, atomically.
    """
    report = rep_report(transactions, reps, regions)
    return store.create_as(REP_REPORT.name, report, REP_REPORT, if_exists="replace" if refresh else "ignore")


def top_reps(report: DataFrame, k: int = 10) -> DataFrame:
    """The k report rows with the largest non-null total sales."""
    ranked = report.where(F.col("total_sales").isNotNull())
    order = [F.col("total_sales").desc(), F.col("sales_rep_id").asc(), F.col("country").asc_nulls_last()]
    return top_k(ranked, order, k).select("rank", "sales_rep_id", "name", "country", "total_sales",
                                          "no_transactions")


def report_dropouts(transactions: DataFrame, reps: DataFrame, regions: DataFrame) -> DataFrame:
    """Reps missing from the report, with why: ``no_region`` first, else ``no_transactions``."""
    per_rep = summarize(transactions.where(F.col("sales_rep_id").isNotNull()), ["sales_rep_id"],
                        {"n_transactions": F.count(F.lit(1))})
    region_ids = regions.select(F.col("id").alias("_region")).distinct().withColumn("_has_region", F.lit(True))
    flagged = (reps.select("id", "name", "region_id")
               .join(region_ids, F.col("region_id") == region_ids["_region"], "left")
               .join(per_rep, F.col("id") == per_rep["sales_rep_id"], "left"))
    reason = (F.when(F.col("_has_region").isNull(), F.lit("no_region"))
              .when(F.col("n_transactions").isNull(), F.lit("no_transactions")))
    return flagged.select("id", "name", "region_id", reason.alias("reason"),
                          F.coalesce(F.col("n_transactions"), F.lit(0)).alias("n_transactions")
                          ).where(F.col("reason").isNotNull())


def rep_totals(transactions: DataFrame) -> DataFrame:
    """Per sales_rep_id (null is a key value): rows and sum of amount."""
    return summarize(transactions, ["sales_rep_id"], {"n": F.count(F.lit(1)), "total": F.sum("amount").cast(MONEY)})


def merge_rep_totals(store: SummaryStore, delta: DataFrame, batch_id: str | None = None) -> bool:
    """Additive upsert of per-rep totals into the stored ``rep_totals`` table, published atomically."""
    return store.add(REP_TOTALS, delta, batch_id=batch_id)


def rep_orphan_counts(transactions: DataFrame, reps: DataFrame) -> DataFrame:
    """Per non-null sales_rep_id naming no rep: rows and how many of them lack an amount."""
    dangling = orphan_keys(transactions, reps, "sales_rep_id", "id")
    per_rep = summarize(transactions.where(F.col("sales_rep_id").isNotNull()), ["sales_rep_id"], {
        "n_rows": F.count(F.lit(1)),
        "n_null_amounts": F.count(F.when(F.col("amount").isNull(), 1)),
    })
    return per_rep.join(dangling, "sales_rep_id", "left_semi")


# -- jobs over a folder of source tables ------------------------------------

def window_delta_job(spark: SparkSession, source_dir: str, ds=LAST_RUN) -> DataFrame:
    return window_delta(*_tables(spark, source_dir), ds)


def daily_summary_job(spark: SparkSession, source_dir: str, first_ds=FIRST_RUN, last_ds=LAST_RUN,
                      window: str = "closed", root: str | None = None) -> DataFrame:
    """Run the daily job for each run date in order, from an empty summary; return the summary."""
    store = SummaryStore(spark, root or workspace(spark, "sales_summary"))
    tables = _tables(spark, source_dir)
    for ds in run_dates(first_ds, last_ds):
        run_daily_summary(store, *tables, ds, window=window)
    return store.read(SALES_SUMMARY.name)


def daily_summary_disjoint_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_summary_job(spark, source_dir, window="disjoint")


def rep_region_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep_region_totals(*_tables(spark, source_dir))


def deduplicated_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deduplicated_totals(*_tables(spark, source_dir))


def region_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_totals(*_tables(spark, source_dir))


def replay_job(spark: SparkSession, source_dir: str, first_ds=SPAN_START, last_ds=SPAN_END) -> DataFrame:
    return replayed_summary(*_tables(spark, source_dir), first_ds, last_ds)


def null_wipes_job(spark: SparkSession, source_dir: str, first_ds=FIRST_RUN, last_ds=LAST_RUN) -> DataFrame:
    return null_wipes(*_tables(spark, source_dir), first_ds, last_ds)


def rep_report_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Create the report once (a second run leaves it as it was); return the stored report."""
    store = SummaryStore(spark, root or workspace(spark, "sales_reps_final"))
    publish_rep_report(store, *_tables(spark, source_dir))
    return store.read(REP_REPORT.name)


def rep_report_refresh_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the report on every run, replacing the stored one in full."""
    store = SummaryStore(spark, root or workspace(spark, "sales_reps_final"))
    publish_rep_report(store, *_tables(spark, source_dir), refresh=True)
    return store.read(REP_REPORT.name)


def top_reps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_reps(rep_report(*_tables(spark, source_dir)))


def report_dropouts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_dropouts(*_tables(spark, source_dir))


def transactions_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    transactions, _, _ = _tables(spark, source_dir)
    return key_violations_with_copies(transactions, ["id"])


def approx_transaction_counts_job(spark: SparkSession, source_dir: str, eps: float = 1e-4) -> DataFrame:
    """Estimated transactions per sales_rep_id (null included) from a count-min sketch; never below the truth."""
    transactions, _, _ = _tables(spark, source_dir)
    return count_min(transactions, "sales_rep_id", eps=eps, estimate_name="est_rows")


def rep_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    transactions, reps, _ = _tables(spark, source_dir)
    return rep_orphan_counts(transactions, reps)


def region_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, reps, regions = _tables(spark, source_dir)
    return orphans(reps.select("id", "name", "region_id"), regions, "region_id", "id")


def regions_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region rows whose id is listed more than once (or is null), with that id's row count."""
    _, _, regions = _tables(spark, source_dir)
    return rows_with_key_violations(regions, ["id"]).select("id", "name", "n_rows")


def region_months_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_months(*_tables(spark, source_dir))


# -- the same results stated in SQL (DuckDB, tables registered as views under their names) --
# Used by the tests to check the jobs above on whole tables.

_JOINED_SQL = """joined AS (
    SELECT t.id, t.sales_rep_id, g.id AS region_id, g.name AS country, t.amount, t.transaction_date
    FROM transactions t JOIN sales_reps p ON t.sales_rep_id = p.id JOIN regions g ON p.region_id = g.id)"""

WINDOW_DELTA_SQL = """
WITH """ + _JOINED_SQL + """
SELECT sales_rep_id, region_id, COUNT(*)::BIGINT AS num_transactions,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount
FROM joined WHERE transaction_date BETWEEN DATE '2023-05-03' AND DATE '2023-05-04'
GROUP BY sales_rep_id, region_id
"""

_PER_RUN_SQL = """
WITH runs AS (
    SELECT CAST(r.range AS DATE) AS ds
    FROM range(TIMESTAMP '{first}', TIMESTAMP '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r),
""" + _JOINED_SQL + """,
per_run AS (
    SELECT j.sales_rep_id, j.region_id, r.ds, COUNT(j.id) AS n, SUM(j.amount) AS s
    FROM joined j JOIN runs r ON j.transaction_date {window}
    GROUP BY j.sales_rep_id, j.region_id, r.ds)
"""

RUNS_SUMMARY_SQL = _PER_RUN_SQL + """
SELECT sales_rep_id, region_id, SUM(n)::BIGINT AS num_transactions,
       CAST(CASE WHEN COUNT(s) = COUNT(*) THEN SUM(s) END AS DECIMAL(18,2)) AS total_amount
FROM per_run GROUP BY sales_rep_id, region_id
"""

DAILY_SUMMARY_SQL = RUNS_SUMMARY_SQL.format(first="2023-04-28", last="2023-05-04", window="BETWEEN r.ds - 1 AND r.ds")
DAILY_SUMMARY_DISJOINT_SQL = RUNS_SUMMARY_SQL.format(first="2023-04-28", last="2023-05-04", window="= r.ds")
REPLAY_SQL = RUNS_SUMMARY_SQL.format(first="2022-05-01", last="2023-06-30", window="BETWEEN r.ds - 1 AND r.ds")

NULL_WIPES_SQL = _PER_RUN_SQL.format(first="2023-04-28", last="2023-05-04", window="BETWEEN r.ds - 1 AND r.ds") + """
SELECT sales_rep_id, region_id, MIN(CASE WHEN s IS NULL THEN ds END) AS wiped_on,
       SUM(n)::BIGINT AS num_transactions
FROM per_run GROUP BY sales_rep_id, region_id HAVING COUNT(s) < COUNT(*)
"""

REP_REGION_TOTALS_SQL = """
WITH """ + _JOINED_SQL + """
SELECT sales_rep_id, region_id, COUNT(*)::BIGINT AS num_transactions,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount
FROM joined GROUP BY sales_rep_id, region_id
"""

REGION_TOTALS_SQL = """
WITH """ + _JOINED_SQL + """
SELECT region_id, country, COUNT(*)::BIGINT AS num_transactions, COUNT(amount)::BIGINT AS n_amounts,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount, COUNT(DISTINCT sales_rep_id)::BIGINT AS n_reps
FROM joined GROUP BY region_id, country
"""

REP_REPORT_SQL = """
WITH totals AS (
    SELECT sales_rep_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_sales, COUNT(amount)::BIGINT AS no_transactions
    FROM transactions GROUP BY sales_rep_id)
SELECT t.sales_rep_id, p.name, g.name AS country, t.total_sales, t.no_transactions
FROM sales_reps p JOIN regions g ON p.region_id = g.id JOIN totals t ON t.sales_rep_id = p.id
"""

TOP_REPS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC, sales_rep_id, country NULLS LAST) AS INTEGER) AS rank, *
FROM (""" + REP_REPORT_SQL + """) r
WHERE total_sales IS NOT NULL
ORDER BY total_sales DESC, sales_rep_id, country NULLS LAST LIMIT 10
"""

REPORT_DROPOUTS_SQL = """
WITH n AS (SELECT sales_rep_id, COUNT(*) AS c FROM transactions GROUP BY sales_rep_id)
SELECT p.id, p.name, p.region_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM regions g WHERE g.id = p.region_id) THEN 'no_region'
            ELSE 'no_transactions' END AS reason,
       COALESCE(n.c, 0)::BIGINT AS n_transactions
FROM sales_reps p LEFT JOIN n ON n.sales_rep_id = p.id
WHERE NOT EXISTS (SELECT 1 FROM regions g WHERE g.id = p.region_id) OR n.c IS NULL
"""

TRANSACTIONS_KEY_VIOLATIONS_SQL = """
SELECT id, COUNT(*)::BIGINT AS n_rows,
       COUNT(DISTINCT (id, sales_rep_id, amount, transaction_date, loaded_at))::BIGINT AS n_distinct_rows
FROM transactions GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
"""

REP_ORPHANS_SQL = """
SELECT sales_rep_id, COUNT(*)::BIGINT AS n_rows, COUNT(*) FILTER (WHERE amount IS NULL)::BIGINT AS n_null_amounts
FROM transactions t
WHERE sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_reps p WHERE p.id = t.sales_rep_id)
GROUP BY sales_rep_id
"""

REGION_ORPHANS_SQL = """
SELECT id, name, region_id FROM sales_reps p
WHERE region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM regions g WHERE g.id = p.region_id)
"""

REGIONS_KEY_VIOLATIONS_SQL = """
SELECT id, name, COUNT(*) OVER (PARTITION BY id)::BIGINT AS n_rows FROM regions
QUALIFY COUNT(*) OVER (PARTITION BY id) > 1 OR id IS NULL
"""

DEDUPLICATED_TOTALS_SQL = """
WITH once AS (SELECT DISTINCT * FROM transactions)
SELECT t.sales_rep_id, g.id AS region_id, COUNT(*)::BIGINT AS num_transactions,
       CAST(SUM(t.amount) AS DECIMAL(18,2)) AS total_amount
FROM once t JOIN sales_reps p ON t.sales_rep_id = p.id JOIN regions g ON p.region_id = g.id
GROUP BY t.sales_rep_id, g.id
"""

REGION_MONTHS_SQL = """
WITH sales AS (
    SELECT DISTINCT id, sales_rep_id, amount, date_trunc('month', transaction_date)::DATE AS month
    FROM transactions WHERE transaction_date IS NOT NULL),
placed AS (
    SELECT s.*, r.region_id FROM sales s
    LEFT JOIN (SELECT id, region_id FROM sales_reps WHERE region_id IN (SELECT id FROM regions)) r ON r.id = s.sales_rep_id),
per_rep AS (
    SELECT region_id, month, sales_rep_id, SUM(amount) AS amount FROM placed
    WHERE sales_rep_id IS NOT NULL GROUP BY ALL HAVING SUM(amount) IS NOT NULL),
best AS (
    SELECT * FROM per_rep QUALIFY ROW_NUMBER() OVER (PARTITION BY region_id, month ORDER BY amount DESC, sales_rep_id) = 1),
totals AS (
    SELECT region_id, month, COUNT(*)::BIGINT AS n_sales, SUM(amount) AS total_amount,
           COALESCE(-SUM(amount) FILTER (amount < 0), 0) AS refunds, COUNT(DISTINCT sales_rep_id)::BIGINT AS n_reps
    FROM placed GROUP BY region_id, month)
SELECT t.region_id, t.month, t.n_sales, CAST(t.total_amount AS DECIMAL(18,2)) AS total_amount, CAST(t.refunds AS DECIMAL(18,2)) AS refunds,
       t.n_reps, b.sales_rep_id AS best_rep, CAST(b.amount AS DECIMAL(18,2)) AS best_rep_amount, CAST(p.total_amount AS DECIMAL(18,2)) AS previous_amount
FROM totals t
LEFT JOIN best b ON b.region_id IS NOT DISTINCT FROM t.region_id AND b.month = t.month
LEFT JOIN totals p ON p.region_id IS NOT DISTINCT FROM t.region_id AND p.month = t.month - INTERVAL 1 MONTH
"""
