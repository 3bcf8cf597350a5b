"""Command line: run a job for a run date (or a range of them), as a scheduler would.

    python -m tallyhouse.cli orders-summary --source /data/raw --store /data/summaries --ds 2023-05-04
    python -m tallyhouse.cli orders-summary --source /data/raw --store /data/summaries --first 2023-04-28 --last 2023-05-04
    python -m tallyhouse.cli store-visits-snapshot --source /data/raw --store /data/summaries --ds 2023-05-04
    python -m tallyhouse.cli close-month --source /data/raw --store /data/summaries --ds 2023-04-01
    python -m tallyhouse.cli clean-feeds --source /data/raw --store /data/clean
    python -m tallyhouse.cli replay-orders --source /data/raw --first 2022-05-01 --last 2023-06-30 --out /data/x
    python -m tallyhouse.cli stream-orders --source '/data/incoming/orders/*.parquet' --store /data/summaries

``--source`` is a folder holding one ``<table>.parquet`` per table (for the
stream jobs: the folder or glob where files arrive); ``--store`` is the
summary store's root (shared storage). A run date already applied is
skipped, so a scheduler may retry freely, and a range catches up missed
days in order. A stream job processes the files that arrived since its last
start and stops.
"""

from __future__ import annotations

import argparse
import sys

from tallyhouse.catalog import SummaryStore
from tallyhouse.functions import as_date, run_dates
from tallyhouse.plans import accounts, cleansing, closing, nightly, occupations, orders, product_sales, rep_sales, store_visits
from tallyhouse.session import build_session
from tallyhouse.sources import read_table


def _dates(args) -> list:
    if args.ds:
        return [as_date(args.ds)]
    if args.first and args.last:
        return run_dates(args.first, args.last)
    raise SystemExit("give --ds, or --first and --last")


def _daily(args, spark) -> None:
    if args.job == "rep-report":
        # An all-time report: no run date.
        store = SummaryStore(spark, args.store)
        rep_sales.publish_rep_report(store, read_table(spark, args.source, "transactions"),
                                     read_table(spark, args.source, "sales_reps"),
                                     read_table(spark, args.source, "regions"), refresh=args.refresh)
        return
    for ds in _dates(args):
        _daily_run(args, spark, ds)


def _daily_run(args, spark, ds) -> None:
    store = SummaryStore(spark, args.store)

    def t(name):
        return read_table(spark, args.source, name)

    if args.job == "orders-summary":
        orders.run_daily_summary(store, t("shop_orders"), ds, args.window)
    elif args.job == "product-sales-summary":
        product_sales.run_daily_summary(store, t("product_sales"), t("products"), ds, args.window)
    elif args.job == "rep-region-summary":
        rep_sales.run_daily_summary(store, t("transactions"), t("sales_reps"), t("regions"), ds, args.window)
    elif args.job == "store-visits-snapshot":
        store_visits.run_snapshot(store, t("daily_visits"), ds)
    elif args.job == "nightly":
        nightly.run_night(store, {name: t(name) for name in nightly.FACTS}, ds)
    elif args.job == "close-month":
        closing.close_month(store, {name: t(name) for name in closing.FEEDS}, ds)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument("job", choices=["orders-summary", "product-sales-summary", "rep-region-summary",
                                        "store-visits-snapshot", "nightly", "close-month", "clean-feeds", "rep-report", "replay-orders", "reconcile-accounts",
                                        "account-summary-csv", "top-occupations", "check-key", "check-reference",
                                        *STREAMS])
    parser.add_argument("--source", required=True, help="folder of <table>.parquet files, or a CSV feed")
    parser.add_argument("--target", help="reconcile-accounts: JDBC URL of the database to update (--source: of the one with the movements)")
    parser.add_argument("--store", help="summary store root (shared storage)")
    parser.add_argument("--ds", help="run date, YYYY-MM-DD")
    parser.add_argument("--window", default="closed", choices=["closed", "disjoint"])
    parser.add_argument("--refresh", action="store_true", help="rep-report: replace instead of create once")
    parser.add_argument("--first")
    parser.add_argument("--last")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--dims", help="stream jobs: folder of the dimension tables (products, sales_reps, regions)")
    parser.add_argument("--max-files", type=int, help="stream jobs: files per micro-batch")
    parser.add_argument("--table", help="checks: the table to check")
    parser.add_argument("--key", help="checks: key column(s) of --table, or its referencing column(s), comma separated")
    parser.add_argument("--parent", help="check-reference: the referenced table")
    parser.add_argument("--parent-key", help="check-reference: its key column")
    args = parser.parse_args(argv)
    spark = build_session(f"tallyhouse-{args.job}")
    if args.job in ("orders-summary", "product-sales-summary", "rep-region-summary", "store-visits-snapshot",
                    "nightly", "close-month", "rep-report"):
        _daily(args, spark)
    elif args.job == "clean-feeds":
        names = {name for feed in cleansing.FEEDS for name in (feed.name, feed.dimension) if name}
        cleansing.publish_clean_feeds(SummaryStore(spark, args.store), {name: read_table(spark, args.source, name) for name in names})
    elif args.job == "replay-orders":
        out = orders.replayed_summary(read_table(spark, args.source, "shop_orders"), args.first, args.last)
        out.write.mode("errorifexists").parquet(args.out)
    elif args.job == "reconcile-accounts":
        changes = accounts.reconcile_in_database(spark, args.source, args.target)
        if args.out:
            changes.write.mode("errorifexists").parquet(args.out)
    elif args.job == "account-summary-csv":
        accounts.csv_handoff(SummaryStore(spark, args.store), read_table(spark, args.source, "trans"), args.out)
    elif args.job == "top-occupations":
        occupations.top_occupations_report(spark, args.source, args.out)
    elif args.job in STREAMS:
        _stream(args, spark)
    elif args.job in ("check-key", "check-reference"):
        return _check(args, spark)
    return 0


def _check(args, spark) -> int:
    """Write the violations to ``--out`` (if given); exit status 1 when there are any."""
    from tallyhouse.operators import key_violations, orphans

    table = read_table(spark, args.source, args.table)
    keys = args.key.split(",")
    if args.job == "check-key":
        bad = key_violations(table, keys)
    else:
        bad = orphans(table, read_table(spark, args.source, args.parent), keys, args.parent_key.split(","))
    if args.out:
        bad.write.mode("errorifexists").parquet(args.out)
        found = spark.read.parquet(args.out).limit(1).count()
    else:
        found = bad.limit(1).count()
    print(f"{args.job} {args.table}: {'violations found' if found else 'ok'}")
    return 1 if found else 0


STREAMS = ["stream-orders", "stream-product-sales", "stream-rep-region", "stream-accounts", "stream-store-visits",
           "stream-store-day-visits"]


def _stream(args, spark) -> None:
    from tallyhouse.streaming import jobs

    schema = spark.read.parquet(args.source).schema
    if args.job == "stream-orders":
        jobs.orders_daily_summary(spark, args.source, schema, args.store, args.max_files)
    elif args.job == "stream-product-sales":
        jobs.product_sales_summary(spark, args.source, schema, read_table(spark, args.dims, "products"), args.store,
                                   args.max_files)
    elif args.job == "stream-rep-region":
        jobs.rep_region_sales_summary(spark, args.source, schema, read_table(spark, args.dims, "sales_reps"),
                                      read_table(spark, args.dims, "regions"), args.store, args.max_files)
    elif args.job == "stream-accounts":
        jobs.account_totals(spark, args.source, schema, args.store, args.max_files)
    elif args.job == "stream-store-visits":
        jobs.store_visits_summary(spark, args.source, schema, args.store, args.max_files)
    elif args.job == "stream-store-day-visits":
        jobs.store_day_visits(spark, args.source, schema, args.store, args.max_files)


if __name__ == "__main__":
    sys.exit(main())
