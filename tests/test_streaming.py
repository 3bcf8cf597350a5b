"""File-stream maintenance: restarts and batch sizes do not change the result."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyhouse.session import workspace
from tallyhouse.streaming import jobs

SCHEMA = "order_id bigint, order_date date, total_amount decimal(18,2), channel string, loaded_at timestamp"


def _orders(spark, lo, hi):
    rows = [(i, dt.date(2023, 5, 1) + dt.timedelta(days=i % 3), None if i % 5 == 0 else D(f"{i}.10"), "web",
             dt.datetime(2023, 5, 1)) for i in range(lo, hi)]
    return spark.createDataFrame(rows, SCHEMA)


def test_restart_counts_every_row_once(spark):
    root = workspace(spark, "stream")
    source = f"{root}/in"
    for i, (lo, hi) in enumerate([(0, 30), (30, 60)]):
        _orders(spark, lo, hi).coalesce(1).write.parquet(f"{source}/c{i}")
    schema = _orders(spark, 0, 1).schema
    jobs.orders_daily_summary(spark, f"{source}/*/*.parquet", schema, f"{root}/state", 1)
    for i, (lo, hi) in enumerate([(60, 90)], start=2):
        _orders(spark, lo, hi).coalesce(1).write.parquet(f"{source}/c{i}")
    got = jobs.orders_daily_summary(spark, f"{source}/*/*.parquet", schema, f"{root}/state", 1)
    # Running again with nothing new changes nothing.
    again = jobs.orders_daily_summary(spark, f"{source}/*/*.parquet", schema, f"{root}/state", 1)
    everything = _orders(spark, 0, 90)
    want = everything.groupBy(F.col("order_date").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").cast("decimal(18,2)").alias("total_revenue"))
    assert sorted(got.collect()) == sorted(want.collect()) == sorted(again.collect())


def test_batch_size_does_not_matter(spark):
    root = workspace(spark, "stream")
    source = f"{root}/in"
    for i in range(4):
        _orders(spark, i * 10, i * 10 + 10).coalesce(1).write.parquet(f"{source}/c{i}")
    schema = _orders(spark, 0, 1).schema
    one = jobs.orders_daily_summary(spark, f"{source}/*/*.parquet", schema, f"{root}/a", 1)
    all_at_once = jobs.orders_daily_summary(spark, f"{source}/*/*.parquet", schema, f"{root}/b", None)
    assert sorted(one.collect()) == sorted(all_at_once.collect())


def test_replayed_micro_batch_is_applied_once(spark):
    import os

    root = workspace(spark, "stream")
    source = f"{root}/in"
    for i in range(3):
        _orders(spark, i * 10, i * 10 + 10).coalesce(1).write.parquet(f"{source}/c{i}")
    schema = _orders(spark, 0, 1).schema
    first = jobs.orders_daily_summary(spark, f"{source}/*/*.parquet", schema, f"{root}/state", 1)
    before = sorted(first.collect())
    # Forget that the last micro-batch finished, as after a crash right after its publish:
    # the restarted stream runs that batch again under the same id.
    commits = f"{root}/state/_checkpoints/orders_summary/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")  # the local file system's checksum of that file
    if os.path.exists(crc):
        os.remove(crc)
    again = jobs.orders_daily_summary(spark, f"{source}/*/*.parquet", schema, f"{root}/state", 1)
    assert os.path.exists(os.path.join(commits, last))  # the batch ran again and committed
    assert sorted(again.collect()) == before


def test_continuous_mode_runs_until_stopped(spark):
    from tallyhouse.catalog import SummaryStore
    from tallyhouse.plans.orders import ORDERS_SUMMARY, daily_totals
    from tallyhouse.streaming import file_stream, maintain_summary

    root = workspace(spark, "stream")
    _orders(spark, 0, 20).coalesce(1).write.parquet(f"{root}/in/c0")
    schema = _orders(spark, 0, 1).schema
    store = SummaryStore(spark, f"{root}/state")
    query = maintain_summary(file_stream(spark, f"{root}/in/*/*.parquet", schema), store, ORDERS_SUMMARY,
                             daily_totals, f"{root}/checkpoint", processing_time="1 second")
    try:
        assert query.isActive
        query.processAllAvailable()
        _orders(spark, 20, 40).coalesce(1).write.parquet(f"{root}/in/c1")
        query.processAllAvailable()
    finally:
        query.stop()
    store.refresh()
    want = daily_totals(_orders(spark, 0, 40))
    assert sorted(store.read("orders_summary").collect()) == sorted(want.collect())


def test_two_streams_into_one_summary_count_every_row(spark, store):
    from tallyhouse.plans.orders import ORDERS_SUMMARY, daily_totals
    from tallyhouse.streaming import file_stream, maintain_summary

    root = workspace(spark, "stream")
    for name, lo in (("north", 0), ("south", 100)):
        _orders(spark, lo, lo + 100).write.parquet(f"{root}/{name}")
        maintain_summary(file_stream(spark, f"{root}/{name}", _orders(spark, 0, 1).schema), store, ORDERS_SUMMARY,
                         daily_totals, f"{root}/checkpoint-{name}")
    assert store.read("orders_summary").agg(F.sum("total_orders")).first()[0] == 200


def test_occupations_are_counted_without_sorting_rows(spark):
    rows = spark.createDataFrame([("actor", 2, "b", 0), ("actor", 1, "z", 7), ("actor", 1, "z", 5), ("writer", 1, "a", 1)],
                                 "category string, seconds long, _file string, _row long")
    counted = jobs.counts_and_first(rows.withColumn("_arrived", F.timestamp_seconds("seconds")))
    assert sorted((r["occupation"], r["count"], r["first_seen"]["file"], r["first_seen"]["row"]) for r in counted.collect()) == [
        ("actor", 3, "z", 5), ("writer", 1, "a", 1)]
    plan = counted._jdf.queryExecution().sparkPlan().toString()
    aggregates = [line.split("Aggregate(")[0].split()[-1].lstrip("+-:") for line in plan.splitlines() if "Aggregate(" in line]
    assert aggregates[-1] == "Hash"  # the one that reads the rows
