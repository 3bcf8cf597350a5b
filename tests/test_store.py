"""The summary store: atomic publish, create-once, drop, append, and retried runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import KeyViolation, SummaryStore, TableExists, TableMissing, TableSpec

SPEC = TableSpec("totals", "k bigint, n bigint", key=("k",))


def rows(store, name="totals"):
    return sorted(tuple(r) for r in store.read(name).collect())


def test_publish_then_read(spark, store):
    store.publish("totals", spark.createDataFrame([(1, 10), (2, 20)], "k bigint, n bigint"), SPEC)
    assert rows(store) == [(1, 10), (2, 20)]


def test_failed_check_keeps_old_version(spark, store):
    store.publish("totals", spark.createDataFrame([(1, 10)], "k bigint, n bigint"), SPEC)
    with pytest.raises(KeyViolation):
        store.publish("totals", spark.createDataFrame([(1, 10), (1, 11)], "k bigint, n bigint"), SPEC)
    with pytest.raises(KeyViolation):
        store.publish("totals", spark.createDataFrame([(None, 10)], "k bigint, n bigint"), SPEC)
    assert rows(store) == [(1, 10)]


def test_overflow_on_narrow_column_keeps_old_version(spark, store):
    narrow = TableSpec("narrow", "k bigint, n int", key=("k",))
    store.publish("narrow", spark.createDataFrame([(1, 5)], "k bigint, n bigint"), narrow)
    with pytest.raises(Exception):
        store.publish("narrow", spark.createDataFrame([(1, 4_000_000_000)], "k bigint, n bigint"), narrow)
    assert rows(store, "narrow") == [(1, 5)]


def test_create_as_ignore_keeps_first(spark, store):
    assert store.create_as("report", spark.createDataFrame([(1, 1)], "k bigint, n bigint")) is True
    assert store.create_as("report", spark.createDataFrame([(2, 2)], "k bigint, n bigint")) is False
    assert rows(store, "report") == [(1, 1)]
    assert store.create_as("report", spark.createDataFrame([(2, 2)], "k bigint, n bigint"), if_exists="replace")
    assert rows(store, "report") == [(2, 2)]
    with pytest.raises(TableExists):
        store.create_as("report", spark.createDataFrame([(3, 3)], "k bigint, n bigint"), if_exists="error")


def test_drop(spark, store):
    store.create(SPEC)
    assert store.exists("totals")
    store.drop("totals")
    assert not store.exists("totals")
    with pytest.raises(TableMissing):
        store.read("totals")
    assert store.drop("totals", if_exists=True) is False
    store.create_as("totals", spark.createDataFrame([(5, 5)], "k bigint, n bigint"), SPEC)
    assert rows(store) == [(5, 5)]


def test_append_writes_only_new_rows_and_checks_keys(spark, store):
    store.append(SPEC, spark.createDataFrame([(1, 1)], "k bigint, n bigint"))
    store.append(SPEC, spark.createDataFrame([(2, 2)], "k string, n int"))
    assert rows(store) == [(1, 1), (2, 2)]
    with pytest.raises(KeyViolation):
        store.append(SPEC, spark.createDataFrame([(2, 9)], "k bigint, n bigint"))
    assert rows(store) == [(1, 1), (2, 2)]


def test_replace_with_empty(spark, store):
    store.replace(SPEC, spark.createDataFrame([(1, 1)], "k bigint, n bigint"))
    store.replace(SPEC, spark.createDataFrame([], "k bigint, n bigint"))
    assert rows(store) == []


def test_add_is_once_per_batch_and_survives_a_stopped_attempt(spark, store):
    delta = spark.createDataFrame([(1, 1)], "k bigint, n bigint")
    assert store.add(SPEC, delta, batch_id="2023-05-01")
    store.stage("totals", spark.createDataFrame([(1, 999)], "k bigint, n bigint"), SPEC)  # never committed
    assert rows(store) == [(1, 1)]
    fresh = SummaryStore(spark, store.root)  # a restarted process reads the log from storage
    assert fresh.add(SPEC, delta, batch_id="2023-05-01") is False
    assert fresh.add(SPEC, delta, batch_id="2023-05-02") is True
    assert rows(fresh) == [(1, 2)]
    assert [r["batch_id"] for r in fresh.applied_batches("totals").collect()] == ["2023-05-01", "2023-05-02"]


def test_strict_and_lenient_add(spark, store):
    spec = TableSpec("sums", "k bigint, s bigint", key=("k",))
    store.add(spec, spark.createDataFrame([(1, 5)], "k bigint, s bigint"), "a")
    store.add(spec, spark.createDataFrame([(1, None)], "k bigint, s bigint"), "b")
    assert rows(store, "sums") == [(1, None)]
    lenient = TableSpec("lenient", "k bigint, s bigint", key=("k",))
    store.add(lenient, spark.createDataFrame([(1, 5)], "k bigint, s bigint"), "a", strict=False)
    store.add(lenient, spark.createDataFrame([(1, None)], "k bigint, s bigint"), "b", strict=False)
    assert rows(store, "lenient") == [(1, 5)]


def test_null_key_allowed_when_declared(spark, store):
    spec = TableSpec("by_rep", "k bigint, n bigint", key=("k",), null_key=True)
    store.add(spec, spark.createDataFrame([(None, 1), (1, 1)], "k bigint, n bigint"), "a")
    store.add(spec, spark.createDataFrame([(None, 2)], "k bigint, n bigint"), "b")
    assert sorted(store.read("by_rep").collect(), key=lambda r: (r[0] is not None, r[0])) == [(None, 3), (1, 1)]


def test_log_entries_are_dated(spark, store):
    store.create(SPEC)
    committed = store.history("totals").collect()[0]["committed_at"]
    assert abs(committed - dt.datetime.now()) < dt.timedelta(days=1)


def test_add_with_null_key_fails_and_keeps_old_version(spark, store):
    store.add(SPEC, spark.createDataFrame([(1, 1)], "k bigint, n bigint"), "a")
    with pytest.raises(Exception):
        store.add(SPEC, spark.createDataFrame([(None, 1)], "k bigint, n bigint"), "b")
    assert rows(store) == [(1, 1)]
    assert store.add(SPEC, spark.createDataFrame([(2, 1)], "k bigint, n bigint"), "b")
    assert rows(store) == [(1, 1), (2, 1)]


def test_partitioned_add_rewrites_only_touched_partitions(spark, store):
    spec = TableSpec("per_day", "k bigint, day date, n bigint", key=("k", "day"))
    d1, d2, d3 = dt.date(2023, 5, 1), dt.date(2023, 5, 2), dt.date(2023, 5, 3)
    def df(data):
        return spark.createDataFrame(data, "k bigint, day date, n bigint")

    store.add_to_partitions(spec, df([(1, d1, 1), (2, d1, 1), (1, d2, 5)]), "day", "b1")
    first = store.folders("per_day")
    store.add_to_partitions(spec, df([(1, d1, 2), (3, d3, 7)]), "day", "b2")
    second = store.folders("per_day")
    kept = [f for f in first if f.endswith("=2023-05-02")]
    assert kept and kept[0] in second and len(second) == 3
    assert [f for f in first if f.endswith("=2023-05-01")][0] not in second
    assert store.add_to_partitions(spec, df([(1, d1, 100)]), "day", "b2") is False
    assert sorted(tuple(r) for r in store.read("per_day").collect()) == [
        (1, d1, 3), (1, d2, 5), (2, d1, 1), (3, d3, 7)]


def test_compact_keeps_rows_and_applied_batches(spark, store):
    for i in range(4):
        store.append(SPEC, spark.createDataFrame([(i, i)], "k bigint, n bigint"), batch_id=f"b{i}")
    assert len(store.folders("totals")) == 5
    store.compact("totals", SPEC, files=1)
    assert rows(store) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert len(store.folders("totals")) == 1
    assert store.is_applied("totals", "b2")


def test_partitioned_add_after_compact_keeps_every_row(spark, store):
    spec = TableSpec("per_day", "k bigint, day date, n bigint", key=("k", "day"))
    d1, d2 = dt.date(2023, 5, 1), dt.date(2023, 5, 2)
    schema = "k bigint, day date, n bigint"
    store.add_to_partitions(spec, spark.createDataFrame([(1, d1, 1), (1, d2, 2)], schema), "day", "b1")
    store.compact("per_day", spec, files=1)
    store.add_to_partitions(spec, spark.createDataFrame([(1, d1, 10)], schema), "day", "b2")
    assert sorted(tuple(r) for r in store.read("per_day").collect()) == [(1, d1, 11), (1, d2, 2)]


def test_references_are_enforced_before_publish(spark, store):
    spec = TableSpec("by_product", "product_id bigint, q bigint", key=("product_id",))
    products = spark.createDataFrame([(1,), (2,)], "id bigint")
    refs = {"product_id": (products, "id")}
    store.add(spec, spark.createDataFrame([(1, 5)], "product_id bigint, q bigint"), "a", references=refs)
    with pytest.raises(KeyViolation):
        store.add(spec, spark.createDataFrame([(9, 1)], "product_id bigint, q bigint"), "b", references=refs)
    assert rows(store, "by_product") == [(1, 5)]
    assert store.add(spec, spark.createDataFrame([(2, 1)], "product_id bigint, q bigint"), "b", references=refs)


def test_views_for_sql(spark, store):
    store.publish("totals", spark.createDataFrame([(1, 10)], "k bigint, n bigint"), SPEC)
    store.register_views("totals")
    assert spark.sql("SELECT n FROM totals WHERE k = 1").collect()[0][0] == 10


def test_log_checkpoints_do_not_change_what_readers_see(spark):
    from tallyhouse.session import workspace

    root = workspace(spark, "checkpointed")
    store = SummaryStore(spark, root, checkpoint_every=3)
    for i in range(8):
        store.add(SPEC, spark.createDataFrame([(i % 3, 1)], "k bigint, n bigint"), batch_id=f"b{i}")
    fresh = SummaryStore(spark, root, checkpoint_every=3)
    assert rows(fresh) == [(0, 3), (1, 3), (2, 2)]
    assert fresh.is_applied("totals", "b1") and fresh.is_applied("totals", "b7")
    assert fresh.add(SPEC, spark.createDataFrame([(0, 1)], "k bigint, n bigint"), batch_id="b4") is False
    assert spark.read.parquet(f"{root}/totals/_log_checkpoint").select("upto").distinct().count() == 2
    assert fresh.history("totals").count() == 8
