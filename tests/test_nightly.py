"""The nightly batch: repeated and broken nights, the summaries it leaves, and the storage it frees."""

import glob

import pytest

from tallyhouse.catalog import SummaryStore, TableSpec
from tallyhouse.plans import nightly, orders, product_sales, rep_sales, store_visits
from tallyhouse.session import workspace
from tallyhouse.sources import read_table

NAMES = [spec.name for spec in nightly.SUMMARIES.values()]


def folders(store, table):
    return sorted(glob.glob(f"{store.root.removeprefix('file:')}/{table}/v*"))


def content(store):
    return {name: sorted(map(tuple, store.read(name).collect()), key=str) for name in [*NAMES, nightly.REPORT.name]}


def test_nights_leave_what_the_single_jobs_do(spark, store, data_dir, monkeypatch):
    tables = {name: read_table(spark, f"{data_dir}/odd", name) for name in nightly.FACTS}
    days = ["2023-04-28", "2023-04-29", "2023-04-30"]
    nightly.run_night(store, tables, days[0])

    # The second night breaks while it publishes, and is repeated by a new process.
    add = SummaryStore.add
    monkeypatch.setattr(SummaryStore, "add", lambda self, spec, *a, **b: 1 / 0 if spec.name == "sales_summary" else add(self, spec, *a, **b))
    with pytest.raises(ZeroDivisionError):
        nightly.run_night(store, tables, days[1])
    monkeypatch.undo()
    store = SummaryStore(spark, store.root)
    nightly.run_night(store, tables, days[1])
    nightly.run_night(store, tables, days[2])
    after = content(store)
    for ds in days:
        nightly.run_night(store, tables, ds)
    assert content(store) == after and len(after[nightly.REPORT.name]) == 12

    alone = SummaryStore(spark, workspace(spark, "alone"))
    for ds in days:
        orders.run_daily_summary(alone, tables["shop_orders"], ds)
        product_sales.run_daily_summary(alone, tables["product_sales"], tables["products"], ds)
        rep_sales.run_daily_summary(alone, tables["transactions"], tables["sales_reps"], tables["regions"], ds)
        store_visits.run_snapshot(alone, tables["daily_visits"], ds)
    for name in [*NAMES, "product_sales_set_aside", "visits_without_store"]:
        assert sorted(map(tuple, store.read(name).collect()), key=str) == sorted(map(tuple, alone.read(name).collect()), key=str)

    # What the new process wrote and nobody needs is gone; what the broken one left is listed.
    left = [folder.removeprefix("file:") for folder in store.leftovers("orders_summary")]
    assert len(folders(store, "orders_summary")) == 2 + len(left)
    assert all(not store.exists(f"working_{job}") for job in nightly.SUMMARIES)


def test_free_keeps_what_readers_need(spark, store):
    spec = TableSpec("t", "k bigint, n bigint", key=("k",))
    one = spark.createDataFrame([(1, 1)], "k bigint, n bigint")
    for _ in range(4):
        store.replace(spec, one)
    opened = store.read("t")
    store.append(spec, spark.createDataFrame([(2, 2)], "k bigint, n bigint"))
    with pytest.raises(Exception, match="violated"):
        store.replace(spec, one.union(one))
    assert len(folders(store, "t")) == 6 and len(store.leftovers("t")) == 4
    assert len(store.free()) == 4 and len(folders(store, "t")) == 2
    assert opened.count() == 1 and store.read("t").count() == 2 and store.leftovers("t") == [] == store.free()
    # Another process frees nothing that it did not write.
    other = SummaryStore(spark, store.root)
    other.drop("t")
    assert other.free() == [] and len(other.leftovers("t")) == 2
    store.refresh()
    assert len(store.free()) == 2 and folders(store, "t") == []


def test_the_log_names_only_changes(spark, store):
    spec = TableSpec("t", "k bigint", key=("k",))
    for i in range(12):
        store.append(spec, spark.createDataFrame([(i,)], "k bigint"), batch_id=str(i))
    sizes = [len(r["path"]) for r in store.history("t").orderBy("version").collect()]
    assert max(sizes) < 2 * min(sizes)
    assert SummaryStore(spark, store.root).read("t").count() == 12
