"""Small hand-worked cases: the seed rows of the daily jobs and edge cases around nulls."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallyhouse.catalog import KeyViolation
from tallyhouse.functions import run_dates
from tallyhouse.plans import orders, product_sales, rep_sales, store_visits


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture
def products(spark):
    return spark.createDataFrame(
        [(1, "Product A", D("10.00")), (2, "Product B", D("20.00")), (3, "Product C", D("30.00"))],
        "id bigint, name string, price decimal(18,2)")


@pytest.fixture
def sales(spark):
    ts = dt.datetime(2023, 4, 25, 12)
    return spark.createDataFrame(
        [(1, 1, 5, d("2023-04-25"), ts), (2, 2, 3, d("2023-04-25"), ts),
         (3, 3, 10, d("2023-04-26"), ts), (4, 1, 7, d("2023-04-27"), ts)],
        "id bigint, product_id bigint, quantity int, sale_date date, loaded_at timestamp")


def run_products(store, sales, products, first, last, window="closed"):
    for ds in run_dates(first, last):
        product_sales.run_daily_summary(store, sales, products, ds, window)
    return sorted(tuple(r) for r in store.read("product_sales_summary").collect())


@pytest.mark.parametrize("first,last,window,expected", [
    ("2023-04-26", "2023-04-26", "closed", [(1, 5), (2, 3), (3, 10)]),
    ("2023-04-28", "2023-04-28", "closed", [(1, 7)]),
    ("2023-04-26", "2023-04-28", "closed", [(1, 19), (2, 3), (3, 20)]),
    ("2023-04-25", "2023-04-28", "closed", [(1, 24), (2, 6), (3, 20)]),
    ("2023-04-25", "2023-04-28", "disjoint", [(1, 12), (2, 3), (3, 10)]),
])
def test_product_runs(store, sales, products, first, last, window, expected):
    assert run_products(store, sales, products, first, last, window) == expected


def test_product_replay_matches_runs(spark, store, sales, products):
    runs = run_products(store, sales, products, "2023-04-25", "2023-04-28")
    replayed = product_sales.replayed_summary(sales, products, "2023-04-25", "2023-04-28")
    assert sorted(tuple(r) for r in replayed.collect()) == runs


def test_unknown_product_is_set_aside(spark, store, sales, products):
    extra = spark.createDataFrame([(5, 9, 4, d("2023-04-26"), dt.datetime(2023, 4, 26))], sales.schema)
    aside = product_sales.run_daily_summary(store, sales.unionByName(extra), products, d("2023-04-26"))
    assert [r["id"] for r in aside.collect()] == [5]
    assert sorted(tuple(r) for r in store.read("product_sales_summary").collect()) == [(1, 5), (2, 3), (3, 10)]


def test_visits_snapshot_replaces_and_empties(spark, store):
    ts = dt.datetime(2023, 5, 1)
    visits = spark.createDataFrame(
        [(1, 1, d("2023-05-01"), 50, ts), (2, 1, d("2023-05-02"), 55, ts),
         (3, 2, d("2023-05-01"), 60, ts), (4, 2, d("2023-05-02"), 45, ts)],
        "visit_id bigint, store_id bigint, visit_date date, visitor_count int, loaded_at timestamp")
    store_visits.run_snapshot(store, visits, d("2023-05-01"))
    assert sorted(tuple(r) for r in store.read("store_visits_summary").collect()) == [(1, 1, 50), (2, 1, 60)]
    store_visits.run_snapshot(store, visits, d("2023-05-02"))
    assert sorted(tuple(r) for r in store.read("store_visits_summary").collect()) == [(1, 1, 55), (2, 1, 45)]
    store_visits.run_snapshot(store, visits, d("2023-05-03"))
    assert store.read("store_visits_summary").count() == 0


def test_visits_sum_does_not_overflow_32_bits(spark):
    ts = dt.datetime(2023, 5, 1)
    visits = spark.createDataFrame(
        [(1, 7, d("2023-05-01"), 2_000_000_000, ts), (2, 7, d("2023-05-01"), 2_000_000_000, ts)],
        "visit_id bigint, store_id bigint, visit_date date, visitor_count int, loaded_at timestamp")
    assert store_visits.snapshot(visits, d("2023-05-01")).collect()[0]["store_visitor_count"] == 4_000_000_000
    over = store_visits.overflow_check(visits).collect()
    assert [(r["store_id"], r["store_visitor_count"]) for r in over] == [(7, 4_000_000_000)]


@pytest.fixture
def shop_orders(spark):
    ts = dt.datetime(2023, 5, 1)
    return spark.createDataFrame(
        [(1, d("2023-05-01"), D("10.10"), "web", ts), (2, d("2023-05-02"), D("20.20"), "web", ts),
         (3, d("2023-05-02"), D("0.05"), "store", ts), (4, None, D("99.00"), None, ts)],
        "order_id bigint, order_date date, total_amount decimal(18,2), channel string, loaded_at timestamp")


def test_orders_closed_counts_twice(store, shop_orders):
    for ds in ["2023-05-02", "2023-05-03"]:
        orders.run_daily_summary(store, shop_orders, ds)
    got = sorted(tuple(r) for r in store.read("orders_summary").collect())
    assert got == [(d("2023-05-01"), 1, D("10.10")), (d("2023-05-02"), 4, D("40.50"))]


def test_orders_disjoint_counts_once(store, shop_orders):
    for ds in ["2023-05-02", "2023-05-03"]:
        orders.run_daily_summary(store, shop_orders, ds, window="disjoint")
    assert sorted(tuple(r) for r in store.read("orders_summary").collect()) == [(d("2023-05-02"), 2, D("20.25"))]


def test_late_corrections(spark):
    def at(day):
        return dt.datetime(2023, 5, day)

    late = at(20)
    rows = [(1, d("2023-05-01"), None, "web", at(1)),  # only null amounts, all on time: nothing to correct
            (2, d("2023-05-03"), None, "web", at(3)), (3, d("2023-05-03"), D("8.00"), "web", late),  # stored as null
            (4, d("2023-05-05"), D("2.00"), "web", late),  # never seen
            (5, d("2023-05-07"), D("1.00"), "web", at(7)), (6, d("2023-05-07"), D("3.00"), "web", late)]
    orders_ = spark.createDataFrame(rows, "order_id bigint, order_date date, total_amount decimal(18,2), channel string, loaded_at timestamp")
    got = sorted(tuple(r) for r in orders.late_corrections(orders_, "2023-05-01", "2023-05-10").collect())
    assert got == [(d("2023-05-03"), 2, None), (d("2023-05-05"), 2, D("4.00")), (d("2023-05-07"), 2, D("6.00"))]


def test_orders_rerun_is_ignored(store, shop_orders):
    assert orders.run_daily_summary(store, shop_orders, "2023-05-02") is True
    assert orders.run_daily_summary(store, shop_orders, "2023-05-02") is False
    got = sorted(tuple(r) for r in store.read("orders_summary").collect())
    assert got == [(d("2023-05-01"), 1, D("10.10")), (d("2023-05-02"), 2, D("20.25"))]


@pytest.fixture
def reps_world(spark):
    regions = spark.createDataFrame([(1, "North"), (2, "South")], "id bigint, name string")
    reps = spark.createDataFrame([(1, "Rep A", 1), (2, "Rep B", 2), (3, "Rep C", 9), (4, "Rep D", 1)],
                                 "id bigint, name string, region_id bigint")
    ts = dt.datetime(2023, 5, 1)
    transactions = spark.createDataFrame(
        [(1, 1, D("100.00"), d("2023-05-01"), ts), (2, 1, None, d("2023-05-02"), ts),
         (3, 2, None, d("2023-05-02"), ts), (4, 3, D("40.00"), d("2023-05-02"), ts),
         (5, None, D("7.00"), d("2023-05-02"), ts), (6, 2, D("25.50"), d("2023-05-04"), ts)],
        "id bigint, sales_rep_id bigint, amount decimal(18,2), transaction_date date, loaded_at timestamp")
    return transactions, reps, regions


def test_rep_report(reps_world):
    got = sorted(tuple(r) for r in rep_sales.rep_report(*reps_world).collect())
    assert got == [(1, "Rep A", "North", D("100.00"), 1), (2, "Rep B", "South", D("25.50"), 1)]


def test_rep_region_null_wipes(store, reps_world):
    steps = {
        "2023-05-02": [(1, 1, 2, D("100.00")), (2, 2, 1, None)],
        "2023-05-03": [(1, 1, 3, None), (2, 2, 2, None)],
        "2023-05-04": [(1, 1, 3, None), (2, 2, 3, None)],
    }
    for ds, expected in steps.items():
        rep_sales.run_daily_summary(store, *reps_world, ds)
        assert sorted(tuple(r) for r in store.read("sales_summary").collect()) == expected
    wipes = rep_sales.null_wipes(*reps_world, "2023-05-02", "2023-05-04").collect()
    assert sorted((r["sales_rep_id"], r["wiped_on"], r["num_transactions"]) for r in wipes) == [
        (1, d("2023-05-03"), 3), (2, d("2023-05-02"), 3)]


def test_rep_dropouts(reps_world):
    got = sorted((r["id"], r["reason"], r["n_transactions"]) for r in rep_sales.report_dropouts(*reps_world).collect())
    assert got == [(3, "no_region", 1), (4, "no_transactions", 0)]


def test_duplicate_product_key_refuses_publish(spark, store):
    spec = product_sales.PRODUCT_SALES
    rows = spark.createDataFrame([(1, 1, 1, d("2023-01-01"), dt.datetime(2023, 1, 1))] * 2, spec.struct)
    with pytest.raises(KeyViolation):
        store.create_as(spec.name, rows, spec, if_exists="error")
    assert not store.exists(spec.name)


def test_set_aside_lines_are_recorded_once_per_run(spark, store, sales, products):
    extra = spark.createDataFrame([(5, 9, 4, d("2023-04-26"), dt.datetime(2023, 4, 26)),
                                   (6, None, 1, d("2023-04-26"), dt.datetime(2023, 4, 26))], sales.schema)
    lines = sales.unionByName(extra)
    product_sales.run_daily_summary(store, lines, products, d("2023-04-26"))
    product_sales.run_daily_summary(store, lines, products, d("2023-04-26"))
    product_sales.run_daily_summary(store, lines, products, d("2023-04-27"))
    got = sorted((r["run_date"], r["id"]) for r in store.read("product_sales_set_aside").collect())
    assert got == [(d("2023-04-26"), 5), (d("2023-04-26"), 6), (d("2023-04-27"), 5), (d("2023-04-27"), 6)]


def test_append_batch_quarantines_rows_breaking_key_rules(spark, store, sales, products):
    store.create_as("product_sales", sales, product_sales.PRODUCT_SALES, if_exists="error")
    ts = dt.datetime(2023, 5, 1)
    # Batch with text ids and bigint quantities: a stored id, a repeated id, an unknown product, a null product.
    batch = spark.createDataFrame(
        [("1", 1, 2, d("2023-05-01"), ts), ("7", 2, 1, d("2023-05-01"), ts), ("7", 3, 1, d("2023-05-01"), ts),
         ("8", 99, 1, d("2023-05-01"), ts), ("9", None, 4, d("2023-05-01"), ts), ("10", 3, 5, d("2023-05-01"), ts)],
        "id string, product_id bigint, quantity bigint, sale_date date, loaded_at timestamp")
    quarantine = product_sales.append_batch(store, batch, products, batch_id="b1")
    assert sorted((r["id"], r["reason"]) for r in quarantine.collect()) == [
        (1, "stored_id"), (7, "repeated_id"), (7, "repeated_id"), (8, "unknown_product")]
    again = product_sales.append_batch(store, batch, products, batch_id="b1")
    assert again.count() == store.read(product_sales.REJECTED.name).count() == 4
    stored = store.read("product_sales")
    assert sorted(r["id"] for r in stored.collect()) == [1, 2, 3, 4, 9, 10]
    assert dict(stored.dtypes)["quantity"] == "int"


def test_top_occupations_report_file(spark):
    from tallyhouse.plans import occupations
    from tallyhouse.session import workspace
    from tallyhouse.sinks import export_csv

    feed = workspace(spark, "feed")
    # Feed rows made up for the test, in file order; the empty value and \N are ordinary values.
    values = ["writer", "actor", "actor", "director", "writer", "", "\\N", "Actor", "writer "]
    rows = [(f"t{i}", str(i), f"p{i}", v, "\\N", "\\N") for i, v in enumerate(values)]
    export_csv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in occupations.PRINCIPALS_COLUMNS))
               .coalesce(1), feed, header=True)
    report = workspace(spark, "report")
    got = [tuple(r) for r in occupations.top_occupations_report(spark, feed, report, k=4).collect()]
    assert got == [("writer", 2), ("actor", 2), ("director", 1), ("", 1)]
    import glob

    files = glob.glob(f"{report}/part-*.csv")
    assert len(files) == 1 and open(files[0]).read().splitlines()[:2] == ["occupation,count", "writer,2"]
