"""Monthly closing, cleansing loads, overdrafts, visitor norms, product range and cast sheets on rows made up here."""

import datetime as dt
import json
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyhouse.operators import running_total
from tallyhouse.plans import cleansing, closing, product_sales, store_visits, titles
from tallyhouse.session import workspace


def day(s):
    return dt.date.fromisoformat(s)


def dated(spark, rows, schema, loaded="loaded_at"):
    """Rows whose last column is an instant written as text in UTC."""
    return spark.createDataFrame(rows, schema).withColumn(loaded, F.to_timestamp(loaded))


def sales_feeds(spark):
    orders = dated(spark, [
        (1, day("2023-01-31"), D("1.00"), "2023-02-05 23:59:59"), (2, day("2023-01-31"), D("2.00"), "2023-02-06 00:00:00"),
        (3, day("2023-01-01"), None, "2023-04-05 12:00:00"), (3, day("2023-01-01"), None, "2023-04-05 12:00:00"),
        (4, day("2023-03-10"), D("8.00"), "2023-01-01 00:00:00"), (5, None, D("9.00"), "2023-03-01 00:00:00"),
    ], "order_id long, order_date date, total_amount decimal(18,2), loaded_at string")
    transactions = dated(spark, [(7, day("2023-02-02"), D("-3.00"), "2023-02-02 00:00:00")],
                         "id long, transaction_date date, amount decimal(18,2), loaded_at string")
    return {"shop_orders": orders, "transactions": transactions}


def test_closing_month_by_month_equals_closing_at_once(spark, store):
    feeds = sales_feeds(spark)
    for month in ("2023-01-01", "2023-02-15", "2023-03-01"):
        assert closing.close_month(store, feeds, month)
    got = sorted(map(tuple, store.read("sales_close").collect()))
    assert got == [
        ("shop_orders", day("2023-01-01"), 1, D("1.00"), 0, None), ("shop_orders", day("2023-02-01"), 0, None, 1, D("2.00")),
        ("shop_orders", day("2023-03-01"), 1, D("8.00"), 1, None), ("transactions", day("2023-02-01"), 1, D("-3.00"), 0, None)]
    assert not closing.close_month(store, feeds, "2023-02-01")
    at_once = type(store)(spark, workspace(spark, "test-close"))
    closing.close_month(at_once, feeds, "2023-03-01")
    assert sorted(map(tuple, at_once.read("sales_close").collect())) == got


def test_every_row_is_clean_or_quarantined(spark, store):
    # Id 5 stands for three equal rows and one that differs; id 6 for two copies without a date.
    rows = [(1, 10, day("2023-01-01"), 1), (2, None, None, 1), (3, None, day("2023-01-01"), 1), (4, 99, day("2023-01-01"), None)]
    rows += [(5, 10, day("2023-01-02"), 1)] * 3 + [(5, 10, day("2023-01-03"), 1)] + [(6, 10, None, 1)] * 2
    sales = spark.createDataFrame(rows, "id long, product_id long, sale_date date, quantity int")
    products = spark.createDataFrame([(10,), (11,)], "id long")
    feed = cleansing.FEEDS[0]
    for _ in range(2):  # a repeated run leaves the same tables
        report = cleansing.publish_clean_feeds(store, {"product_sales": sales, "products": products}, [feed])
        assert [tuple(r) for r in report.collect()] == [("product_sales", 10, 2, 8)]
        clean = sorted(map(tuple, store.read("clean_product_sales").collect()))
        assert clean == [(1, 10, day("2023-01-01"), 1), (5, 10, day("2023-01-02"), 1)]
        assert sorted(map(tuple, cleansing.quarantine(store, [feed]).collect())) == [
            ("product_sales", 2, "no_date", 1), ("product_sales", 3, "no_key", 1), ("product_sales", 4, "unknown_key", 1),
            ("product_sales", 5, "repeated", 3), ("product_sales", 6, "no_date", 1), ("product_sales", 6, "repeated", 1)]


def test_a_silent_counter_is_compared_with_its_weekday(spark):
    first = day("2023-01-02")
    counts = [10, None, 30, 20]  # four Mondays, then silence; another store is read until the fifth
    visits = spark.createDataFrame([(1, first + dt.timedelta(weeks=i), n) for i, n in enumerate(counts)] + [(2, first + dt.timedelta(weeks=4), 1), (None, first, 1)],
                                   "store_id long, visit_date date, visitor_count int")
    got = {(r["store_id"], r["visit_date"]): tuple(r)[2:] for r in store_visits.visitor_norms(visits).collect()}
    assert len(got) == 29 + 1
    assert got[1, first] == (1, 10, 0, None) and got[1, first + dt.timedelta(weeks=3)] == (1, 20, 2, 20.0)
    assert got[1, first + dt.timedelta(weeks=4)] == (0, None, 3, 20.0) and got[1, first + dt.timedelta(days=1)] == (0, None, 0, None)


def test_running_total_over_many_ranges(spark):
    rnd = random.Random(5)
    values = [(i, rnd.randrange(50)) for i in range(2000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that small rows make several ranges
    try:
        got = sorted(map(tuple, running_total(spark.createDataFrame(values, "id int, v int").repartition(5), [F.desc("v"), F.asc("id")], "v").collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want, so_far = [], 0
    for place, (i, v) in enumerate(sorted(values, key=lambda r: (-r[1], r[0])), 1):
        want.append((i, v, place, so_far))
        so_far += v
    assert got == sorted(want)


def test_classes_of_the_product_range(spark):
    products = spark.createDataFrame([(1, "a", D("80.00")), (2, "b", D("15.00")), (3, "c", D("5.00")), (4, "d", None), (5, "e", D("1.00")), (6, "f", D("2.00"))],
                                     "id long, name string, price decimal(18,2)")
    sales = spark.createDataFrame([(i, 1, day("2023-01-01")) for i in (1, 2, 3, 4, 77, None)] + [(6, -1, day("2023-01-02")), (1, None, day("2023-01-03"))],
                                  "product_id long, quantity int, sale_date date")
    got = {r["product_id"]: tuple(r)[2:] for r in product_sales.range_review(sales, products).collect()}
    assert got == {1: (day("2023-01-01"), D("80.00"), 1, 0.8, "A"), 2: (day("2023-01-01"), D("15.00"), 2, 0.95, "B"), 3: (day("2023-01-01"), D("5.00"), 3, 1.0, "C"),
                   4: (day("2023-01-01"), None, None, None, None), 5: (None, D("0.00"), None, None, None), 6: (None, D("-2.00"), None, None, None)}


def test_cast_sheets_keep_names_as_written(spark, tmp_path):
    rows = [("t1", 2, "p1", "actor", "\\N", '["Ann","Narrator, "the voice""]'), ("t1", 1, "p1", "\\N", "", "\\N"), ("t1", 3, "p2", "self", " x", '["]'),
            ("t2", 1, "p3", "self", "\\N", '[""]')]
    spark.createDataFrame(rows, "title_id string, ordering int, person_id string, category string, job string, characters string").write.parquet(
        f"{tmp_path}/principals.parquet")
    got = {r["title_id"]: (r["n_people"], [tuple(c) for c in r["credits"]]) for r in titles.cast_sheets_job(spark, str(tmp_path), f"{tmp_path}/sheets").collect()}
    assert got == {
        "t1": (2, [(1, "p1", None, "", []), (2, "p1", "actor", None, ["Ann", 'Narrator, "the voice"']), (3, "p2", "self", " x", ['["]'])]),
        "t2": (1, [(1, "p3", "self", None, [""])])}
    lines = [json.loads(line)["title_id"] for line in spark.read.text(f"{tmp_path}/sheets").toPandas()["value"]]
    assert sorted(lines) == ["t1", "t2"]
