"""Sketches against exact counts on skewed data built here."""

import random

from pyspark.sql import functions as F

from tallyhouse.operators.sketches import count_min, frequent_values, top_frequent
from tallyhouse.plans.product_sales import heavy_hitters_job


def _skewed(spark, n=20000):
    rnd = random.Random(3)
    values = [1] * (n // 3) + [None] * 300 + [rnd.randint(2, 3000) for _ in range(n - n // 3 - 300)]
    rnd.shuffle(values)
    return spark.createDataFrame([(v,) for v in values], "k bigint").repartition(8)


def test_count_min_bounds(spark):
    df = _skewed(spark)
    n = df.count()
    exact = {r["k"]: r["c"] for r in df.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    est = {r["k"]: r["est_rows"] for r in count_min(df, "k", eps=1e-3).collect()}
    assert est.keys() == exact.keys()
    assert all(exact[k] <= est[k] <= exact[k] + 1e-3 * n for k in exact)


def test_frequent_values_exact(spark):
    df = _skewed(spark)
    n = df.count()
    exact = {r["k"]: r["c"] for r in df.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    want = {k: c for k, c in exact.items() if c >= 0.01 * n}
    got = {r["k"]: r["count"] for r in frequent_values(df, "k", 0.01).collect()}
    assert got == want


def test_top_frequent(spark):
    df = _skewed(spark)
    got = [tuple(r) for r in top_frequent(df, "k", 2).collect()]
    exact = df.groupBy("k").agg(F.count(F.lit(1)).alias("c")).orderBy(F.desc("c")).limit(2).collect()
    assert [c for _, c in got] == [r["c"] for r in exact]
    assert got[0][0] == 1


def test_no_value_is_frequent(spark):
    df = spark.createDataFrame([(i,) for i in range(5000)], "k bigint").repartition(4)
    assert frequent_values(df, "k", 0.5).count() == 0

def test_heavy_hitters_of_the_sale_lines(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        sales = spark.read.parquet(f"{data_dir}/{folder}/product_sales.parquet")
        n = sales.count()
        exact = {r["product_id"]: r["count"] for r in sales.groupBy("product_id").count().collect()}
        got = {r["product_id"]: r["n_lines"] for r in heavy_hitters_job(spark, f"{data_dir}/{folder}").collect()}
        assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
        assert all(exact[p] >= 0.009 * n and abs(c - exact[p]) <= 0.0005 * n for p, c in got.items())
