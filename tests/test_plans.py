"""Physical plans: filters reach the scan, top-k needs no global sort, no Python in the hot paths."""

from tallyhouse.plans import orders, product_sales, rep_sales, store_visits


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_is_pushed_into_the_scan(spark, data_dir):
    p = plan(orders.window_delta_job(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2023-05-03)" in p
    assert "ReadSchema: struct<order_date:date,total_amount:decimal(18,2)>" in p


def test_top_k_is_take_ordered(spark, data_dir):
    p = plan(product_sales.top_by_quantity_job(spark, f"{data_dir}/sf0.01"))
    assert "TakeOrderedAndProject" in p


def test_top_per_day_limits_before_shuffle(spark, data_dir):
    p = plan(store_visits.top_stores_job(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in p


def test_aggregation_is_partial_before_shuffle(spark, data_dir):
    p = plan(rep_sales.rep_region_totals_job(spark, f"{data_dir}/sf0.01"))
    assert "partial_sum" in p or "partial_count" in p


def test_no_python_in_batch_jobs(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    for df in [orders.replay_job(spark, src), product_sales.replay_job(spark, src), rep_sales.replay_job(spark, src),
               store_visits.top_stores_job(spark, src), rep_sales.region_totals_job(spark, src)]:
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_date_partitioned_facts_are_pruned(spark):
    import datetime as dt

    from tallyhouse.session import workspace

    path = workspace(spark, "partitioned_orders")
    rows = [(i, dt.date(2023, 4, 20) + dt.timedelta(days=i % 20), None, "web", dt.datetime(2023, 5, 1))
            for i in range(200)]
    spark.createDataFrame(rows, "order_id bigint, order_date date, total_amount decimal(18,2), channel string, "
                                "loaded_at timestamp").write.partitionBy("order_date").parquet(path)
    p = plan(orders.window_delta(spark.read.parquet(path), "2023-05-04"))
    assert "PartitionFilters: [isnotnull(order_date" in p and "(order_date#" in p


def test_replay_of_a_week_skips_other_dates(spark, data_dir):
    p = plan(orders.as_loaded_job(spark, f"{data_dir}/sf0.01"))
    assert "GreaterThanOrEqual(order_date," in p[p.index("PushedFilters"):]
    assert "LessThanOrEqual(order_date," in p[p.index("PushedFilters"):]
