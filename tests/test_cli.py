"""The command line runs a daily job for one run date and skips a run date already applied."""

from tallyhouse.catalog import SummaryStore
from tallyhouse.cli import main
from tallyhouse.plans import store_visits
from tallyhouse.session import workspace


def test_daily_run_from_the_command_line(spark, data_dir):
    root = workspace(spark, "cli")
    args = ["orders-summary", "--source", f"{data_dir}/sf0.001", "--store", root, "--ds", "2023-05-04"]
    assert main(args) == 0
    assert main(args) == 0
    store = SummaryStore(spark, root)
    assert store.history("orders_summary").where("action = 'publish'").count() == 1
    assert store.read("orders_summary").count() >= 0


def test_catch_up_range_applies_each_day_once(spark, data_dir):
    from tallyhouse.plans import orders

    root = workspace(spark, "cli")
    main(["orders-summary", "--source", f"{data_dir}/odd", "--store", root, "--ds", "2023-04-30"])
    main(["orders-summary", "--source", f"{data_dir}/odd", "--store", root, "--first", "2023-04-28",
          "--last", "2023-05-04"])
    got = sorted(SummaryStore(spark, root).read("orders_summary").collect())
    want = sorted(orders.daily_summary_job(spark, f"{data_dir}/odd").collect())
    assert got == want


def test_checks_from_the_command_line(spark, data_dir):
    out = workspace(spark, "cli_check")
    src = f"{data_dir}/odd"
    assert main(["check-key", "--source", src, "--table", "products", "--key", "id"]) == 0
    assert main(["check-key", "--source", src, "--table", "regions", "--key", "id", "--out", f"{out}/k"]) == 1
    assert spark.read.parquet(f"{out}/k").count() >= 1
    assert main(["check-reference", "--source", src, "--table", "product_sales", "--key", "product_id",
                 "--parent", "products", "--parent-key", "id", "--out", f"{out}/r"]) == 1


def test_report_once_or_refreshed_and_snapshot_set_aside(spark, data_dir):
    root = workspace(spark, "cli_report")
    src = f"{data_dir}/odd"
    main(["rep-report", "--source", src, "--store", root])
    main(["rep-report", "--source", src, "--store", root])
    store = SummaryStore(spark, root)
    assert store.history("sales_reps_final").count() == 1
    main(["rep-report", "--source", src, "--store", root, "--refresh"])
    store.refresh()
    assert store.history("sales_reps_final").count() == 2
    for _ in range(2):  # a scheduler may retry
        main(["store-visits-snapshot", "--source", src, "--store", root, "--ds", "2023-05-04"])
    no_store = spark.read.parquet(f"{src}/daily_visits.parquet").where("store_id IS NULL AND visit_date = '2023-05-04'")
    store.refresh()
    assert store.read(store_visits.SET_ASIDE.name).count() == no_store.count()


def test_close_a_month_and_clean_the_feeds(spark, data_dir, tmp_path):
    root = f"{tmp_path}/store"
    for _ in range(2):
        assert main(["close-month", "--source", f"{data_dir}/odd", "--store", root, "--ds", "2023-04-01"]) == 0
    assert main(["clean-feeds", "--source", f"{data_dir}/odd", "--store", root]) == 0
    store = SummaryStore(spark, root)
    assert store.history("sales_close").where("batch_id is not null").count() == 1
    assert store.read("cleansing_report").count() == 4
