"""Monthly, feed and people reports on rows made up here."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal as D
from itertools import permutations

from pyspark.sql import functions as F

from tallyhouse.operators import every_month, shared_rank
from tallyhouse.plans import feeds, people, product_sales, rep_sales, store_visits


def day(s):
    return dt.date.fromisoformat(s)


def test_shared_rank_over_many_ranges(spark):
    rnd = random.Random(8)
    values = [(rnd.choice("ab"), None if rnd.random() < 0.05 else rnd.randrange(60)) for _ in range(3000)] + [("c", None), (None, 5), (None, 5), (None, 7)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that small rows make several ranges
    try:
        ranked = shared_rank(spark.createDataFrame(values, "g string, v int").repartition(7), ["g"], "v").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    by_group = defaultdict(list)
    for g, v in values:
        by_group[g].append(v)
    want = Counter((g, v, None if v is None else 1 + sum(x is not None and x > v for x in by_group[g])) for g, v in values)
    assert Counter(map(tuple, ranked)) == want


def test_every_month_reaches_the_latest_of_all(spark):
    rows = spark.createDataFrame([("a", day("2022-11-01"), 1), ("a", day("2023-02-01"), 2), ("b", day("2023-01-01"), 3)], "k string, m date, n int")
    got = [tuple(r) for r in every_month(rows, ["k"], "m").orderBy("k", "m").collect()]
    assert got == [("a", day("2022-11-01"), 1), ("a", day("2022-12-01"), None), ("a", day("2023-01-01"), None), ("a", day("2023-02-01"), 2),
                   ("b", day("2023-01-01"), 3), ("b", day("2023-02-01"), None)]


def test_people_of_one_large_title_meet_in_blocks(spark):
    rnd = random.Random(3)
    credits = [("big", f"p{i}", "actor") for i in range(40)] + [(f"t{rnd.randrange(15)}", f"p{rnd.randrange(45)}", rnd.choice(["actor", "Actor", ""])) for _ in range(90)]
    credits += [("alone", "hermit", "self"), ("alone", "hermit", "writer")]
    titles = defaultdict(set)
    for t, p, _ in credits:
        titles[t].add(p)
    shared = Counter(pair for ps in titles.values() for pair in permutations(ps, 2))
    got = people.person_profiles(spark.createDataFrame(credits, "title_id string, person_id string, category string"), together=6).collect()
    assert len(got) == len({p for _, p, _ in credits})
    for r in got:
        partners = sorted((-n, b) for (a, b), n in shared.items() if a == r["person_id"])
        jobs = Counter(c for _, p, c in credits if p == r["person_id"])
        assert (r["n_credits"], r["main_occupation"]) == (sum(jobs.values()), min(jobs, key=lambda c: (-jobs[c], c)))
        assert r["n_titles"] == sum(r["person_id"] in ps for ps in titles.values()) and r["n_partners"] == len(partners)
        assert (r["closest_partner"], r["shared_titles"]) == ((partners[0][1], -partners[0][0]) if partners else (None, 0))


def test_column_quality(spark):
    rows = spark.createDataFrame([("Web ", 1), ("web", 1), ("", None), (None, 2), ("\\N", 2), (" web", 3), ("web", 3)], "t string, n int")
    got = {r["column_name"]: tuple(r)[1:] for r in feeds.column_quality(rows, "\\N").collect()}
    assert got == {"t": (7, 2, 4, 2, 3), "n": (7, 1, 3, 3, 0)}
    assert sorted(map(tuple, feeds.column_quality(rows.limit(0)).collect())) == [("n", 0, 0, 0, 0, 0), ("t", 0, 0, 0, 0, 0)]


def test_column_quality_deals_out_large_tables(spark, monkeypatch):
    monkeypatch.setattr(feeds, "VALUES_PER_TASK", 50)
    rows = spark.range(0, 100, 1, 1).select("id", F.concat(F.lit("A "), F.col("id") % 3).alias("t"))
    quality = feeds.column_quality(rows)
    assert sorted(map(tuple, quality.collect())) == [("id", 100, 0, 100, 100, 0), ("t", 100, 0, 3, 3, 0)]
    assert "RepartitionByExpression" in quality._jdf.queryExecution().optimizedPlan().toString()


def test_delays_rise_to_one(spark):
    rows = spark.createDataFrame([("2023-01-02", "2023-01-01 23:00:00"), ("2023-01-02", "2023-01-02 00:00:00"), ("2023-01-02", "2023-01-02 23:59:59"),
                                  ("2023-01-02", "2023-01-12 00:00:00"), (None, "2023-01-02 00:00:00")], "d string, t string")
    got = feeds.delay_profile(rows.select(F.col("d").cast("date").alias("d"), F.to_timestamp("t").alias("loaded_at")), "d").orderBy("delay_days")
    assert [tuple(r) for r in got.collect()] == [(-1, 1, 0.25), (0, 2, 0.75), (10, 1, 1.0)]


def test_a_day_found_in_one_feed_only(spark):
    orders = spark.createDataFrame([(1, day("2023-01-01"), D("2.00")), (1, day("2023-01-01"), D("2.00")), (2, day("2023-01-01"), None), (3, None, D("9.00"))],
                                   "order_id long, order_date date, total_amount decimal(18,2)")
    sales = spark.createDataFrame([(None, day("2023-01-02"), -3), (7, day("2023-01-02"), None)], "product_id long, sale_date date, quantity int")
    transactions = spark.createDataFrame([(1, day("2023-01-03"), None), (1, day("2023-01-03"), None)], "id long, transaction_date date, amount decimal(18,2)")
    visits = spark.createDataFrame([(day("2023-01-04"), 2_000_000_000), (day("2023-01-04"), 2_000_000_000)], "visit_date date, visitor_count int")
    got = [tuple(r) for r in feeds.day_overview(orders, sales, transactions, visits).orderBy("business_date").collect()]
    assert got == [(day("2023-01-01"), 2, D("2.00"), None, 0, None, None), (day("2023-01-02"), 0, None, -3, 0, None, None),
                   (day("2023-01-03"), 0, None, None, 1, None, None), (day("2023-01-04"), 0, None, None, 0, None, 4_000_000_000)]


def test_region_months_lose_no_sale(spark):
    sold = [(1, 1, "5.00", "2022-12-31"), (1, 1, "5.00", "2022-12-31"), (2, 2, "5.00", "2022-12-01"), (3, 1, "-1.00", "2023-01-05"),
            (4, None, "3.00", "2023-01-05"), (5, 99, None, "2023-01-05"), (6, 3, "4.00", "2023-01-06"), (7, 1, None, "2023-03-01"), (8, 1, "1.00", None)]
    transactions = spark.createDataFrame([(i, rep, D(a) if a else None, day(d) if d else None) for i, rep, a, d in sold],
                                         "id long, sales_rep_id long, amount decimal(18,2), transaction_date date")
    reps = spark.createDataFrame([(1, 10), (2, 10), (3, 77), (4, None)], "id long, region_id long")
    regions = spark.createDataFrame([(10, "North"), (10, "north"), (11, "South")], "id long, name string")
    got = [tuple(r) for r in rep_sales.region_months(transactions, reps, regions).orderBy("region_id", "month").collect()]
    zero = D("0.00")
    assert got == [
        (None, day("2023-01-01"), 3, D("7.00"), zero, 2, 3, D("4.00"), None),
        (10, day("2022-12-01"), 2, D("10.00"), zero, 2, 1, D("5.00"), None),
        (10, day("2023-01-01"), 1, D("-1.00"), D("1.00"), 1, 1, D("-1.00"), D("10.00")),
        (10, day("2023-03-01"), 1, None, zero, 1, None, None, None),
    ]


def test_monthly_revenue_shares_ranks(spark):
    lines = [(1, 2, "2023-01-31"), (1, -3, "2023-01-01"), (1, None, "2023-01-01"), (2, 4, "2023-01-02"), (3, 2, "2023-01-02"), (4, 1, "2023-01-02"),
             (5, None, "2023-01-02"), (None, 9, "2023-01-02"), (99, 9, "2023-01-02"), (1, 1, None), (1, 1, "2023-02-01")]
    sales = spark.createDataFrame([(p, q, day(d) if d else None) for p, q, d in lines], "product_id long, quantity int, sale_date date")
    products = spark.createDataFrame([(1, "one", D("1.50")), (2, "two", D("1.00")), (3, "three", D("2.00")), (4, "four", None), (5, "five", D("1.00"))],
                                     "id long, name string, price decimal(18,2)")
    got = [tuple(r) for r in product_sales.monthly_revenue(sales, products).orderBy("month", "product_id").collect()]
    month = day("2023-01-01")
    assert got == [(month, 1, "one", 2, 3, D("-1.50"), 3), (month, 2, "two", 4, 0, D("4.00"), 1), (month, 3, "three", 2, 0, D("4.00"), 1),
                   (month, 4, "four", 1, 0, None, None), (month, 5, "five", 0, 0, None, None), (day("2023-02-01"), 1, "one", 1, 0, D("1.50"), 1)]


def test_kept_history_never_changes(spark, store):
    def readings(*rows):
        table = spark.createDataFrame([(i, s, day(d), n, t) for i, (s, d, n, t) in enumerate(rows)],
                                      "visit_id long, store_id long, visit_date date, visitor_count int, t string")
        return table.withColumn("loaded_at", F.to_timestamp("t")).drop("t")

    first = [(1, "2023-01-01", 5, "2023-01-01 23:59:59"), (1, "2023-01-01", 7, "2023-01-02 00:00:00"), (2, "2023-01-02", None, "2023-01-02 12:00:00"),
             (None, "2023-01-02", 1, "2023-01-02 12:00:00")]
    assert store_visits.run_snapshot_history_as_loaded(store, readings(*first), "2023-01-01", "2023-01-02") == 2
    # Readings that turn up afterwards, even with early load times, leave stored days as they are.
    more = readings(*first, (1, "2023-01-01", 100, "2023-01-01 01:00:00"), (3, "2023-01-03", 4, "2023-01-03 01:00:00"), (3, "2023-01-02", 4, "2023-02-01 01:00:00"))
    assert store_visits.run_snapshot_history_as_loaded(store, more, "2023-01-01", "2023-01-03") == 1
    assert store_visits.run_snapshot_history_as_loaded(store, more, "2023-01-01", "2023-01-03") == 0
    assert len(store.applied_ids("store_visits_history")) == 3 and store.read("visits_without_store").count() == 1
    got = store_visits.history_with_late_readings(store.read("store_visits_history"), more, "2023-01-01", "2023-01-03").orderBy("run_date", "store_id")
    assert [tuple(r) for r in got.collect()] == [(day("2023-01-01"), 1, 1, 5, 1, 7), (day("2023-01-02"), 2, 1, None, 0, None),
                                                 (day("2023-01-02"), 3, 0, None, 1, 4), (day("2023-01-03"), 3, 1, 4, 0, None)]
