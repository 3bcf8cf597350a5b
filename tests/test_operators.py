"""Operators on small inputs built here: checks, merge, ranking, windows, replay."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyhouse.functions import in_window, loaded_before_run, strict_total, utc_date, utc_midnight
from tallyhouse.operators import (
    exact_copies,
    key_violations,
    key_violations_with_copies,
    merge_additive,
    missed_by_runs,
    most_frequent,
    orphans,
    replay,
    rows,
    sum_of,
    top_k,
    top_k_per_group,
)


def d(s):
    return dt.date.fromisoformat(s)


def test_windows(spark):
    df = spark.createDataFrame([(d("2023-05-01"),), (d("2023-05-02"),), (d("2023-05-03"),), (None,)], "x date")
    closed = [r[0] for r in df.where(in_window("x", "2023-05-02")).collect()]
    disjoint = [r[0] for r in df.where(in_window("x", "2023-05-02", window="disjoint")).collect()]
    assert sorted(closed) == [d("2023-05-01"), d("2023-05-02")]
    assert disjoint == [d("2023-05-02")]


def test_utc_helpers_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1,)], "a int").select(
            F.unix_seconds(utc_midnight("2023-05-05")).alias("s"),
            utc_date(F.timestamp_seconds(F.lit(1683244800 - 1))).alias("before"),
            loaded_before_run(F.timestamp_seconds(F.lit(1683244800 - 1)), "2023-05-04").alias("seen"),
            loaded_before_run(F.timestamp_seconds(F.lit(1683244800)), "2023-05-04").alias("late"))
        row = df.collect()[0]
        assert row["s"] == 1683244800
        assert row["before"] == d("2023-05-04")
        assert row["seen"] is True and row["late"] is False
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_strict_total(spark):
    df = spark.createDataFrame([(1, 5), (1, None), (2, 3), (2, 4)], "k int, v int")
    got = dict(df.groupBy("k").agg(strict_total("v").alias("s")).collect())
    assert got == {1: None, 2: 7}


def test_key_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")], "id bigint, v string")
    kv = sorted(key_violations(df, ["id"]).collect(), key=lambda r: (r[0] is None, r[0]))
    assert [tuple(r) for r in kv] == [(1, 2), (2, 2), (None, 1)]
    kc = {r["id"]: (r["n_rows"], r["n_distinct_rows"]) for r in key_violations_with_copies(df, ["id"]).collect()}
    assert kc == {1: (2, 1), 2: (2, 2), None: (1, 1)}
    copies = [tuple(r) for r in exact_copies(df).collect()]
    assert copies == [(1, "a", 2)]


def test_orphans_let_null_pass(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 12), (5, 12)], "id bigint, ref bigint")
    parent = spark.createDataFrame([(10,), (11,), (11,)], "pk bigint")
    assert sorted(r["id"] for r in orphans(child, parent, "ref", "pk").collect()) == [4, 5]


def test_merge_additive(spark):
    target = spark.createDataFrame([(1, 2, D("1.00")), (2, 1, None), (3, 1, D("3.00"))],
                                   "k bigint, n bigint, s decimal(18,2)")
    delta = spark.createDataFrame([(1, 1, D("0.50")), (3, 1, None), (4, 5, D("4.00"))],
                                  "k bigint, n bigint, s decimal(18,2)")
    got = sorted(tuple(r) for r in merge_additive(target, delta, ["k"], ["n", "s"]).collect())
    assert got == [(1, 3, D("1.50")), (2, 1, None), (3, 2, None), (4, 5, D("4.00"))]
    assert merge_additive(target, delta, ["k"], ["n", "s"]).schema == target.schema


def test_most_frequent_ties_by_first_position(spark):
    # Categories in file order, with an empty value and the text \N (made up for the test).
    values = ["writer", "actor", "actor", "director", "writer", "", "\\N"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "category string, pos bigint")
    top3 = [tuple(r) for r in most_frequent(df, "category", 3, position="pos").collect()]
    assert top3 == [("writer", 2), ("actor", 2), ("director", 1)]
    top10 = [tuple(r) for r in most_frequent(df, "category", 10, position="pos").collect()]
    assert top10[3:] == [("", 1), ("\\N", 1)]


def test_top_k_and_per_group(spark):
    df = spark.createDataFrame([(g, i, v) for g in range(3) for i, v in enumerate([5, 9, 9, 1, 7])],
                               "g int, id int, v int")
    best = [tuple(r) for r in top_k(df.where("g = 0"), [F.col("v").desc(), F.col("id")], 3).collect()]
    assert best == [(1, 0, 1, 9), (2, 0, 2, 9), (3, 0, 4, 7)]
    per = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 2)
    assert sorted((r["g"], r["rank"], r["id"]) for r in per.collect()) == [
        (g, r, i) for g in range(3) for r, i in [(1, 1), (2, 2)]]


def _fold_daily(rows_, first, last, window):
    """Brute force: run the daily job day by day in plain Python."""
    summary = {}
    day = first
    while day <= last:
        lo = day - dt.timedelta(days=1)
        picked = [r for r in rows_ if r[1] is not None and (lo <= r[1] <= day if window == "closed" else r[1] == day)]
        delta = {}
        for k, _, v in picked:
            n, s, nn = delta.get(k, (0, 0, 0))
            delta[k] = (n + 1, s + (v or 0), nn + (v is not None))
        for k, (n, s, nn) in delta.items():
            s = s if nn else None
            if k in summary:
                on, os_ = summary[k]
                summary[k] = (on + n, None if os_ is None or s is None else os_ + s)
            else:
                summary[k] = (n, s)
        day += dt.timedelta(days=1)
    return sorted((k, n, s) for k, (n, s) in summary.items())


def test_replay_equals_daily_fold(spark):
    rnd = random.Random(7)
    base = d("2023-04-25")
    data = [(rnd.randint(1, 5), None if rnd.random() < 0.05 else base + dt.timedelta(days=rnd.randint(0, 12)),
             None if rnd.random() < 0.1 else rnd.randint(-5, 50)) for _ in range(400)]
    df = spark.createDataFrame(data, "k int, day date, v int")
    for window in ("closed", "disjoint"):
        got = replay(df, "day", ["k"], {"n": rows(), "s": sum_of("v")}, d("2023-04-27"), d("2023-05-04"), window)
        assert sorted(tuple(r) for r in got.collect()) == _fold_daily(data, d("2023-04-27"), d("2023-05-04"), window)


def test_replay_disjoint_equals_plain_totals_without_nulls(spark):
    data = [(k, d("2023-05-01") + dt.timedelta(days=i % 5), i) for i in range(50) for k in (1, 2)]
    df = spark.createDataFrame(data, "k int, day date, v int")
    got = replay(df, "day", ["k"], {"n": rows(), "s": sum_of("v")}, "2023-05-01", "2023-05-05", "disjoint")
    plain = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"))
    assert sorted(got.collect()) == sorted(plain.collect())


def test_results_do_not_depend_on_partitioning(spark):
    data = [(i % 7, d("2023-05-01") + dt.timedelta(days=i % 4), i) for i in range(300)]
    df = spark.createDataFrame(data, "k int, day date, v int")
    m = {"n": rows(), "s": sum_of("v")}
    one = replay(df.coalesce(1), "day", ["k"], m, "2023-05-01", "2023-05-04")
    many = replay(df.repartition(13), "day", ["k"], m, "2023-05-01", "2023-05-04")
    assert sorted(one.collect()) == sorted(many.collect())


def test_exact_copies_narrowed_equals_plain(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d"), (3, None),
                                (3, None)], "id bigint, v string")
    plain = sorted(exact_copies(df).collect(), key=str)
    narrowed = sorted(exact_copies(df, narrow_by=["id"]).collect(), key=str)
    assert plain == narrowed and len(plain) == 3


def test_rows_with_key_violations(spark):
    from tallyhouse.operators import rows_with_key_violations

    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id bigint, v string")
    got = sorted((r["v"], r["n_rows"]) for r in rows_with_key_violations(df, ["id"]).collect())
    assert got == [("a", 2), ("b", 2), ("d", 1)]


def test_insert_by_position_casts_to_the_spec(spark):
    from tallyhouse.catalog import TableSpec, conform_by_position

    spec = TableSpec("t", "id bigint, qty int, day date")
    df = spark.createDataFrame([("7", 3, "2023-05-01")], "a string, b bigint, c string")
    row = conform_by_position(df, spec).collect()[0]
    assert tuple(row) == (7, 3, d("2023-05-01")) and conform_by_position(df, spec).columns == ["id", "qty", "day"]


def test_rows_missed_by_the_last_run(spark):
    rows = spark.createDataFrame(
        [("2023-06-29", "2023-06-30 23:59:59", "seen by the last run"), ("2023-06-29", "2023-07-01 00:00:00", "missed"),
         ("2023-06-30", "2023-06-30 23:59:59", "seen by its own run"), ("2023-06-30", "2023-07-01 00:00:00", "missed"),
         ("2023-06-28", "2023-06-30 00:00:00", "missed"), (None, "2023-07-05 00:00:00", "without date")],
        "d string, t string, what string").select(F.col("d").cast("date").alias("d"), F.to_timestamp("t").alias("t"), "what")
    missed = rows.where(missed_by_runs("d", "t", last_ds="2023-06-30"))
    assert [r["what"] for r in missed.collect()] == ["missed"] * 3
