"""Hard negatives against a loop over all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.hard_negatives import ThresholdIndex, first_in_windows, mine_hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, score string, id string"


def by_hand(rows, is_anchor, low=30, high=90):
    known = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, *_ in rows
             if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in known.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a)
        for far, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and low * -far <= 100 * -s <= high * -far]
            out |= {(a, p, rank, i, -far, s) for rank, (i, s) in enumerate(fits[:10], 1)}
    return out


def made_up_rows(n, dims, seed):
    rnd = np.random.default_rng(seed)
    centres = rnd.standard_normal((6, dims)) / 4
    rows = []
    for i in range(n):
        label = int(rnd.integers(5))
        v = centres[label if rnd.random() < 0.7 else 5] + rnd.standard_normal(dims) / 8 * (1 + (i % 3))
        rows.append((i, v.tolist(), label, "x", "y"))
    rows[10:40] = [(i, rows[9][1], i % 3, "x", "y") for i in range(10, 40)]
    rows[50] = (50, rows[50][1], 77, "x", "y")
    rows[60:66] = [(60, None, 1, "x", "y"), (61, rows[1][1], None, "x", "y"), (62, [None] * dims, 1, "x", "y"),
                   (63, [float("nan")] * dims, 1, "x", "y"), (64, [float("inf")] * dims, 1, "x", "y"), (65, [0.0] * dims, 1, "x", "y")]
    return rows


@pytest.mark.parametrize("dims", [3, 20])
def test_hard_negatives_of_all_anchors(spark, dims):
    rows = made_up_rows(700, dims, dims)
    table = spark.createDataFrame(rows + rows[:30], ROWS)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    want = by_hand(rows, lambda i: i % 5 == 0)
    assert len(got) == len(want) > 1000 and set(got) == want


def test_index_finds_every_pair_over_its_threshold():
    rnd = np.random.default_rng(1)
    vectors = np.floor(rnd.standard_normal((500, 30)) * 40 * rnd.random((500, 1)))
    anchors = np.floor(rnd.standard_normal((20, 30)) * 40)
    scores = vectors @ anchors.T
    for share in (99.9, 90, 10, 0):
        least = np.percentile(scores, share, axis=0)
        row, anchor, score = ThresholdIndex(vectors).at_least(anchors, least)
        assert set(zip(row, anchor)) == set(zip(*np.nonzero(scores >= least)))
        assert (score == scores[row, anchor]).all()


def test_many_blocks_give_what_one_does(spark):
    rows = spark.createDataFrame([(i, label, v) for i, v, label, *_ in made_up_rows(400, 8, 2)[70:]], "id long, label int, vector array<double>")
    asking = rows.where("id % 9 = 0").select("*", F.array(F.lit(-0.5), F.lit(0.0)).alias("low"), F.array(F.lit(1.5), F.lit(9.0)).alias("high"))
    whole = rows.select("id", "label", F.transform("vector", lambda x: F.round(x * 8)).alias("vector"))
    asking = asking.withColumn("vector", F.transform("vector", lambda x: F.round(x * 8)))
    one, many = (sorted(map(tuple, first_in_windows(whole, asking, 4, False, block_rows=r, block_anchors=a).collect())) for r, a in ((4096, 4096), (50, 10)))
    assert one == many and one


def test_tables_without_anchors_or_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    assert mine_hard_negatives(empty, F.col("vec_id") % 5 == 0).count() == 0
    lone = spark.createDataFrame([(5, [1.0, 2.0], 1, "x", "y"), (6, [1.0, 2.0, 3.0], 1, "x", "y"), (None, [1.0, 2.0], 1, "x", "y")], ROWS)
    assert mine_hard_negatives(lone, F.col("vec_id") % 5 == 0).count() == 0
