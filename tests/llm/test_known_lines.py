"""Line removal against a plain loop over the same documents, in one batch and in many."""

import random

from pyspark.sql import functions as F

from tallyhouse.llm.known_lines import drop_known_lines, in_key_order, sorted_contains

WHITE = " \t\n\v\f\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def by_hand(rows):
    """Text, lines before and lines dropped per document, for unique ids."""
    first, out = {}, {}
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < 10 or first.setdefault(key_of(x), i) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def made_up_texts(n):
    rnd = random.Random(5)
    common = ["  All Rights Reserved \t", "all rights reserved", "Été à la plage !", "ÉTÉ à la plage !", "short", "", "  ", "exactly10c", "only nine", "\v\fcontrol kept\r"]
    texts = ["\n".join(rnd.choice(common) if rnd.random() < 0.5 else f"line number {rnd.randrange(60)} here" for _ in range(rnd.randrange(12))) for _ in range(n)]
    return [*texts, None, "", "\n\n", "\n".join(f"long document line {i}" for i in range(3000)), texts[0]]


def cleaned(parts):
    rows = [r for part in parts for r in part.collect()]
    return {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in rows}, len(rows)


def test_lines_stay_in_their_first_document(spark):
    rows = list(enumerate(made_up_texts(120)))
    random.Random(6).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, owner string, n_lines string")
    whole, _ = drop_known_lines(docs)
    assert whole.columns == ["doc_id", "text", "owner", "n_lines", "n_dropped"]
    assert cleaned([whole]) == (by_hand(rows), len(rows))

    runs, parts = (), []
    for batch in in_key_order(docs, "doc_id", 5):
        part, runs = drop_known_lines(batch, runs, fanout=2)
        parts.append(part)
    assert cleaned(parts) == (by_hand(rows), len(rows))
    assert len(runs) < 5 and max(run.level for run in runs) == 2
    known = [spark.table(run.table).select("h1", "h2") for run in runs]
    lines = known[0].unionByName(known[1])
    assert lines.count() == lines.distinct().count()


def test_a_failed_batch_can_be_repeated(spark):
    first = spark.createDataFrame([(5, "known from before")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "Known from before\nnew in the second")], "doc_id long, text string")
    _, runs = drop_known_lines(first)
    drop_known_lines(second, runs)
    again, _ = drop_known_lines(second, runs)
    assert [r["text"] for r in again.collect()] == ["new in the second"]


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "the same long line"), (1, "the same long line"), (None, "the same long line"), (None, "the same long line"), (2, "the same long line")]
    clean, _ = drop_known_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in clean.collect()) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 1)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_known_lines(empty)[0].count() == 0
    assert [b.count() for b in in_key_order(empty, "doc_id", 4)] == [0]


def test_binary_search(spark):
    rows = spark.range(0, 40).select("id", F.when(F.col("id") % 7 > 0, F.sequence(F.lit(1), F.col("id"), F.lit(3))).otherwise(F.array().cast("array<long>")).alias("a"))
    searched = rows.select("a", F.transform(F.sequence(F.lit(-1), F.lit(45)), lambda x: sorted_contains(F.col("a"), x)).alias("found"))
    assert all(r["found"] == [x in r["a"] for x in range(-1, 46)] for r in searched.collect())
