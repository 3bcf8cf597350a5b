"""Dropping lines that earlier documents already hold, batch by batch.

What is known of earlier batches is a set of sorted runs: bucketed tables of
line hashes, each line in one run only. A new batch is reduced to its distinct
lines, merge-anti-joined with every run, and what is left becomes a run of its
own. When a level holds ``fanout`` runs they are compacted into one run of the
next level, so a long history stays a handful of tables.

A run also names the document that each line belongs to. Cleaning a batch then
joins documents with the lines they own, never equal lines with each other:
a line that a third of all documents repeat is folded before the shuffle and
is a single row after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import workspace
from tallyhouse.sources import read_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WHITE = " \t\n\v\f\r"


@dataclass(frozen=True)
class Run:
    """A table of known lines: two hashes of the line and the document that keeps it."""

    table: str
    level: int = 0


def line_key(line: Column) -> Column:
    """What makes lines equal: white space at both ends and the case of A-Z don't count."""
    plain = F.btrim(line, F.lit(_WHITE))
    # In a line of ASCII alone both do the same, and lower() is several times faster.
    return F.when(F.octet_length(plain) == F.char_length(plain), F.lower(plain)).otherwise(F.translate(plain, _UPPER, _UPPER.lower()))


def sorted_contains(values: Column, value: Column) -> Column:
    """Whether a sorted array holds a value, by binary search."""
    steps = F.transform(F.sequence(F.length(F.bin(F.size(values))) - 1, F.lit(0), F.lit(-1)), lambda i: F.call_function("shiftleft", F.lit(1), i))
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(values, at + step - 1) <= value, at + step).otherwise(at))
    return F.coalesce(F.get(values, place - 1) == value, F.lit(False))


def _write_run(lines: DataFrame, level: int, buckets: int) -> Run:
    run = Run(f"known_lines_{uuid.uuid4().hex}", level)
    (lines.repartition(buckets, "h1", "h2").write.bucketBy(buckets, "h1", "h2").sortBy("h1", "h2")
     .option("path", workspace(lines.sparkSession, "known-lines")).saveAsTable(run.table))
    return run


def drop_known_lines(
    docs: DataFrame, runs: tuple[Run, ...] = (), key: str = "doc_id", text: str = "text", shortest: int = 10, fanout: int = 4,
) -> tuple[DataFrame, tuple[Run, ...]]:
    """Clean one batch of documents; returns it and the runs to pass on with the next batch.

    A line of at least ``shortest`` characters stays only in the first document
    that holds it: one of an earlier batch, else the one with the smallest key.
    All of that document's copies of the line stay. Shorter lines always stay.
    The result has the columns of ``docs`` with the new text, ``n_lines``
    (before) and ``n_dropped``, replacing columns of these names.

    Null and empty texts are one empty line. Rows with the same key count as
    one document; rows without a key keep all their lines and claim none. If a
    batch fails, pass the same runs again: it has changed none of them.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def lines(column: str) -> Column:
        return F.split(F.coalesce(F.col(column), F.lit("")), "\n", -1)

    held = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("owner"), F.explode(F.transform(lines(text), line_key)).alias("line"))
    # One hash of 64 bits would take some different lines of a large corpus for equal.
    hashed = held.where(F.char_length("line") >= shortest).select("owner", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    new = hashed.groupBy("h1", "h2").agg(F.min("owner").alias("owner"))
    for run in runs:
        new = new.join(spark.table(run.table).hint("merge"), ["h1", "h2"], "left_anti")
    own = _write_run(new, 0, buckets)

    owned = spark.table(own.table).groupBy("owner").agg(F.sort_array(F.collect_list("h1")).alias("owned"))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("owner")).join(owned, "owner", "left")
    owned_here = F.coalesce("owned", F.array().cast("array<long>"))
    keyed = F.transform(lines(f"row.`{text}`"), lambda line: F.struct(line.alias("line"), line_key(line).alias("key")))
    kept = F.filter(keyed, lambda line: F.col("owner").isNull() | (F.char_length(line["key"]) < shortest) | sorted_contains(owned_here, F.xxhash64(line["key"])))
    counted = rows.select("row", F.size(lines(f"row.`{text}`")).alias("n_lines"), F.transform(kept, lambda line: line["line"]).alias("kept"))
    rest = [F.array_join("kept", "\n").alias(c) if c == text else F.col(f"row.`{c}`")
            for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    clean = counted.select(*rest, "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"))
    return clean, compacted((*runs, own), fanout, spark, buckets)


def compacted(runs: tuple[Run, ...], fanout: int, spark: SparkSession, buckets: int) -> tuple[Run, ...]:
    """Merge the runs of each level that has ``fanout`` of them into one of the next level."""
    level = 0
    while any(run.level >= level for run in runs):
        full = [run for run in runs if run.level == level]
        if len(full) >= fanout:
            merged = _write_run(reduce(DataFrame.unionByName, (spark.table(run.table) for run in full)), level + 1, buckets)
            runs = (*(run for run in runs if run.level != level), merged)
        level += 1
    return runs


def in_key_order(docs: DataFrame, key: str, batches: int) -> Iterator[DataFrame]:
    """Cut documents into batches of about equal size with ever larger keys; null keys come in the first."""
    cuts = sorted(set(docs.approxQuantile(key, [i / batches for i in range(1, batches)], 0.01)))
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        above = F.lit(True) if low is None else F.col(key) > low
        below = F.lit(True) if high is None else F.col(key) <= high
        yield docs.where(above & below | F.col(key).isNull() if low is None else above & below)


def first_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that documents of smaller id hold, cleaned in six batches."""
    runs: tuple[Run, ...] = ()
    clean = []
    for batch in in_key_order(read_table(spark, source_dir, "documents").select("doc_id", "text"), "doc_id", batches=6):
        part, runs = drop_known_lines(batch, runs)
        clean.append(part)
    return reduce(DataFrame.unionByName, clean).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
