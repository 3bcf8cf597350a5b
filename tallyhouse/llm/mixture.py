"""Mixing sources of text to target weights.

Every document gets a hash-random key. Within each source the keys are sorted
by ranges, prefix sums over the ranges give each document its place in words,
and the source is cut exactly where its budget ends; a budget larger than the
source starts over, so that its documents repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyhouse.llm.tables import settled
from tallyhouse.sources import read_table

#: A word is a stretch without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: str) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str = "source", size: str = "size", most: int = 3) -> DataFrame:
    """Words that each source should give: (source, source_size, target).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and
    share the words of all of them. No target exceeds ``most`` times its
    source; what that leaves over is shared again by weight.

    The rule amounts to one level L with target = min(weight * L, most * size).
    The sources that stop at their limit are those with the smallest limit per
    weight, so running sums in that order find L. This works on one row per source.
    """
    per_source = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    in_order = W.orderBy(F.col("source").asc_nulls_last())
    weighed = per_source.select("source", "source_size", (1 + (F.row_number().over(in_order) - 1) % 3).alias("weight"),
                                (F.col("source_size") * most).cast("double").alias("limit"))
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = by_limit.rowsBetween(W.unboundedPreceding, -1)
    everyone = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    levels = weighed.select(
        "*",
        # The level if exactly the sources before this one stopped at their limits.
        ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(stopped), F.lit(0.0)))
         / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(stopped), F.lit(0)))).alias("level"))
    # The first source whose limit is not below its share under that level stays free, and so do all after it.
    free = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.min(F.when(free, F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(everyone)["level"]
    return levels.select("source", "source_size", F.least(F.col("limit"), F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                most: int = 3, seed: int = 42, rows_per_range: int = 4096) -> DataFrame:
    """How much of each document the mix takes: (<key>, size, source_size, target, taken), sizes in words.

    A document is taken whole once per full round through its source, and once
    more if it lies before the place where the budget ends; the document at
    that place is taken up to it. So the words taken from a source add up to
    its rounded target. Null texts have no words and are taken with none. Keys
    need not be unique: rows alike in key and size share one place.
    """
    sizes = settled(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")), "sizes")
    targets = source_targets(sizes, most=most)
    ranges = max(1, sizes.count() // rows_per_range)
    draw = F.xxhash64(F.lit(seed), "key")
    # Keys are spread evenly, so equal stretches of them hold about as many rows each.
    keyed = sizes.withColumn("draw", draw).withColumn(
        "range", F.floor((F.col("draw") / F.lit(2.0 ** 64) + 0.5) * ranges).cast("long"))
    before = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = (keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .select("source", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")))
    planned = starts.alias("s").join(targets.alias("t"),
                                     F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "range", "start", "source_size", "target")
    within = W.partitionBy("source", "range").orderBy("draw", "key", "size").rowsBetween(W.unboundedPreceding, -1)
    placed = keyed.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = placed.alias("d").join(
        planned.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.range") == F.col("p.range")))
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - rounds * F.col("source_size") - F.col("start") - F.col("ahead")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return joined.select(F.col("d.key").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", most: int = 3) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as the mix takes them, in the same columns.

    The document at which a source's budget ends is cut behind the last word
    taken; an ``n_chars`` column follows its text. Rows with a repeated or null
    key are mixed like others, each by itself.
    """
    rows = docs.withColumn("_row", F.col(key))
    if not docs.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
        # Written once, so that the numbers stay with their rows.
        rows = settled(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    plan = mix_sources(rows, "_row", source, text, most).where("taken > 0").select("_row", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    copies = rows.join(plan, "_row").withColumn("_words", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("_taken") - 1) / F.col("_size"))),
        lambda i: F.least(F.col("_size"), F.col("_taken") - i * F.col("_size")))))
    # Splits before white space that follows a word: each piece but the first starts with its white space.
    pieces = F.split(F.col(text), _WORD_END, (F.col("_words") + 1).cast("int"))
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("_words").cast("int")), "")
    whole = copies.withColumn(text, F.when(F.col("_words") < F.col("_size"), cut).otherwise(F.col(text)))
    if "n_chars" in docs.columns:
        whole = whole.withColumn("n_chars", F.when(F.col("_words") < F.col("_size"), F.length(text).cast("long")).otherwise(F.col("n_chars")))
    return whole.select(*docs.columns)


def mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents: words taken of each, repeats counted."""
    return mix_sources(read_table(spark, source_dir, "documents"))
