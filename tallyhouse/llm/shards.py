"""Sharding by a hierarchical weighted hash tree.

A row descends from region to rack to shard. At each level every child draws
a number from a hash of the row's key and the child's name, scaled by the
child's weight, and the best draw wins. A child of twice the weight gets twice
the rows, and when a weight changes, rows move only into or out of that child:
the draws of its siblings stay as they were. So movement is confined to the
subtrees whose weights change, and a new shard in a region of its own takes
rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyhouse.llm.tables import settled
from tallyhouse.sources import read_table

#: Weights of shards by region and rack: tree[region][rack] holds (shard number, weight) pairs.
Tree = list[list[list[tuple[int, float]]]]


def even_tree(shards: int, racks: int = 4, shards_per_rack: int = 2) -> Tree:
    """Shards of weight 1, filled up rack by rack and region by region."""
    numbers = [(shard, 1.0) for shard in range(shards)]
    filled = [numbers[i:i + shards_per_rack] for i in range(0, shards, shards_per_rack)]
    return [filled[i:i + racks] for i in range(0, len(filled), racks)]


def _total(node: list | tuple) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(_total, node))


def _winner(key: Column, level: str, parent: Column, weights: list[list[float]]) -> Column:
    """Number of the child with the best weighted draw; ``weights`` holds the children's weights per parent."""
    draws = []
    for child in range(max(map(len, weights))):
        uniform = F.xxhash64(F.lit(level), parent, F.lit(child), key) / F.lit(2.0 ** 64) + 0.5
        weight = F.element_at(F.array(*(F.lit(float(w[child]) if child < len(w) else 0.0) for w in weights)), parent + 1)
        draw = -F.ln(F.greatest(uniform, F.lit(1e-300))) / weight
        draws.append(F.when(weight > 0, F.struct(draw.alias("draw"), F.lit(child).alias("child"))))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["child"]


def assign_shards(rows: DataFrame, key: str, tree: Tree, output: str = "shard") -> DataFrame:
    """Add the shard of each row, decided by its key and the tree alone. Subtrees without weight get no rows."""
    if _total(tree) <= 0:
        raise ValueError("the tree holds no shard with a weight")
    width = max(map(len, tree))
    racks = [rack for region in tree for rack in region + [[]] * (width - len(region))]
    depth = max(map(len, racks))
    numbers = F.array(*(F.lit(int(shard)) for rack in racks for shard, _ in rack + [(-1, 0.0)] * (depth - len(rack))))
    name = F.col(key)
    return (
        rows.withColumn("_region", _winner(name, "region", F.lit(0), [[_total(region) for region in tree]]))
        .withColumn("_rack", F.col("_region") * width + _winner(
            name, "rack", F.col("_region"), [[_total(rack) for rack in region] for region in tree]))
        .withColumn("_place", F.col("_rack") * depth + _winner(
            name, "shard", F.col("_rack"), [[weight for _, weight in rack] for rack in racks]))
        .withColumn(output, F.element_at(numbers, F.col("_place") + 1)).drop("_region", "_rack", "_place"))


def shard_slots(rows: DataFrame, key: str, rows_per_range: int = 4096) -> DataFrame:
    """Add ``slot``, the place of each row in its ``shard``, counted from 0 without gaps.

    Rows are ordered by a hash of the key. Ranges of that hash are counted
    first, so that no task sorts more than one range of a shard.
    """
    ranges = max(1, rows.count() // rows_per_range)
    placed = rows.withColumn("_draw", F.xxhash64(F.lit("slot"), key)).withColumn(
        "_range", F.floor((F.col("_draw") / F.lit(2.0 ** 64) + 0.5) * ranges).cast("long"))
    before = W.partitionBy("shard").orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_range").count().select(
        "shard", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = W.partitionBy("shard", "_range").orderBy("_draw", key)
    return (placed.withColumn("_row", F.row_number().over(within)).join(starts, ["shard", "_range"])
            .withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("long")).drop("_draw", "_range", "_row", "_start"))


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal documents into the shards of ``tree``, and show where each would be in ``grown``.

    Returns (<key>, size, text_crc32, law, shard, slot, grown_shard). ``size``
    is what a shard stores: the UTF-8 bytes of the text and 16 for the row.
    The law is ``key``: equal keys always share a shard, whatever their text;
    a null key counts as one key. A null text has no bytes.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    # The texts are read once, for their size and checksum; only short rows are moved.
    short = docs.select(
        F.col(key), (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).cast("long").alias("text_crc32"), F.lit("key").alias("law"))
    dealt = settled(assign_shards(assign_shards(short, key, tree), key, grown, "grown_shard"), "shards")
    return shard_slots(dealt, key).select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards, and in 41."""
    return shard_documents(read_table(spark, source_dir, "documents"), even_tree(40), even_tree(41))
