"""Approximate nearest neighbours by cosine, with a forest of sorted hash strings.

Every tree hashes a vector to a 64-bit string, one random hyperplane per bit,
and keeps the strings sorted: rows that share a long prefix with a query lie
side by side. A search starts at the longest prefix matches of all trees and
climbs in step, one bit less in every tree at a time, until it has met enough
candidates; those are ranked by their exact cosine.

The indexed rows are dealt at random into blocks of bounded size, each with a
forest of its own, and every query visits every block. No block depends on
how the vectors cluster. Of a vector repeated a million times only the smallest
keys can be among the nearest, so the others are not indexed: they would fill a
search with candidates of one kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import settled
from tallyhouse.sources import read_table

_BITS = 64


def hash_strings(vectors: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """One 64-bit string per tree (rows) and vector (columns), the first bit highest."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((trees, vectors.shape[1], _BITS))
    weights = np.uint64(1) << np.arange(_BITS - 1, -1, -1, dtype=np.uint64)
    return np.stack([((vectors @ tree) > 0) @ weights for tree in planes])


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.rows = len(vectors)
        strings = hash_strings(vectors, trees, seed)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def ranges(self, strings: np.ndarray, wanted: int) -> np.ndarray:
        """Per tree and query, first and last position of the rows met when ``wanted`` of them are.

        ``strings`` holds the queries' hashes per tree. All trees climb from the
        full string to ever shorter prefixes together and stop together.
        """
        low, high = (np.zeros(strings.shape, dtype=np.int64) for _ in range(2))
        open_ = np.arange(strings.shape[1])
        for dropped in range(_BITS + 1):
            rest = np.uint64(2 ** dropped - 1)
            for tree, (own, sorted_) in enumerate(zip(strings[:, open_], self.strings, strict=True)):
                low[tree, open_] = np.searchsorted(sorted_, own & ~rest, side="left")
                high[tree, open_] = np.searchsorted(sorted_, own | rest, side="right")
            open_ = open_[(high - low)[:, open_].sum(axis=0) < wanted]
            if not len(open_):
                break
        return np.stack([low, high])

    def candidates(self, strings: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, the rows it meets, each once."""
        low, high = self.ranges(strings, wanted)
        for query in range(strings.shape[1]):
            met = np.zeros(self.rows, dtype=bool)
            for order, first, last in zip(self.order, low[:, query], high[:, query], strict=True):
                met[order[first:last]] = True
            yield np.flatnonzero(met)


def nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    trees: int = 32, meets_per_row: float = 0.75, block_rows: int = 16384, seed: int = 7,
) -> DataFrame:
    """The ``k`` rows of ``index`` nearest to each row of ``queries``: (query_id, rank, <key>, score).

    ``score`` is the cosine of the original vectors in double precision; equal
    scores go to the smaller key. A query never finds the row with its own key,
    and gets fewer than ``k`` rows only where the index holds no more. In each
    block a query climbs until the trees together have met ``meets_per_row``
    times the block's rows, each once per tree: more finds more true neighbours
    and costs more time. Repeated rows count once. Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do null keys; vectors of another length than
    the query's are not compared with it.
    """
    def usable(rows: DataFrame) -> DataFrame:
        doubles = F.col(vector).cast("array<double>")
        finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.select(F.col(key).cast("long").alias("id"), doubles.alias("vector"))
                .where(F.col("id").isNotNull() & finite & F.exists(F.col("vector"), lambda x: x != 0)))

    # Equal vectors are equally near: k of them, and one more in case the query is among them, fill every place.
    smallest = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    indexed = settled(usable(index).withColumn("copy", smallest).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    blocks = max(1, -(-indexed.count() // block_rows))
    dealt = indexed.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("asks", F.lit(False))
    asked = usable(queries).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(True))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        for _, same_length in block.groupby(block["vector"].map(len)):
            rows, asking = (kind.drop_duplicates("id") for kind in (same_length[~same_length["asks"]], same_length[same_length["asks"]]))
            if rows.empty or asking.empty:
                continue
            vectors, wanted = np.stack(rows["vector"].to_numpy()), np.stack(asking["vector"].to_numpy())
            ids, norms = rows["id"].to_numpy(), np.sqrt((vectors * vectors).sum(axis=1))
            forest = PrefixForest(vectors / norms[:, None], trees, seed)
            query_norms = np.sqrt((wanted * wanted).sum(axis=1))
            strings = hash_strings(wanted / query_norms[:, None], trees, seed)
            enough = max(meets_per_row * len(rows), trees * (k + 1))
            for i, (query, met) in enumerate(zip(asking["id"], forest.candidates(strings, enough), strict=True)):
                met = met[ids[met] != query]
                score = (vectors[met] * wanted[i]).sum(axis=1) / (norms[met] * query_norms[i])
                best = np.lexsort((ids[met], -score))[:k]
                found.append(pd.DataFrame({"query_id": query, "id": ids[met][best], "score": score[best]}))
        return pd.concat(found)

    per_block = dealt.unionByName(asked).groupBy("block").applyInPandas(search, "query_id long, id long, score double")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id", "score"))), 1, k)
    ranked = per_block.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "found"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("found.id").alias(key), "found.score")


def neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"))
