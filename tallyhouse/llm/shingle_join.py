"""Exact similarity join of documents on word n-grams, with signature trees.

Two documents link when their sets of n-grams are alike enough (Jaccard). The
join returns the connected groups and misses no link:

1. Documents with equal sets are one class from the start.
2. Alike sets share one of their first few elements in any common order of
   all n-grams. N-grams known to be frequent come last in that order, so a
   passage that many documents share brings together only those that hold
   little else.
3. Where classes meet, a signature tree passes over all that cannot be alike.
   What is left falls into small clusters; no link leads out of one.
4. Each cluster is joined exactly on its full sets, again through a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.components import components
from tallyhouse.llm.memory import released
from tallyhouse.llm.shingles import scramble, shingle_set, word_hashes
from tallyhouse.llm.signature_tree import at_width, bitmap, connect, possible
from tallyhouse.llm.tables import settled
from tallyhouse.sources import read_table


def _sets(texts: pd.Series, width: int) -> Iterator[np.ndarray]:
    return (shingle_set(words, width) for words in word_hashes(texts))


def frequent_shingles(docs: DataFrame, width: int, sample_rows: int = 8192, most: int = 200_000) -> np.ndarray:
    """N-grams that occur in several documents of a sample, from rare to frequent.

    They only order the elements of a set: a frequent one that is missing here
    costs time, not links. That is why a bounded sample will do.
    """
    rows = max(docs.count(), 1)

    @F.pandas_udf("array<long>")
    @released
    def elements(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([s.view(np.int64) for s in _sets(batch, width)], dtype=object)

    sampled = docs.where(F.pmod(F.xxhash64("id"), F.lit(rows)) < sample_rows)
    counted = sampled.select(F.explode(elements("text")).alias("shingle")).groupBy("shingle").count().where("count > 2")
    top = counted.orderBy(F.desc("count"), "shingle").limit(most).toPandas()
    return top["shingle"].to_numpy(dtype=np.int64)[::-1].view(np.uint64)


def first_elements(elements: np.ndarray, frequent: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """The elements of which alike sets share at least one; ``frequent`` is sorted, ``rank`` its order."""
    needed = len(elements) - -(-percent * len(elements) // 100) + 1
    if not len(frequent) or not len(elements):
        return elements[:needed]
    at = np.minimum(np.searchsorted(frequent, elements), len(frequent) - 1)
    late = np.where(frequent[at] == elements, rank[at] + 1, 0)
    return elements[np.argsort(late, kind="stable")[:needed]]


def sketch(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document (id, text): size and hash of its set, its first elements, and its bitmaps."""
    order = frequent_shingles(docs, width)
    by_value = np.argsort(order)
    sent = docs.sparkSession.sparkContext.broadcast((order[by_value], by_value))

    @F.pandas_udf("n_shingles long, set_id long, first array<long>, bits binary")
    @released
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for elements in _sets(batch, width):
                first = first_elements(elements, *sent.value, percent).view(np.int64)
                rows.append((len(elements), hash_of_set(elements), first, bitmap(elements).tobytes()))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_id", "first", "bits"])

    return docs.select("id", sketches("text").alias("s")).select("id", "s.*")


def hash_of_set(elements: np.ndarray) -> int:
    """One number for a sorted set of hashes."""
    odd = (elements ^ (elements >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return int((odd ^ (odd >> np.uint64(32))).sum(dtype=np.uint64).view(np.int64))


def _star(ids: np.ndarray, groups: np.ndarray) -> pd.DataFrame:
    """Links that hold each group together: every member to its first."""
    tied = np.flatnonzero(groups != np.arange(len(groups)))
    return pd.DataFrame({"a": ids[tied], "b": ids[groups[tied]]})


def possible_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that tie together all classes that may be alike, a few per class."""
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in _runs(batches, "element"):
            ids, lengths = rows["set_id"].to_numpy(), np.diff(np.append(starts, len(rows)))
            # Copies with few changes meet at dozens of elements in the same company: that is one meeting.
            company = np.add.reduceat(scramble(ids.view(np.uint64)), starts).view(np.int64)
            several = np.repeat(lengths > 1, lengths)
            yield pd.DataFrame({"meeting": np.repeat(company, lengths)[several], "set_id": ids[several]}).drop_duplicates()

    def tie(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in _runs(batches, "meeting"):
            ids, sizes = rows["set_id"].to_numpy(), rows["n_shingles"].to_numpy()
            maps = [np.frombuffer(b, dtype=np.uint64) for b in rows["bits"]]
            widths, ends = np.fromiter(map(len, maps), dtype=np.int64), np.append(starts[1:], len(rows))
            # Most meetings are of two; they are looked at together, by width.
            twos = starts[ends - starts == 2]
            narrow, wide = (choose(widths[twos], widths[twos + 1]) for choose in (np.minimum, np.maximum))
            for width in np.unique(narrow):
                a = twos[(narrow == width) & (wide <= 2 * width)]
                if len(a):
                    left, right = (at_width((maps[i] for i in side), width) for side in (a, a + 1))
                    a = a[possible(sizes[a], left, sizes[a + 1], right, percent)]
                    yield pd.DataFrame({"a": ids[a], "b": ids[a + 1]})
            for first, end in zip(starts, ends, strict=True):
                if end - first > 2:
                    met = slice(first, end)
                    yield _star(ids[met], connect(sizes[met], maps[met], percent))

    elements = classes.select("set_id", F.explode("first").alias("element"))
    meetings = elements.repartition("element").sortWithinPartitions("element", "set_id").mapInPandas(released(meet), "meeting long, set_id long").distinct()
    company = meetings.join(classes.select("set_id", "n_shingles", "bits"), "set_id")
    return company.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(released(tie), "a long, b long").distinct()


def exact_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that tie together the linked classes of each cluster; ``members`` holds (cluster, set_id, text)."""
    @F.pandas_udf("binary")
    @released
    def elements(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([s.tobytes() for s in _sets(batch, width)], dtype=object)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in _runs(batches, "cluster"):
            for cluster in np.split(np.arange(len(rows)), starts[1:]):
                sets = [np.frombuffer(e, dtype=np.uint64) for e in rows["elements"].iloc[cluster]]
                yield _star(rows["set_id"].to_numpy()[cluster], connect_exactly(sets, percent))

    sets = members.select("cluster", "set_id", elements("text").alias("elements"))
    return sets.repartition("cluster").sortWithinPartitions("cluster").mapInPandas(released(join), "a long, b long")


def _runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows sorted by a key, with the place where each key starts; no key is spread over two tables."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        values = batch[key].to_numpy()
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(batch) else []
        if len(starts) and held and held[-1][key].iloc[-1] != values[0] or len(starts) > 1:
            # The last key of this batch may go on in the next one.
            held.append(batch.iloc[:starts[-1]])
            rows = pd.concat(held, ignore_index=True)
            values = rows[key].to_numpy()
            yield rows, np.flatnonzero(np.append(True, values[1:] != values[:-1]))
            held = [batch.iloc[starts[-1]:]]
        elif len(batch):
            held.append(batch)
    if held:
        rows = pd.concat(held, ignore_index=True)
        values = rows[key].to_numpy()
        yield rows, np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def connect_exactly(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number per set, linking exactly those with 100 * common elements >= percent * all elements."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    # Elements that two sets or more hold are numbered; no other can be common.
    _, number, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    columns = np.cumsum(shared) - 1
    held = [columns[n[shared[n]]] for n in np.split(number, np.cumsum(sizes)[:-1])]

    place = np.full(int(shared.sum()) + 1, -1)

    def table(rows: np.ndarray, width: int) -> np.ndarray:
        out = np.zeros((len(rows), width + 1), dtype=np.float32)
        for row, i in zip(out, rows, strict=True):
            row[place[held[i]]] = 1
        return out[:, :-1]

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = np.unique(np.concatenate([held[i] for i in a]))
        place[both] = np.arange(len(both))
        common = (table(a, len(both)) @ table(b, len(both)).T).astype(np.int64)
        place[both] = -1
        return 100 * common >= percent * (sizes[a][:, None] + sizes[b] - common)

    return connect(sizes, [bitmap(s) for s in sets], percent, alike)


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose n-gram sets are ``percent`` alike or more: (<key>, n_shingles, component_id).

    ``component_id`` is the smallest key that a document reaches over links,
    itself included. Texts of fewer than ``width`` words count as one n-gram;
    null texts and texts without words have an empty set and link with nothing.
    Keys must be unique and not null; they can be of any type that has an order.
    """
    plain = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = settled(sketch(plain, width, percent), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = settled(filled.groupBy("set_id").agg(
        F.min("id").alias("id"), *(F.any_value(c).alias(c) for c in ("n_shingles", "first", "bits"))), "classes")
    clusters = settled(components(possible_links(classes, percent)).select(F.col("node").alias("set_id"), F.col("component").alias("cluster")), "clusters")
    members = clusters.join(classes.select("set_id", "id"), "set_id").join(plain, "id").select("cluster", "set_id", "text")
    linked = components(exact_links(members, width, percent)).select(F.col("node").alias("set_id"), F.col("component").alias("linked"))
    grouped = classes.select("set_id", "id").join(linked, "set_id", "left").select("set_id", "id", F.coalesce("linked", "set_id").alias("linked"))
    smallest = grouped.groupBy("linked").agg(F.min("id").alias("component_id"))
    named = grouped.join(smallest, "linked").select("set_id", "component_id")
    rows = sketches.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    return rows.join(named, "set_id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def similar_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by likeness of 85 percent or more on runs of four words."""
    return join_similar(read_table(spark, source_dir, "documents"), width=4, percent=85)
