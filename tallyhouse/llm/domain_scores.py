"""Scoring documents by cross-entropy difference.

Two n-gram models of the same form share one vocabulary: one learned from text
of the target domain, one from the whole corpus. A document scores by how much
better, per word, the target model predicts it than the background model does.
General fluency and length cancel out; what remains is likeness to the domain.

The models hold every word and word pair of the corpus, so they grow with it and
no task could load them. Documents are therefore dealt into blocks of bounded
size. A block counts its own words and pairs; tasks that each own a range of
them add up the counts of all blocks, and send every block the sums it needs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.shingles import scramble, word_hashes
from tallyhouse.llm.tables import settled
from tallyhouse.sources import read_table


#: Hashes of words and pairs have so many bits.
_BITS = 48
_SUMS = ["n_target", "n_words", "known_words", "known_pairs"]


def grams(words: np.ndarray) -> np.ndarray:
    """Hashes of each word (even), then of each word with the one before it (odd)."""
    before = np.concatenate([np.zeros(1, dtype=np.uint64), words[:-1]]) if len(words) else words
    pairs = scramble(before * np.uint64(3) + words)
    return np.concatenate([words & ~np.uint64(1), pairs | np.uint64(1)]) & np.uint64(2 ** _BITS - 1)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte, all lowest bytes first: small ones then compress well on their way."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.uint64), *parts])


def _documents(block: pa.Table) -> tuple[pa.ChunkedArray, list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys and grams of a block's documents, the distinct grams in rising order, and how often each occurs."""
    docs = block.filter(pc.invert(block["is_mark"]))
    found = [grams(words) for words in word_hashes(docs["text"].to_pylist())]
    return docs["key"], found, *np.unique(_joined(found), return_counts=True)


def _count(ranges: int, block: pa.Table) -> pa.Table:
    """The counts of one block, in one row per range of grams."""
    keys, found, seen, background = _documents(block)
    marked = set(block.filter(block["is_mark"])["key"].to_pylist())
    places, counts = np.unique(_joined([own for own, key in zip(found, keys.to_pylist(), strict=True) if key in marked]), return_counts=True)
    target = np.zeros_like(background)
    target[np.searchsorted(seen, places)] = counts
    bounds = np.searchsorted(seen, np.array([i * 2 ** _BITS // ranges for i in range(1, ranges)], dtype=np.uint64))
    rows = [(block["block"][0].as_py(), i, packed(np.diff(g, prepend=np.uint64(0))), packed(t), packed(b))
            for i, (g, t, b) in enumerate(zip(*(np.split(x, bounds) for x in (seen, target, background)), strict=True)) if len(g)]
    return pa.table(dict(zip(["block", "range", "grams", "target", "background"], zip(*rows), strict=True))) if rows else pa.table(
        {"block": pa.array([], pa.int64()), "range": pa.array([], pa.int64()), **{c: pa.array([], pa.binary()) for c in ("grams", "target", "background")}})


def _add_up(rows: pa.Table) -> pa.Table:
    """For every block that has grams of a range: their counts in the whole corpus, in the block's order.

    The first row also says how many words and distinct grams the range holds.
    """
    parts = [np.cumsum(unpacked(g)) for g in rows["grams"].to_pylist()]
    seen, place = np.unique(np.concatenate(parts), return_inverse=True)
    target, background = (np.bincount(place, np.concatenate([unpacked(c) for c in rows[name].to_pylist()])) for name in ("target", "background"))
    words = seen % 2 == 0
    of_range = [target[words].sum(), background[words].sum(), words.sum(), (~words).sum()]
    places = np.split(place, np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({"block": rows["block"], "range": rows["range"], "target": [packed(target[p]) for p in places],
                     "background": [packed(background[p]) for p in places],
                     **{name: np.array([n] + [0] * (len(parts) - 1), dtype=np.int64) for name, n in zip(_SUMS, of_range, strict=True)}})


def _log_counts(block: pa.Table, sums: pa.Table) -> pa.Table:
    """Per document: mean log of target over background counts, of its words and of its pairs."""
    keys, found, seen, _ = _documents(block)
    sums = sums.sort_by("range")
    target, background = (_joined([unpacked(c) for c in sums[name].to_pylist()]) for name in ("target", "background"))
    ratio = np.log((target + 1.0) / (background + 1.0))
    means = np.array([ratio[np.searchsorted(seen, own)].reshape(2, -1).mean(axis=1) if len(own) else (np.nan, np.nan) for own in found]).reshape(-1, 2)
    of_block = {name: np.array([sum(sums[name].to_pylist())] + [0] * (len(found) - 1), dtype=np.int64)[:len(found)] for name in _SUMS}
    return pa.table({"key": keys, "by_word": means[:, 0], "by_pair": means[:, 1], **of_block})


def score_domain(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
                 pair_weight: float = 0.5, block_bytes: int = 2 ** 23) -> DataFrame:
    """Score every whole text for likeness to the target domain: (<key>, domain_score).

    ``target`` holds the keys of the documents that stand for the domain; null,
    unknown and repeated ones make no difference. The score is the mean log
    ratio per word of the two models' probabilities; above 0 speaks for the
    domain. All documents count for the background model, and both models count
    one more of everything in the vocabulary. Null texts and texts without words
    score 0. Rows that repeat a key each get a score. ``block_bytes`` is about
    how much text one task holds at once.
    """
    blocks = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // block_bytes + 1
    key_type = docs.schema[key].dataType
    # Marks travel to the documents' blocks as rows of their own, so no join moves the texts.
    marks = target.select(F.col(key).cast(key_type).alias("key"), F.lit(True).alias("is_mark"), F.lit(None).cast("string").alias("text"))
    rows = docs.select(F.col(key).alias("key"), F.lit(False).alias("is_mark"), F.col(text).alias("text")).unionByName(marks.where("key is not null"))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    counts = dealt.groupBy("block").applyInArrow(
        lambda block: _count(blocks, block), "block long, range long, grams binary, target binary, background binary")
    numbers = ", ".join(f"{name} long" for name in _SUMS)
    sums = counts.groupBy("range").applyInArrow(_add_up, f"block long, range long, target binary, background binary, {numbers}")
    means = settled(dealt.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        _log_counts, f"key {key_type.simpleString()}, by_word double, by_pair double, {numbers}"), "domain-scores")
    # What the two models' totals add is the same for every document.
    in_target, words, known_words, known_pairs = (n or 0 for n in means.agg(*map(F.sum, _SUMS)).first())
    by_word, by_pair = (math.log((words + known + 1) / (in_target + known + 1)) for known in (known_words, known_pairs))
    score = (1 - pair_weight) * (F.col("by_word") + by_word) + pair_weight * (F.col("by_pair") + by_pair)
    return means.select(F.col("key").alias(key), F.when(F.isnan("by_word"), 0.0).otherwise(score).alias("domain_score"))


def quality_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents scored for likeness to those labelled as good."""
    return score_domain(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels").where("quality = 1"))
