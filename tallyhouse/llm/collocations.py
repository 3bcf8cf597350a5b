"""Phrases whose words keep company: exact counts of frequent word runs, scored by association.

1. Every task counts hashed runs of one to five words into a table of fixed
   size. Added up and cut at the least count, it is a filter that every
   frequent run passes. It is all that is ever broadcast. Once a corpus
   outgrows it, it holds back less and the result stays the same.
2. A second pass keeps, from each word on, the pair and the run of up to five
   words that the filter lets through, equal ones folded into one with a count.
3. Runs are routed by their three leading words and sorted there by multikey
   three-way quicksort. The weight of an equal partition is the count of a
   phrase; a partition that weighs too little is abandoned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.memory import released
from tallyhouse.llm.shingles import scramble
from tallyhouse.llm.tables import settled
from tallyhouse.sources import read_table

LONGEST = 5
_WHITE, _MARKS = b" \t", b".,;:!?\n\v\f\r"
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[list(_WHITE)], _KINDS[list(_MARKS)] = 1, 2
_TO_SPACES = bytes(32 if kind else c for c, kind in enumerate(_KINDS))
_BATCH_BYTES = 4 << 20
_PART = 1 << 16
#: Places of the filter that a task packs up at once.
_STRETCH = 64 * _PART
#: A task adds up the counts of this many different runs before it passes them on.
_ROWS_HELD = 300_000
_RUN = [f"w{i}" for i in range(1, LONGEST + 1)]


@dataclass
class Words:
    """The words of some texts in order: a number for each, and whether the next one is in the same piece."""

    ids: np.ndarray
    goes_on: np.ndarray
    words: np.ndarray
    langs: np.ndarray

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hashes of all runs of one, two, ... words, and whether each lies in one piece."""
        hashes, whole = self.ids, np.ones(len(self.ids), dtype=bool)
        yield hashes, whole
        for i in range(1, LONGEST):
            hashes = scramble(hashes[:-1] * np.uint64(3) + self.ids[i:])
            whole = whole[:-1] & self.goes_on[i - 1:]
            yield hashes, whole


def read_words(batches: Iterable[pd.DataFrame]) -> Iterator[Words]:
    """Cut the texts of (text, lang) into words; equal words of one language have equal numbers."""
    texts: list[bytes] = []
    langs: list[str] = []
    size = 0
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"], strict=True):
            texts.append((text or "").encode().lower())
            langs.append(lang)
            size += len(texts[-1])
            if size >= _BATCH_BYTES:
                yield _read(texts, langs)
                texts, langs, size = [], [], 0
    if texts:
        yield _read(texts, langs)


def _read(texts: list[bytes], langs: list[str]) -> Words:
    data = b"\n".join([b"", *texts, b""])
    kinds = _KINDS[np.frombuffer(data, dtype=np.uint8)]
    starts = np.flatnonzero((kinds[1:] == 0) & (kinds[:-1] > 0)) + 1
    pieces = np.cumsum(kinds == 2, dtype=np.int32)[starts]
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    per_text = np.diff(np.searchsorted(starts, text_starts))
    words = np.array([*data.translate(_TO_SPACES).split(), None], dtype=object)[:-1]
    codes, different = pd.factorize(words)
    hashes = pd.util.hash_array(different, categorize=False) if len(different) else np.zeros(0, dtype=np.uint64)
    names = np.array(langs, dtype=object)
    spoken = np.repeat(names, per_text)
    seeds = scramble(pd.util.hash_array(names, categorize=True))
    return Words(scramble(hashes[codes] + np.repeat(seeds, per_text)), pieces[1:] == pieces[:-1], words, spoken)


def frequency_filter(docs: DataFrame, least: int, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits`` places with the place of every run of one to five words that occurs ``least`` times or more."""
    kind = np.min_scalar_type(least)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << bits, dtype=kind)
        for words in read_words(batches):
            for hashes, whole in words.runs():
                places, n = np.unique(hashes[whole] >> np.uint64(64 - bits), return_counts=True)
                seen[places] = np.minimum(seen[places] + n, least)
        for start in range(0, len(seen), _STRETCH):
            places = np.flatnonzero(seen[start:start + _STRETCH]) + start
            if len(places):
                parts, starts = np.unique(places // _PART, return_index=True)
                own = np.split(places, starts[1:])
                yield pd.DataFrame({"part": parts, "places": [(p % _PART).astype(np.uint16).tobytes() for p in own], "counts": [seen[p].tobytes() for p in own]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places, counts in zip(batch["part"], batch["places"], batch["counts"], strict=True):
                total = totals.setdefault(part, np.zeros(_PART, dtype=np.int64))
                total[np.frombuffer(places, dtype=np.uint16)] += np.frombuffer(counts, dtype=kind)
        yield pd.DataFrame({"part": list(totals), "often": [np.packbits(t >= least, bitorder="little").tobytes() for t in totals.values()]})

    counted = docs.select("text", "lang").mapInPandas(released(count), "part long, places binary, counts binary")
    often = np.zeros((-(-(1 << bits) // _PART), _PART // 8), dtype=np.uint8)
    for row in counted.repartition("part").mapInPandas(add_up, "part long, often binary").toLocalIterator():
        often[row["part"]] = np.frombuffer(row["often"], dtype=np.uint8)
    return often.ravel()


def passes(often: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Whether the filter has the place of each hash."""
    places = hashes >> np.uint64(64 - bits)
    return (often[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def folded(counted: Iterable[tuple[np.ndarray, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
    """Add up the counts ``n`` of rows with equal hashes, for a bounded number of rows at a time."""
    held: list[tuple[np.ndarray, pd.DataFrame]] = []

    def fold() -> tuple[np.ndarray, pd.DataFrame]:
        rows = pd.concat([table for _, table in held], ignore_index=True)
        hashes, first, group = np.unique(np.concatenate([h for h, _ in held]), return_index=True, return_inverse=True)
        return hashes, rows.iloc[first].assign(n=np.bincount(group, rows["n"]).astype(np.int64))

    for part in counted:
        held.append(part)
        if sum(len(h) for h, _ in held) > _ROWS_HELD:
            held = [fold()]
            if len(held[0][0]) > _ROWS_HELD // 2:
                yield held.pop()[1]
    if held:
        yield fold()[1]


def frequent_runs(docs: DataFrame, least: int, bits: int) -> DataFrame:
    """Counted rows of two kinds: single words with ``lang`` and ``word``, and runs w1, w2, ... without them.

    Words that the filter holds back are one row per language, without a word.
    """
    often = docs.sparkSession.sparkContext.broadcast(frequency_filter(docs, least, bits))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, pd.DataFrame]]:
        for words in filter(lambda w: len(w.ids), read_words(batches)):
            known, *longer = (np.append(whole & passes(often.value, hashes, bits), np.zeros(LONGEST, dtype=bool)) for hashes, whole in words.runs())
            known = known[:len(words.ids)]
            ids, first, n = np.unique(np.where(known, words.ids, scramble(pd.util.hash_array(words.langs))), return_index=True, return_counts=True)
            spelled = [w.decode() if k else None for w, k in zip(words.words[first], known[first], strict=True)]
            single = {"w1": ids.view(np.int64)} | {w: np.zeros(len(ids), dtype=np.int64) for w in _RUN[1:]}
            yield ids, pd.DataFrame(single | {"n": n, "lang": words.langs[first], "word": np.array(spelled, dtype=object)})
            for at, longest in ((np.flatnonzero(longer[0]), 2), (np.flatnonzero(longer[1]), LONGEST)):
                run, hashes, together = [words.ids[at], words.ids[at + 1]], words.ids[at] * np.uint64(3) + words.ids[at + 1], np.ones(len(at), dtype=bool)
                for i in range(2, longest):
                    together &= longer[i - 1][at]
                    run.append(np.where(together, words.ids[np.minimum(at + i, len(words.ids) - 1)], np.uint64(0)))
                    hashes = scramble(hashes) * np.uint64(3) + run[-1]
                hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
                run += [np.zeros(len(at), dtype=np.uint64)] * (LONGEST - longest)
                several = {name: column[first].view(np.int64) for name, column in zip(_RUN, run, strict=True)}
                yield hashes, pd.DataFrame(several | {"n": n, "lang": None, "word": None})

    def added_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return folded(runs(batches))

    return docs.select("text", "lang").mapInPandas(released(added_up), ", ".join(f"{w} long" for w in _RUN) + ", n long, lang string, word string")


def count_phrases(words: np.ndarray, weights: np.ndarray, least: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of runs (one per column): (a run, length, count) of each frequent phrase that begins one.

    ``weights`` says how often each run occurs; 0 stands for no further word.
    """
    pending = [(np.arange(words.shape[1]), 0)]
    while pending:
        pointers, depth = pending.pop()
        if depth == len(words) or weights[pointers].sum() < least:
            continue
        column = words[depth, pointers]
        pivot = column[len(column) // 2]
        equal = pointers[column == pivot]
        pending += [(pointers[column < pivot], depth), (pointers[column > pivot], depth)]
        count = int(weights[equal].sum())
        if pivot != 0 and count >= least:
            if depth + 1 >= shortest:
                yield int(equal[0]), depth + 1, count
            pending.append((equal, depth + 1))


def phrase_counts(runs: DataFrame, least: int) -> DataFrame:
    """All phrases of two words or more that occur ``least`` times: (words array<long>, n)."""
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=[*_RUN, "n"], dtype=np.int64), *batches])
        words = rows[_RUN].to_numpy(dtype=np.int64).T
        found = list(count_phrases(np.ascontiguousarray(words), rows["n"].to_numpy(dtype=np.int64), least, shortest=3))
        if found:
            yield pd.DataFrame({"words": [words[:length, run].tolist() for run, length, _ in found], "n": [n for *_, n in found]})

    pairs = runs.where("w3 = 0").groupBy("w1", "w2").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    # Folded first, a leading word run brings each different continuation to its task once, however often it occurs.
    longer = runs.where("w3 != 0").groupBy(*_RUN).agg(F.sum("n").alias("n"))
    return pairs.select(F.array("w1", "w2").alias("words"), "n").unionByName(
        longer.repartition("w1", "w2", "w3").mapInPandas(released(sort), "words array<long>, n long"))


def mine_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, covered: int = 100, most: int = 2000, filter_bits: int = 26,
) -> DataFrame:
    """The best phrases of two to five words per language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` is how often the phrase occurs within pieces between punctuation
    marks and line ends, ``n`` the number of words of its language. Cut in two
    parts that occur ``l`` and ``r`` times, it scores ``1000 * a * n / (l * r)``,
    rounded down; the cut with the lowest score counts, and of equal ones the
    first. Phrases occur ``least`` times or more. One is left out if a longer
    phrase around it occurs at least ``covered`` percent as often.

    Case of A-Z does not count. Null texts have no words, a null language is
    ``und``. Repeated rows each count. Equal scores go to the more frequent
    phrase, then to the one that sorts first. Words and phrases are told apart
    by hashes of 64 bits.
    """
    plain = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    counted = settled(frequent_runs(plain, least, filter_bits), "runs")
    words = settled(counted.where("lang is not null").groupBy("w1", "lang", "word").agg(F.sum("n").alias("n")), "words")
    phrases = settled(phrase_counts(counted.where("lang is null"), least), "phrases")

    known = words.where(F.col("word").isNotNull() & (F.col("n") >= least))
    parts = known.select(F.array("w1").alias("words"), "n").unionByName(phrases)
    around = phrases.select("n", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"))
    longest = around.groupBy("words").agg(F.max("n").alias("longer"))
    kept = phrases.join(longest, "words", "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * covered))

    cuts = kept.select(F.col("words").alias("phrase_words"), F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).select(
        "*", F.expr("slice(phrase_words, 1, cut)").alias("first"), F.expr("slice(phrase_words, cut + 1, size(phrase_words))").alias("rest"))
    cuts = cuts.join(parts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first").join(
        parts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    first_word = known.select(F.col("w1"), "lang").join(totals, "lang")
    cuts = cuts.withColumn("w1", F.col("phrase_words")[0]).join(first_word, "w1")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    score = F.call_function("div", wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"])
    scored = cuts.select("phrase_words", "lang", "a", "n", F.struct(score.alias("score"), "cut", "l", "r").alias("at")).groupBy(
        "phrase_words", "lang", "a", "n").agg(F.min("at").alias("at")).select("phrase_words", "lang", "a", "n", "at.score", "at.l", "at.r")

    # Spelled out are only those that can still be among the first, ties included.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= most).drop("place")
    spelled = near.select("*", F.posexplode("phrase_words").alias("at", "w1")).join(known.select("w1", "word"), "w1").groupBy(*near.columns).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return spelled.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 2000 collocations of each language in the documents."""
    return mine_collocations(read_table(spark, source_dir, "documents"))
