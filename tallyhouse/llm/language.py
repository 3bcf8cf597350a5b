"""Language identification by cross-parsing.

A suffix automaton is built over a sample of labelled text per language. A
document is cut, left to right, into the longest phrases that occur in that
sample; text in the same language needs few long phrases, other text many
short ones. Each phrase costs ``log2(sample length)`` bits, so the language
with the fewest normalised phrases gives the shortest code and wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.memory import one_model, released
from tallyhouse.sources import read_table

UNDETERMINED = "und"

#: Rows with a lone ASCII letter change case; everything ASCII that is no letter becomes a space.
_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_HAS_ASCII_LETTER = frozenset(range(97, 123))
#: Texts are parsed in blocks of this many bytes, side by side; a block starts a new phrase.
_BLOCK = 512
#: So many blocks are parsed at once, which bounds a worker's memory however long the texts are.
_SIDE_BY_SIDE = 8192
#: So many texts are folded to letters at once, for the same reason.
_TEXTS_AT_ONCE = 1024

Samples = tuple[tuple[str, bytes], ...]


def letters(text: str | None) -> bytes:
    """Lower-case UTF-8 bytes of a text with digits, marks and white space folded to single spaces.

    Null and texts without any letter give no bytes.
    """
    folded = b" ".join((text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())
    if _HAS_ASCII_LETTER.isdisjoint(folded) and not any(map(str.isalpha, text or "")):
        return b""
    return folded


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions per state of the smallest automaton that reads exactly the substrings of ``text`` from state 0."""
    step, link, longest, last = [{}], [-1], [0], 0
    for c in text:
        new = len(step)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state, last = last, new
        while state != -1 and c not in step[state]:
            step[state][c] = new
            state = link[state]
        if state == -1:
            continue
        target = step[state][c]
        if longest[target] != longest[state] + 1:
            clone = len(step)
            step.append(dict(step[target]))
            longest.append(longest[state] + 1)
            link.append(link[target])
            link[target] = clone
            while state != -1 and step[state].get(c) == target:
                step[state][c] = clone
                state = link[state]
            target = clone
        link[new] = target
    return step


class PhraseCounter:
    """Counts the longest-match phrases of many byte blocks at once against one sample."""

    def __init__(self, sample: bytes):
        step = suffix_automaton(sample)
        seen = sorted(set(sample))
        self.symbol = np.full(256, len(seen), dtype=np.int32)
        self.symbol[seen] = np.arange(len(seen), dtype=np.int32)
        self.width = len(seen) + 1
        # Where a phrase cannot go on, the next one starts with the same byte: the odd entries count that.
        restart = np.zeros(self.width, dtype=np.int32)
        for c, target in step[0].items():
            restart[self.symbol[c]] = target * self.width
        table = np.tile(restart * 2 + 1, (len(step), 1))
        for state, targets in enumerate(step):
            for c, target in targets.items():
                table[state, self.symbol[c]] = target * self.width * 2
        self.table = table.ravel()
        self.bits = math.log2(max(len(sample), 2))

    def code_bits(self, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Bits that each column of ``blocks`` needs; ``lengths`` must fall from left to right."""
        symbols = self.symbol[blocks]
        state = np.zeros(len(lengths), dtype=np.int32)
        phrases = np.ones(len(lengths), dtype=np.int32)
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(len(blocks)), side="right")
        for row, n in zip(symbols, active, strict=True):
            if not n:
                break
            entry = self.table[state[:n] + row[:n]]
            phrases[:n] += entry & 1
            state[:n] = entry >> 1
        return phrases * self.bits


@one_model
def _counters(samples: Samples) -> list[PhraseCounter]:
    return [PhraseCounter(sample) for _, sample in samples]


def code_lengths(texts: list[bytes], samples: Samples) -> np.ndarray:
    """Bits per text (rows) and sampled language (columns)."""
    owner = np.repeat(np.arange(len(texts)), [-(-len(t) // _BLOCK) for t in texts])
    blocks = [t[i:i + _BLOCK] for t in texts for i in range(0, len(t), _BLOCK)]
    lengths = np.fromiter(map(len, blocks), dtype=np.int64, count=len(blocks))
    order = np.argsort(-lengths, kind="stable")
    out = np.zeros((len(texts), len(samples)))
    for first in range(0, len(order), _SIDE_BY_SIDE):
        part = order[first:first + _SIDE_BY_SIDE]
        joined = b"".join(blocks[i].ljust(_BLOCK) for i in part)
        columns = np.ascontiguousarray(np.frombuffer(joined, dtype=np.uint8).reshape(-1, _BLOCK).T)
        for i, counter in enumerate(_counters(samples)):
            out[:, i] += np.bincount(owner[part], counter.code_bits(columns, lengths[part]), minlength=len(texts))
    return out


def sample_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", snippets: int = 128, snippet_chars: int = 256,
    max_languages: int = 200,
) -> Samples:
    """Learn each language of ``docs`` from a bounded sample.

    About ``snippets`` different texts per language give one passage each of at
    most ``snippet_chars`` characters, from a place set by a hash of the text. The
    driver receives no more than that for each of the ``max_languages`` most
    frequent languages, however large ``docs`` is. Rows without language or
    text are not learned from; languages without letters are left out.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    draw = F.xxhash64("text")
    # Copies share one draw, so the chance of a draw follows the number of different texts.
    frequent = (known.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct(draw).alias("texts"))
                .orderBy(F.desc("rows"), "lang").limit(max_languages).collect())
    if not frequent:
        return ()
    texts_per_language = F.create_map(*(F.lit(x) for row in frequent for x in (row["lang"], row["texts"])))
    start = 1 + F.pmod(F.shiftright(draw, 20), F.greatest(F.length("text") - snippet_chars, F.lit(1)))
    drawn = (
        known.where(F.pmod(draw, F.try_element_at(texts_per_language, "lang")) < snippets)
        .select("lang", draw.alias("draw"), F.substring("text", start.cast("int"), F.lit(snippet_chars)).alias("passage"))
        .distinct()
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("draw", "passage"))).alias("drawn"))
        .select("lang", F.slice("drawn.passage", 1, 2 * snippets).alias("passages")).orderBy("lang")
    )
    samples = ((row.lang, b" ".join(filter(None, map(letters, row.passages)))) for row in drawn.collect())
    return tuple((name, sample) for name, sample in samples if sample)


def identify_language(docs: DataFrame, samples: Samples, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, replacing columns of these names.

    The whole text is parsed. ``score`` is the winner's share when each
    language is as likely as its code is short. Null texts and texts without a
    letter get ``und`` and 0; so does everything when no language was learned.
    Equal codes go to the first language in alphabetical order.
    """
    names = np.array([name for name, _ in samples] + [UNDETERMINED], dtype=object)

    def best_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        best, score = np.full(len(texts), len(samples)), np.zeros(len(texts))
        readable = np.flatnonzero([bool(t) for t in texts])
        if len(readable) and samples:
            bits = code_lengths([texts[i] for i in readable], samples)
            best[readable] = bits.argmin(axis=1)
            score[readable] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return names[best], score

    @F.arrow_udf("lang_pred string, score double")
    @released
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [best_of([letters(t) for t in batch.slice(first, _TEXTS_AT_ONCE).to_pylist()]) for first in range(0, len(batch), _TEXTS_AT_ONCE)]
            found = [np.concatenate(column) for column in zip(*parts, strict=True)] or [names[:0], np.zeros(0)]
            yield pa.StructArray.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())], ["lang_pred", "score"])

    rest = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "_language")]
    return docs.withColumn("_language", predict(F.col(text))).select(*rest, "_language.*")


def language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a checksum of the id, is kept out of training."""
    docs = read_table(spark, source_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    samples = sample_languages(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), samples).drop("text")
