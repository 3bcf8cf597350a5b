"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds every piece of a vocabulary. One pass over the text yields,
at each position, all pieces that end there. The text up to that position ends
in the one piece that merging (BPE) leaves standing next to the piece before
it, so the model's own cut is known when the pass ends. Characters without a
piece become byte pieces.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, pairwise, repeat

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.memory import one_model, released
from tallyhouse.sources import read_table

#: Stands for a space in model files.
SPACE = "▁"
#: So many pairs of pieces are remembered with whether they can stand side by side.
_PAIRS_KEPT = 200_000
_NONE = float("-inf")
#: Results go back to Spark in parts of so many rows, which bounds a worker's memory.
_ROWS_AT_ONCE = 256


@dataclass(frozen=True)
class Vocabulary:
    """Pieces, written with real spaces, with their ids and scores, and the ids of the 256 byte pieces.

    Of two merges, the one that makes the piece with the higher score comes first.
    """

    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]

    @cached_property
    def scores(self) -> dict[str, float]:
        return {piece: score for piece, _, score in self.pieces}

    @cached_property
    def ids(self) -> dict[str, int]:
        return {piece: number for piece, number, _ in self.pieces}

    @cached_property
    def halves(self) -> dict[str, tuple[str, str]]:
        """The last two parts of each piece that merging makes: best merge first, leftmost of equals."""
        scores, found = self.scores, {}
        for piece in self.ids:
            parts = list(piece)
            while len(parts) > 2:
                made = [scores.get(a + b, _NONE) for a, b in pairwise(parts)]
                best = max(made)
                if best == _NONE:
                    break
                i = made.index(best)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) == 2:
                found[piece] = (parts[0], parts[1])
        return found

    @cached_property
    def stay_apart(self) -> Callable[[str, str], bool]:
        """Whether merging leaves two pieces side by side as they are.

        Their merges are undone, last one first. Had the parts that then touch
        made a piece with a better score, that merge would have come first.
        """
        scores, halves = self.scores, self.halves

        def apart(a: str, b: str) -> bool:
            undone = _NONE
            while True:
                across = scores.get(a + b)
                if across is not None and across >= undone:
                    return False
                made_a = scores[a] if a in halves else -_NONE
                made_b = scores[b] if b in halves else -_NONE
                if made_a == made_b == -_NONE:
                    return True
                if made_b <= made_a:
                    b, undone = halves[b][0], made_b
                else:  # of equal merges the left one comes first, so one across needs a better score
                    a, undone = halves[a][1], math.nextafter(made_a, -_NONE)

        return lru_cache(_PAIRS_KEPT)(apart)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """All that merging can leave: the pieces that it makes, and their characters."""
        found = ahocorasick.Automaton()
        for part in {c for piece in self.ids for c in piece}.union(self.halves):
            found.add_word(part, part)
        found.make_automaton()
        return found

    @cached_property
    def words(self) -> re.Pattern:
        """Stretches that no piece reaches across, so that each can be cut by itself.

        Pieces have spaces only in front, and line ends mostly in none.
        """
        if any(" " in piece.lstrip(" ") for piece, _, _ in self.pieces):
            return re.compile(r".+", re.S)
        letters = {c for piece, _, _ in self.pieces for c in piece}
        alone = "".join(c for c in "\n\t\r" if c not in letters)
        return re.compile(f" +[^ {alone}]*|[^ {alone}]+" + (f"|[{alone}]" if alone else ""))

    @cached_property
    def marks(self) -> str:
        """The full stop and every character that pieces join to it, directly or over others; none if a letter is among them."""
        together = [set(piece) - {" "} for piece in self.ids]
        found = {"."}
        while more := {c for chars in together if not found.isdisjoint(chars) for c in chars} - found:
            found |= more
        return "" if any(map(str.isalpha, found)) else "".join(sorted(found))

    @cached_property
    def strings(self) -> dict[int, bytes]:
        """What each id stands for, as UTF-8."""
        known = {number: piece.encode() for piece, number, _ in self.pieces}
        return known | {number: bytes([value]) for value, number in enumerate(self.byte_ids)}

    @cached_property
    def cuts(self) -> Cuts:
        return Cuts(self)

    def cut(self, word: str) -> tuple[int, ...]:
        """Ids of the pieces that merging leaves of a word.

        A row of pieces is what merging leaves exactly if each two neighbours
        stay apart, so every place has one last piece before it.
        """
        apart, known = self.stay_apart, self.ids
        last = [""] * (len(word) + 1)
        for at, part in self.automaton.iter(word):
            end = at + 1
            if not last[end]:
                before = last[end - len(part)]
                if not before or apart(before, part):
                    last[end] = part
        ids: list[int] = []
        end = len(word)
        while end:
            part = last[end] or word[end - 1]
            if part in known:
                ids.append(known[part])
            else:
                ids.extend([self.byte_ids[b] for b in reversed(part.encode())])
            end -= len(part)
        return tuple(ids[::-1])

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text, which gets a space in front; null and empty texts have none."""
        return list(chain.from_iterable(map(self.cuts.__getitem__, self.words.findall(" " + text)))) if text else []

    def decode(self, ids: Iterable[int] | None) -> str:
        """The text that ``encode`` got; ids outside the vocabulary are left out."""
        if ids is None:
            return ""
        # Plain numbers are looked up faster than those of an array.
        numbers = ids.tolist() if isinstance(ids, np.ndarray) else ids
        return b"".join(map(self.strings.get, numbers, repeat(b"")))[1:].decode("utf-8", "replace")


class Cuts(dict):
    """Cuts by word. So many words, the first ones met, are kept; frequent words are among them."""

    KEPT = 150_000

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> tuple[int, ...]:
        bare = word.rstrip(self.vocabulary.marks)
        if bare and bare != word and bare[-1] != " ":  # no piece reaches from a word into the marks behind it
            ids = self[bare] + self[word[len(bare):]]
        else:
            ids = self.vocabulary.cut(word)
        if len(self) < self.KEPT:
            self[word] = ids
        return ids


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece BPE model file with byte pieces. It lies with the driver; executors get its pieces.

    Texts get the ids that SentencePiece gives them, but for the character that
    stands for a space in model files: it becomes byte pieces, so that it is restored.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    byte_ids = tuple(i for i in numbers if model.is_byte(i))
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte pieces, so it cannot hold every text")
    plain = (i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
    pieces = tuple((model.id_to_piece(i).replace(SPACE, " "), i, model.get_score(i)) for i in plain)
    if any(score % 1 for _, _, score in pieces):
        raise ValueError(f"{path} is no BPE model: its scores are not ranks of merges")
    return Vocabulary(pieces, byte_ids)


@one_model
def _shared(pieces: tuple, byte_ids: tuple) -> Vocabulary:
    """One vocabulary per worker process, with its automaton and remembered words."""
    return Vocabulary(pieces, byte_ids)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", output: str = "pieces") -> DataFrame:
    """Add the piece ids of every whole text as ``array<int>``, replacing a column of that name.

    Null and empty texts get an empty array.
    """
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary.pieces, vocabulary.byte_ids))

    rest = [c for c in docs.columns if c.lower() != output.lower()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _shared(*sent.value)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(first, _ROWS_AT_ONCE)
                ids = [np.array(own.encode(t), dtype=np.int32) for t in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays([*map(part.column, rest), pa.array(ids, pa.list_(pa.int32()))], [*rest, output])

    schema = T.StructType([docs.schema[c] for c in rest]).add(output, T.ArrayType(T.IntegerType()))
    return docs.mapInArrow(released(encode), schema)


def decode_pieces(docs: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", output: str = "decoded") -> DataFrame:
    """Add the text that piece ids stand for; a null array gives an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary.pieces, vocabulary.byte_ids))

    @F.pandas_udf("string")
    @released
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = _shared(*sent.value)
        for batch in batches:
            yield pd.Series([own.decode(ids) for ids in batch], dtype=object)

    return docs.withColumn(output, decode(F.col(pieces)))


def default_vocabulary() -> Vocabulary:
    """The model file in the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def pieces_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    vocabulary = default_vocabulary()
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
