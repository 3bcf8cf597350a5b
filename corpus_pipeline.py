"""From raw documents to training tokens, in four stages.

Each stage gets the documents that the one before kept, written as a table.
All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.language import UNDETERMINED, identify_language, sample_languages
from tallyhouse.llm.mixture import repeat_documents
from tallyhouse.llm.pieces import default_vocabulary, encode_pieces
from tallyhouse.llm.shingle_join import join_similar
from tallyhouse.llm.tables import settled
from tallyhouse.sources import read_table


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents in a language that can be told, and correct their ``lang``."""
    told = identify_language(docs, sample_languages(docs))
    return told.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, null last.

    Rows with the same id and text count as one; other rows that share an id are documents of their own.
    """
    rows = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    if not rows.groupBy("_row").count().where("count > 1").isEmpty():
        rows = settled(rows.dropDuplicates(["_row"]), "rows")
    kept = join_similar(rows, key="_row").where("component_id = _row").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat, keep or drop documents so that the sources reach their target weights."""
    return repeat_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The piece ids of each document, ready for training."""
    return encode_pieces(docs, default_vocabulary()).select("doc_id", "source", "lang", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [("language", known_language), ("near duplicates", one_of_each), ("mixture", mixed), ("pieces", encoded)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
