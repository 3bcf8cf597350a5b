"""Sheets of the titles in the principals feed, one document per title, for a search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import workspace
from tallyhouse.sources import read_table

#: How the feed writes a missing value.
MISSING = "\\N"


def character_names(text: Column) -> Column:
    """The names in a ``characters`` field: ``["Ann","Narrator"]`` holds two, other text is one name.

    The feed does not escape quotes and commas inside names, so only the
    sequence quote, comma, quote parts two names.
    """
    listed = text.startswith('["') & text.endswith('"]') & (F.length(text) >= 4)
    inner = F.substring(text, F.lit(3), F.length(text) - 4)
    return F.when(text == MISSING, F.array().cast("array<string>")).when(listed, F.split(inner, '","')).otherwise(F.array(text))


def cast_sheets(principals: DataFrame) -> DataFrame:
    """One row per title: its number of people and its credits in order.

    A sheet is one document, so a title's credits are gathered in one row; that
    is some dozens, and thousands for a long-running series.
    """
    def known(c: str) -> Column:
        return F.when(F.col(c) != MISSING, F.col(c)).alias(c)

    credit = F.struct("ordering", "person_id", known("category"), known("job"), character_names(F.col("characters")).alias("characters"))
    sheets = principals.groupBy("title_id").agg(F.array_sort(F.collect_list(credit)).alias("credits"))
    return sheets.select("title_id", F.size(F.array_distinct("credits.person_id")).cast("bigint").alias("n_people"), "credits")


def cast_sheets_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the sheets as JSON, one title per line; return what the files hold."""
    sheets = cast_sheets(read_table(spark, source_dir, "principals"))
    path = path or workspace(spark, "cast-sheets")
    sheets.write.json(path)
    return spark.read.schema(sheets.schema).json(path)
