"""Occupations in the principals feed: exact counts and the top ten.

The feed credits one person of a film or show per row; ``category`` is the
occupation. Values are compared as exact text: case and spaces matter, and
the empty string and ``\\N`` are ordinary values. The top-ten job reads the
feed as a header CSV file and writes a one-file CSV report; equal counts rank
by the value's first row in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import most_frequent, value_counts
from tallyhouse.operators.sketches import top_frequent
from tallyhouse.sinks import write_report
from tallyhouse.sources import read_csv_text, read_csv_text_with_position, read_table

PRINCIPALS_COLUMNS = ["title_id", "ordering", "person_id", "category", "job", "characters"]


def occupation_counts(principals: DataFrame) -> DataFrame:
    """Every distinct category value with its row count."""
    return value_counts(principals, "category", name="occupation")


def top_occupations(feed: DataFrame, k: int = 10, position: str | None = "position") -> DataFrame:
    """The k most frequent categories, count descending, ties by first position (or value)."""
    return most_frequent(feed, "category", k, position=position, value_name="occupation", with_rank=True)


def top_occupations_report(spark: SparkSession, feed_path: str, report_path: str, k: int = 10) -> DataFrame:
    """Read the header CSV feed, rank the categories and write the one-file report.

    Returns the report as written (read back from the file), in rank order.
    """
    ranked = top_occupations(read_csv_text_with_position(spark, feed_path), k)
    write_report(ranked, report_path, ["rank"], columns=["occupation", "count"])
    return read_report(spark, report_path)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """A report written by :func:`top_occupations_report`, in file order."""
    return read_csv_text(spark, report_path).select(
        "occupation", F.col("count").cast("bigint").alias("count"))


def scan_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """The principals feed from its header CSV: all columns text, exactly as written."""
    return read_csv_text(spark, feed_path)


def approx_top_occupations(principals: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent categories found in bounded memory (exact counts for what it returns)."""
    out = top_frequent(principals, "category", k)
    return out.withColumnRenamed("category", "occupation")


# -- jobs over a folder of source tables ------------------------------------

def occupation_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupation_counts(read_table(spark, source_dir, "principals"))


def approx_top_occupations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_occupations(read_table(spark, source_dir, "principals"))


# -- the same results stated in SQL (DuckDB, tables registered as views under their names) --
# Used by the tests to check the jobs above on whole tables.

OCCUPATION_COUNTS_SQL = """
SELECT category AS occupation, COUNT(*)::BIGINT AS count FROM principals GROUP BY category
"""

#: The file order of the feed is the table's row order.
TOP_OCCUPATIONS_SQL = """
SELECT occupation, count FROM (
    SELECT category AS occupation, COUNT(*)::BIGINT AS count, MIN(pos) AS first_pos
    FROM (SELECT category, ROW_NUMBER() OVER () AS pos FROM principals) GROUP BY category)
ORDER BY count DESC, first_pos LIMIT 10
"""
