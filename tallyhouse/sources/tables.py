"""Reading fact and dimension tables.

Tables are parquet. Reading is lazy: the jobs select the columns they need and
filter by date, and Catalyst pushes both into the parquet scan
(``ReadSchema`` / ``PushedFilters``), so a job never reads more than it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str | None = None) -> DataFrame:
    """Read a table.

    ``read_table(spark, "db.table")`` reads a catalog table;
    ``read_table(spark, folder, "orders")`` reads ``folder/orders.parquet``;
    ``read_table(spark, "/path/to/table")`` reads a parquet path.
    """
    if name is not None:
        return spark.read.parquet(table_path(source, name))
    if "/" in source or ":" in source:
        return spark.read.parquet(source)
    return spark.table(source)
