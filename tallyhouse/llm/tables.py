"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.session import workspace


def settled(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a fresh table in the cluster's shared folder and read them back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = workspace(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
