"""Declared table schemas and keys.

Parquet tables cannot declare ``PRIMARY KEY`` or ``REFERENCES``; a
``TableSpec`` carries them, and writers check them before publishing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """Name, schema (DDL text or ``StructType``) and primary key of a table.

    ``null_key`` allows a null key value (as one key among others); a
    ``PRIMARY KEY`` does not.
    """

    name: str
    schema: str | StructType
    key: Sequence[str] = field(default_factory=tuple)
    null_key: bool = False

    @property
    def struct(self) -> StructType:
        if isinstance(self.schema, StructType):
            return self.schema
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]

    @property
    def measures(self) -> list[str]:
        return [c for c in self.columns if c not in self.key]


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns by name, in its order, cast to its types.

    Casts run in ANSI mode: a value that does not fit (a 64-bit total into a
    32-bit column, a malformed number in a text id) raises instead of turning
    into null.
    """
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: input lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.struct.fields])


def conform_by_position(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename columns by position to the spec's names, then cast (``INSERT INTO t (cols)``)."""
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name}: expected {len(spec.columns)} columns, got {len(df.columns)}")
    renamed = df.toDF(*spec.columns)
    return conform(renamed, spec)
