"""CSV sources.

Two readers, for the two ways CSV arrives:

* a feed with a header, read as text exactly as written (``read_csv_text``):
  no type inference, no null marker -- an empty field is the empty string and
  ``\\N`` is a two-character value, spaces are kept;
* a headerless hand-off file loaded by position into declared types
  (``load_csv``), failing the whole load on the first line that is malformed,
  empty, or holds a value that its type cannot keep as written.

Both read with double-quote quoting and doubled quotes inside quoted fields.
Files are split across tasks, so a large file is read in parallel; only
``multiline=True`` (quoted fields spanning lines) makes each file one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

QUOTING = {"quote": '"', "escape": '"'}


def _text_reader(spark: SparkSession, multiline: bool):
    return (spark.read.options(**QUOTING)
            .option("header", True)
            .option("inferSchema", False)
            .option("multiLine", multiline)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST"))


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A header CSV as all-string columns named by the header, values exactly as written."""
    raw = _text_reader(spark, multiline).csv(path)
    # Spark reads an empty field as null; in this feed there is no null, only the empty string.
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in raw.columns])


def file_position() -> Column:
    """A sortable position of each row in the files it was read from (file, split, row).

    Must be taken right at the scan: the row counter is per task, and the
    split start orders the tasks of one file.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def read_csv_text_with_position(spark: SparkSession, path: str, position_col: str = "position",
                                multiline: bool = False) -> DataFrame:
    """:func:`read_csv_text` plus a ``position`` column giving file order."""
    raw = _text_reader(spark, multiline).csv(path)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in raw.columns],
                      file_position().alias(position_col))


def load_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A headerless CSV read by position into declared types; any bad line fails the read.

    An empty field is null. An empty line is bad, and so is a value that would
    change in its type, such as 2.999 in a column with two decimals. The failure surfaces when the rows are used (for
    example when they are written), so a load that writes them fails whole.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    line = F.when(F.trim("value") == "", F.raise_error(F.lit("empty line in CSV"))).otherwise(F.col("value"))
    as_text = ", ".join(f"`{f.name}` string" for f in schema)
    fields = spark.read.text(path).select(F.from_csv(line, as_text, {**QUOTING, "mode": "FAILFAST"}).alias("line")).select("line.*")
    return fields.select(*[_as_written(f.name, f.dataType).alias(f.name) for f in schema])


def _as_written(name: str, kind: DataType) -> Column:
    """A text column in another type; fails on a value that the type cannot hold exactly."""
    text, typed = F.col(name), F.col(name).try_cast(kind)
    kept = typed.isNotNull()
    if isinstance(kind, DecimalType):
        kept = kept & F.coalesce(typed == text.try_cast(DecimalType(38, 18)), F.lit(False))
    return F.when(text.isNull() | kept, typed).otherwise(F.raise_error(F.concat(F.lit(f"{name} cannot hold "), text)))
