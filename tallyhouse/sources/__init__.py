"""Sources: parquet tables, CSV files and external databases."""

from tallyhouse.sources.csv import file_position, load_csv, read_csv_text, read_csv_text_with_position
from tallyhouse.sources.tables import read_table, table_path

__all__ = [
    "file_position",
    "load_csv",
    "read_csv_text",
    "read_csv_text_with_position",
    "read_table",
    "table_path",
]
