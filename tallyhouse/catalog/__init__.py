from tallyhouse.catalog.spec import TableSpec, conform, conform_by_position
from tallyhouse.catalog.store import (
    KeyViolation,
    StagedVersion,
    SummaryStore,
    TableExists,
    TableMissing,
)

__all__ = [
    "KeyViolation",
    "StagedVersion",
    "SummaryStore",
    "TableExists",
    "TableMissing",
    "TableSpec",
    "conform",
    "conform_by_position",
]
