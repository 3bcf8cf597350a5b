"""Operators: plain functions from DataFrames to DataFrames, built on built-in Spark expressions."""

from tallyhouse.operators.aggregate import summarize, value_counts
from tallyhouse.operators.calendar import every_day, every_month
from tallyhouse.operators.checks import (
    exact_copies,
    key_violations,
    key_violations_with_copies,
    orphan_keys,
    orphans,
    rows_with_key_violations,
    rows_with_keys,
    without_copies,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import merge_additive
from tallyhouse.operators.rank import most_frequent, running_total, shared_rank, top_k, top_k_per_group
from tallyhouse.operators.replay import (
    count_of,
    first_null_run,
    fold_runs,
    missed_by_runs,
    replay,
    rows,
    run_deltas,
    sum_of,
)

__all__ = [
    "count_of",
    "every_day",
    "every_month",
    "exact_copies",
    "first_null_run",
    "fold_runs",
    "key_violations",
    "key_violations_with_copies",
    "lookup",
    "merge_additive",
    "missed_by_runs",
    "most_frequent",
    "orphan_keys",
    "orphans",
    "replay",
    "rows",
    "rows_with_key_violations",
    "rows_with_keys",
    "run_deltas",
    "running_total",
    "shared_rank",
    "sum_of",
    "summarize",
    "top_k",
    "top_k_per_group",
    "value_counts",
    "without_copies",
]
