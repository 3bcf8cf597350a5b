from tallyhouse.functions.columns import (
    MONEY,
    as_col,
    as_date,
    count_nonnull,
    in_window,
    loaded_before_run,
    on_date,
    run_dates,
    strict_total,
    total,
    utc_date,
    utc_midnight,
)

__all__ = [
    "MONEY",
    "as_col",
    "as_date",
    "count_nonnull",
    "in_window",
    "loaded_before_run",
    "on_date",
    "run_dates",
    "strict_total",
    "total",
    "utc_date",
    "utc_midnight",
]
