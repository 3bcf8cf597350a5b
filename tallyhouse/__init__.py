"""tallyhouse: daily summary tables on Spark.

Reads fact and dimension tables, selects a run's date window, joins
dimensions, counts and sums by key, checks keys, and publishes summary tables
by adding to them, replacing them or creating them once -- in daily batches or
incrementally with Structured Streaming.

Layout:
    functions/  column expressions (null-strict totals, date windows, UTC helpers)
    sources/    parquet tables, text CSV, typed CSV loads, partitioned JDBC reads
    sinks/      CSV exports and reports, JDBC table replacement
    catalog/    table specs and the versioned summary store (atomic publish)
    operators/  summarize, additive merge, key checks, ranking, replay, sketches
    plans/      the summary jobs themselves, one module per subject area
    streaming/  file-stream maintenance of the same summaries
"""

__version__ = "0.1.0"
