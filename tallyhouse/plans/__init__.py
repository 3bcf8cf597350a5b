"""The summary jobs, one module per subject area.

Each module holds DataFrame-level functions (what a job computes) and job
functions taking ``(spark, source_dir)``, which read the tables from a folder
holding one ``<table>.parquet`` per table.
"""
