"""End-to-end jobs. Each public job is ``job(spark, data_dir) -> DataFrame`` over
the raw tables stored as ``<data_dir>/<table>.parquet``; SQL constants next to
them state the same results in plain SQL (DuckDB dialect) for cross-checking."""
