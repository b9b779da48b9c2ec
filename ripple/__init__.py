"""ripple: link-graph and social-stream analytics on Spark.

The package is a set of functions over DataFrames. Low-level pieces live in
``functions`` (Column expressions), ``sources`` (parsers for raw inputs),
``operators`` (joins, rankings, windows, graph iteration), ``sinks`` (writers)
and ``streaming`` (Structured Streaming runners). ``plans`` composes them into
the end-to-end jobs, each a function ``(spark, data_dir) -> DataFrame`` that
reads the raw tables stored as ``<data_dir>/<table>.parquet``.
"""

__version__ = "0.1.0"
