"""Printing results for people: bounded and never truncated.

Only ``limit`` rows reach the driver; full results belong in files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def show_rows(df: DataFrame, limit: int = 50) -> None:
    """Print up to ``limit`` rows without cutting long values."""
    df.show(limit, truncate=False)


def console_stream(df: DataFrame, mode: str = "complete", period: str = "10 seconds", rows: int = 50):
    """Print a streaming result on every trigger (complete or append mode), untruncated."""
    return (df.writeStream.format("console").outputMode(mode).option("truncate", "false")
            .option("numRows", rows).trigger(processingTime=period).start())
