"""Structured Streaming runners for the interaction stream.

Each runner applies the same transform as the batch job to a stream of
headerless CSV files and writes with a checkpoint, so a restart resumes where
it stopped without counting a file twice. ``available_now=True`` processes
what is there and stops (used by tests and backfills); otherwise the query
fires on its processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripple.plans.interactions import mentions, route_of, watched_counts, window_counts
from ripple.sources.interactions import read_csv_stream, timed_interactions
from ripple.sources.lists import watch_list_users


def _trigger(writer, available_now: bool, period: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)


def run_window_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                      available_now: bool = False, period: str = "10 seconds",
                      max_files_per_trigger: int | None = None, null_value: str | None = None) -> StreamingQuery:
    """Sliding-window counts per code, re-emitted whole on every trigger.

    Complete mode keeps every window in the state store (there is no
    watermark, so late rows always count); each trigger overwrites ``out``
    with the full result ordered by window.
    """
    counts = window_counts(read_csv_stream(spark, source, max_files_per_trigger, null_value))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.orderBy("window_start", "interaction").write.mode("overwrite").parquet(out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, period).start()


def run_mentions(spark: SparkSession, source: str, out: str, checkpoint: str,
                 available_now: bool = False, period: str = "10 seconds",
                 max_files_per_trigger: int | None = None, null_value: str | None = None) -> StreamingQuery:
    """Append the target of every ``MT`` row to a Parquet folder (exactly once via the file sink log)."""
    rows = mentions(read_csv_stream(spark, source, max_files_per_trigger, null_value))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, period).start()


def run_watchlist(spark: SparkSession, source: str, watch_list: DataFrame, out: str, checkpoint: str,
                  codes: list[str] | None = None, available_now: bool = False, period: str = "5 seconds",
                  max_files_per_trigger: int | None = None, null_value: str | None = None) -> StreamingQuery:
    """All-time counts of watched users, the whole result published on every trigger.

    The list is read once, when the query starts: its one line is fetched to
    the driver (its size is bounded by that line) and becomes a literal set.
    """
    users = [r.user for r in watch_list_users(watch_list).collect()]
    listed = spark.createDataFrame([(u,) for u in users], "user string")
    counts = watched_counts(read_csv_stream(spark, source, max_files_per_trigger, null_value), listed, codes)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, period).start()


def run_late_counts(spark: SparkSession, source: str, out: str, checkpoint: str, lateness: str = "1 hour",
                    available_now: bool = False, period: str = "10 seconds",
                    max_files_per_trigger: int | None = None, null_value: str | None = None) -> StreamingQuery:
    """Window counts under a watermark: rows later than ``lateness`` are dropped.

    Closed windows are appended to ``out``; the number of dropped rows is in
    the query progress (``stateOperators[].numRowsDroppedByWatermark``).
    """
    rows = timed_interactions(read_csv_stream(spark, source, max_files_per_trigger, null_value))
    counts = (rows.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "60 minutes", "30 minutes").alias("_w"), "interaction")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      "interaction", "count"))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, period).start()


def run_routes(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = False,
               period: str = "10 seconds", null_value: str | None = None) -> StreamingQuery:
    """Split the stream into one folder per route (``MT``, ``RT``, ``RE``, ``other``) in one pass."""
    rows = read_csv_stream(spark, source, None, null_value)
    routed = rows.select(route_of(F.col("interaction")).alias("route"), "user_a", "user_b", "ts", "interaction")
    writer = (routed.writeStream.format("parquet").outputMode("append").partitionBy("route")
              .option("path", out).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, period).start()
