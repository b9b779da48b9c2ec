"""Streaming sensor jobs: the one-to-one pair join of two readings streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripple.operators.joins import pair_join


def pair_join_stream(readings: DataFrame, bound_seconds: int = 900, lateness: str = "30 minutes") -> DataFrame:
    """Each reading joined with its device's next reading within ``bound_seconds``.

    Both sides carry a watermark, so the join state is dropped once a row can
    no longer find a partner.
    """
    current = readings.select("device_id", "seq", "ts", "temperature").withWatermark("ts", lateness)
    following = (readings.select("device_id", (F.col("seq") - 1).alias("seq"), F.col("ts").alias("next_ts"),
                                 F.col("temperature").alias("next_temperature"))
                 .withWatermark("next_ts", lateness))
    return pair_join(current, following, "ts", "next_ts", bound_seconds,
                     ["device_id", "seq", "ts", "temperature", "next_ts", "next_temperature"])


def run_pair_join(readings: DataFrame, out: str, checkpoint: str, bound_seconds: int = 900,
                  lateness: str = "30 minutes", available_now: bool = False,
                  period: str = "10 seconds") -> StreamingQuery:
    writer = (pair_join_stream(readings, bound_seconds, lateness).writeStream.format("parquet")
              .outputMode("append").option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)
    return writer.start()
