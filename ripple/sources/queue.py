"""Message-queue input: subscribing to topics and decoding records.

``read_topics`` needs the Kafka connector on the cluster's classpath;
``decode_records`` works on any table shaped like queue records
(``topic, partition, offset, ts, key, value``), such as a topic dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: str | None = None,
                pattern: str | None = None, starting: str = "latest",
                starting_timestamp: int | None = None, stream: bool = True) -> DataFrame:
    """Subscribe to named topics or a topic pattern, from the earliest, latest or a time.

    A restarted stream resumes from the offsets in its checkpoint.
    """
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", bootstrap_servers)
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", topics)
    if starting_timestamp is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp))
    else:
        reader = reader.option("startingOffsets", starting)
    return reader.load().withColumnRenamed("timestamp", "ts")


def decode_records(records: DataFrame, scheme: str = "string", with_position: bool = False) -> DataFrame:
    """Decode queue records: ``bytes`` (value only), ``string`` (value as text) or
    ``key_value`` (key and value as text); optionally keep partition and offset."""
    position = ["topic", "partition", "offset"] if with_position else []
    if scheme == "bytes":
        return records.select(*position, F.col("value"))
    if scheme == "string":
        return records.select(*position, F.col("value").cast("string").alias("value"))
    if scheme == "key_value":
        return records.select(*position, F.col("key").cast("string").alias("key"),
                              F.col("value").cast("string").alias("value"))
    raise ValueError(f"unknown scheme {scheme!r}")
