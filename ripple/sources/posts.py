"""Landed posts: the explicit schema and JSON readers (batch or stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The attributes of a post the jobs use.
POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("friends_count", T.IntegerType()),
        T.StructField("followers_count", T.LongType()),
    ])),
])


def read_posts_json(spark: SparkSession, path: str, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts landed as JSON lines, read with the explicit schema (never inferred)."""
    if stream:
        reader = spark.readStream.schema(POST_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.json(path)
    return spark.read.schema(POST_SCHEMA).json(path)
