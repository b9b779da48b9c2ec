"""Exports of posts to record-file formats, read back to show what was written."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.time import utc_format
from ripple.session import read_table, run_folder
from ripple.sinks.files import read_avro, read_sequence_file, write_avro, write_sequence_file

# Record schema the posts are exported with; callers may pass their own.
POST_AVRO_SCHEMA = json.dumps({
    "type": "record", "name": "Post", "namespace": "ripple",
    "fields": [
        {"name": "post_id", "type": "long"},
        {"name": "created_at", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "text", "type": "string"},
        {"name": "lang", "type": ["null", "string"], "default": None},
        {"name": "hashtags", "type": ["null", {"type": "array", "items": ["null", "string"]}], "default": None},
        {"name": "user_id", "type": ["null", "long"], "default": None},
        {"name": "friends_count", "type": ["null", "int"], "default": None},
    ],
})


def avro_export(spark: SparkSession, data_dir: str, folder: str | None = None,
                schema_json: str = POST_AVRO_SCHEMA) -> DataFrame:
    """Write posts as Avro records of ``schema_json`` and return what the files hold."""
    folder = folder or run_folder(spark, "avro_export")
    names = [f["name"] for f in json.loads(schema_json)["fields"]]
    posts = read_table(spark, data_dir, "posts")
    flat = posts.select("post_id", "created_at", "text", "lang", "hashtags",
                        F.col("user.id").alias("user_id"), F.col("user.friends_count").alias("friends_count"))
    write_avro(flat.select(*names), folder, schema_json)
    return read_avro(spark, folder, schema_json)


def sequence_file_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write each post's creation time (UTC text) and text as deflate SequenceFiles; read them back."""
    folder = folder or run_folder(spark, "sequence_export")
    posts = read_table(spark, data_dir, "posts")
    pairs = posts.select(utc_format("created_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("key"),
                         F.col("text").alias("value"))
    write_sequence_file(pairs, "key", "value", folder)
    return read_sequence_file(spark, folder)


SEQUENCE_EXPORT_SQL = r"""
SELECT strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f') AS key, text AS value FROM posts
"""
