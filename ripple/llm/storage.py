"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripple.session import run_folder


class Workspace:
    """Named Parquet tables of one run, under the shared checkpoint folder.

    A saved table cuts the lineage: a lost executor rereads files instead of
    repeating the steps that made them, and every later reader sees the same rows.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def save(self, frame: DataFrame, name: str, **options: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        frame.write.options(**options).parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)
