"""Streaming ingest of text files that land in a folder.

Names outside the accepted glob (such as ``*.ignore``) are left alone. A file that
cannot be read to its end is moved aside whole, and none of its lines are kept. All
others are moved to an archive once their lines are written.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The error condition Spark reports for a file that it could not read.
UNREADABLE = "FAILED_READ_FILE"


def read_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """``(file, line)`` of text files, whose names are taken literally."""
    literal = [re.sub(r"([\[\]{}*?\\])", r"\\\1", name) for name in files]
    lines = spark.read.schema("value string").text(literal)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def unreadable_files(spark: SparkSession, files: list[str]) -> list[str]:
    """Those of ``files`` that cannot be read to the end, found by halving the list."""
    try:
        read_lines(spark, files).write.format("noop").mode("overwrite").save()
        return []
    except Exception as error:
        if UNREADABLE not in str(error):
            raise
    if len(files) == 1:
        return files
    half = len(files) // 2
    return unreadable_files(spark, files[:half]) + unreadable_files(spark, files[half:])


class LandedFiles:
    """Takes in batches of landed files; a batch that is repeated changes nothing.

    Lines go to ``<out>/batch_id=<n>`` and those that are not valid UTF-8, as bytes,
    to ``<rejects>/lines/batch_id=<n>``. Unreadable files go to ``<rejects>/files/<n>``,
    finished ones to ``<archive>/<n>``.
    """

    def __init__(self, spark: SparkSession, archive: str, out: str, rejects: str):
        self.spark, self.archive, self.out, self.rejects = spark, archive, out, rejects

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, name: str) -> bool:
        path, fs = self._path(name)
        return fs.exists(path)

    def _move(self, files: list[str], folder: str) -> None:
        target, fs = self._path(folder)
        fs.mkdirs(target)
        for name in files:
            source, _ = self._path(name)
            if not fs.rename(source, self._path(f"{folder}/{source.getName()}")[0]):
                raise OSError(f"cannot move {name} to {folder}")

    def _write(self, files: list[str], batch_id: int) -> None:
        lines, good = read_lines(self.spark, files), F.is_valid_utf8("line")
        lines.where(~good).withColumn("line", F.col("line").cast("binary")).write.mode("overwrite").parquet(f"{self.rejects}/lines/batch_id={batch_id}")
        lines.where(good).write.mode("overwrite").parquet(f"{self.out}/batch_id={batch_id}")

    def take(self, files: list[str], batch_id: int) -> None:
        """Files leave the landing folder only when their lines are written, so a repeat finds what is still to do."""
        files = [name for name in files if self._exists(name)]
        if files and not self._exists(f"{self.out}/batch_id={batch_id}/_SUCCESS"):
            try:
                self._write(files, batch_id)
            except Exception as error:
                if UNREADABLE not in str(error):
                    raise
                broken = unreadable_files(self.spark, files)
                self._move(broken, f"{self.rejects}/files/{batch_id}")
                files = [name for name in files if name not in broken]
                if files:
                    self._write(files, batch_id)
        self._move(files, f"{self.archive}/{batch_id}")


def ingest_landing(spark: SparkSession, landing: str, archive: str, out: str, rejects: str,
                   checkpoint: str, accept_glob: str = "*.txt", available_now: bool = True,
                   period: str = "5 seconds", max_files_per_trigger: int = 1000):
    """Start the ingest of the files that land in ``landing``; see ``LandedFiles`` for the folders.

    The stream carries the names of at most ``max_files_per_trigger`` files at a time, not their contents.
    """
    names = (spark.readStream.format("binaryFile").option("pathGlobFilter", accept_glob)
             .option("ignoreMissingFiles", "true").option("maxFilesPerTrigger", max_files_per_trigger)
             .schema("path string, modificationTime timestamp, length long, content binary")
             .load(landing).select("path"))
    landed = LandedFiles(spark, archive, out, rejects)

    def take(batch: DataFrame, batch_id: int) -> None:
        landed.take(sorted({row.path for row in batch.collect()}), batch_id)

    writer = names.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)
    return writer.start()
