"""Versioned table snapshots with idempotent, publish-last commits.

A table lives in a folder of versions ``v=<batch id>``. ``commit`` writes the
new version completely and only then writes a small marker under
``_commits/``; readers only see versions with a marker. A batch id at or below
the last committed one is a replay and is skipped, so re-running a
micro-batch after a failure never applies it twice. Paths go through the
Hadoop file system API, so the folder may be on any shared store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        self._fs = path.getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _version_path(self, batch_id: int) -> str:
        return f"{self.root}/v={batch_id:012d}"

    def committed(self) -> list[int]:
        marker_dir = self._path(self.root + "/_commits")
        if not self._fs.exists(marker_dir):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(marker_dir))

    def last_committed(self) -> int | None:
        ids = self.committed()
        return ids[-1] if ids else None

    def read(self, batch_id: int | None = None) -> DataFrame | None:
        """The latest committed version (or ``batch_id``); None when nothing is committed."""
        if batch_id is None:
            batch_id = self.last_committed()
        if batch_id is None:
            return None
        return self.spark.read.parquet(self._version_path(batch_id))

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as version ``batch_id`` and publish it; False if it is a replay."""
        last = self.last_committed()
        if last is not None and batch_id <= last:
            return False
        df.write.mode("overwrite").parquet(self._version_path(batch_id))
        out = self._fs.create(self._path(f"{self.root}/_commits/{batch_id}"), True)
        out.close()
        return True
