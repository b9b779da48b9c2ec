"""Streaming word jobs: the block-list count, arrival-time windows, the SQL
insert over a stream, and the capped keyword collector with rolling files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripple.operators.ordered import number_rows
from ripple.operators.time_windows import sliding_counts
from ripple.plans.posts import is_wanted
from ripple.plans.words import words_of
from ripple.functions.text import collapse_whitespace
from ripple.sinks.snapshots import SnapshotTable
from ripple.sources.lists import literal_word_list


def _trigger(writer, available_now: bool, period: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)


def run_blocklist_word_count(spark: SparkSession, posts: DataFrame, block_list_path: str, root: str,
                             checkpoint: str, available_now: bool = False, period: str = "5 seconds") -> StreamingQuery:
    """Running word counts without block-listed words; the list file is re-read on every trigger.

    Each micro-batch reads the current list (one word per line, exact and
    case-sensitive), removes its words with an anti-join (broadcast after a
    size check) and adds the batch counts to the count table, committed per
    batch id.
    """
    table = SnapshotTable(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = table.last_committed()
        if last is not None and batch_id <= last:
            return
        block = literal_word_list(spark.read.text(block_list_path).withColumnRenamed("value", "word"))
        words = words_of(batch).join(block, "word", "left_anti")
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        current = table.read()
        merged = counts if current is None else (
            current.unionByName(counts).groupBy("word").agg(F.sum("count").alias("count")))
        table.commit(merged, batch_id)

    writer = posts.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, period).start()


def arrival_word_counts(posts: DataFrame) -> DataFrame:
    """Word counts in arrival-time windows of 6 s every 3 s (rows stamped when read)."""
    stamped = posts.withColumn("_arrival", F.current_timestamp())
    return sliding_counts(words_of(stamped, keep=["_arrival"]), "_arrival", "6 seconds", "3 seconds", ["word"])


def run_sql_insert(spark: SparkSession, stream: DataFrame, select_sql: str, out: str, checkpoint: str,
                   available_now: bool = False, period: str = "10 seconds") -> StreamingQuery:
    """A continuous SQL insert: ``select_sql`` runs over a view of the stream named ``{view}``.

    Only filters and projections belong in the statement; the result is
    appended to a Parquet folder.
    """
    view = "stream_" + uuid.uuid4().hex[:12]
    stream.createOrReplaceTempView(view)
    rows = spark.sql(select_sql.format(view=view))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, period).start()


def run_keyword_collector(spark: SparkSession, posts: DataFrame, keywords: list[str], cap: int, out: str,
                          checkpoint: str, rows_per_file: int = 100_000, available_now: bool = False,
                          period: str = "10 seconds") -> StreamingQuery:
    """Collect the wanted posts as text lines, stopping once ``cap`` are stored.

    Every micro-batch writes its matching posts in parallel to a staging
    folder (a new file every ``rows_per_file`` rows), moves the finished files
    into ``out`` and commits the running total under the batch id, so a
    replayed batch neither writes twice nor miscounts. Only the batch that
    crosses the cap is cut, by a distributed row number in arrival order;
    later batches store nothing. ``stop_when_full`` ends the query.
    """
    ledger = SnapshotTable(spark, out.rstrip("/") + "_ledger")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = ledger.last_committed()
        if last is not None and batch_id <= last:
            return
        current = ledger.read()
        done = 0 if current is None else int(current.first()["stored"])
        room = cap - done
        kept = 0
        if room > 0:
            matched = (batch.withColumn("_arrival", F.monotonically_increasing_id())
                       .where(is_wanted(keywords))
                       .select("_arrival", collapse_whitespace("text").alias("text"))
                       .persist())
            n = matched.count()
            if n > room:
                numbered = number_rows(matched.withColumn("_k", F.lit(0)), ["_k"], ["_arrival"],
                                       F.shiftright(F.col("_arrival"), 33), "_n")
                chosen = numbered.where(F.col("_n") <= room)
                kept = room
            else:
                chosen, kept = matched, n
            staging = f"{out.rstrip('/')}_staging/batch={batch_id}"
            chosen.select("text").write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).text(staging)
            matched.unpersist()
            src = hadoop.Path(staging)
            fs = src.getFileSystem(conf)
            fs.mkdirs(hadoop.Path(out))
            parts = sorted(st.getPath().getName() for st in fs.listStatus(src)
                           if st.getPath().getName().startswith("part-"))
            for i, name in enumerate(parts):
                # Names depend only on the batch and the file's position, so a
                # replayed batch finds its files already in place.
                target = hadoop.Path(f"{out}/b{batch_id:09d}-{i:05d}.txt")
                if not fs.exists(target):
                    fs.rename(hadoop.Path(f"{staging}/{name}"), target)
        ledger.commit(spark.createDataFrame([(done + kept,)], "stored long"), batch_id)

    writer = posts.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, period).start()


def collected_count(spark: SparkSession, out: str) -> int:
    """Posts stored so far by ``run_keyword_collector`` writing to ``out``."""
    current = SnapshotTable(spark, out.rstrip("/") + "_ledger").read()
    return 0 if current is None else int(current.first()["stored"])


def stop_when_full(spark: SparkSession, query: StreamingQuery, out: str, cap: int, poll_seconds: float = 5.0) -> None:
    """Wait until the collector has stored ``cap`` posts (or ends by itself), then stop it."""
    while query.isActive and collected_count(spark, out) < cap:
        query.awaitTermination(poll_seconds)
    if query.isActive:
        query.stop()
