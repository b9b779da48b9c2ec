"""Per-batch table upkeep with exactly-once commits.

``foreachBatch`` may run a micro-batch again after a failure. Every runner
here derives the next table version from the last committed one and commits
it under the micro-batch id through ``SnapshotTable``; a batch id that is
already committed is skipped, so replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripple.operators.aggregates import count_histogram
from ripple.operators.tables import add_counters, latest_per_key, upsert
from ripple.plans.trending import ENTRY_ORDER, PROFILE_FIELDS, PROFILE_SEQUENCE, TOP, hashtag_deltas, profile_updates, ranking_entries
from ripple.plans.words import counts_of, upper_count, words_of
from ripple.sinks.snapshots import SnapshotTable


def apply_counter_batch(table: SnapshotTable, posts: DataFrame, batch_id: int) -> bool:
    """Add one batch of posts to the hashtag counter table; False for a replayed batch."""
    last = table.last_committed()
    if last is not None and batch_id <= last:
        return False
    deltas = hashtag_deltas(posts)
    return table.commit(add_counters(table.read(), deltas, "tag", ["uses"], {"last_seen": "last_seen"}), batch_id)


def apply_profile_batch(table: SnapshotTable, posts: DataFrame, batch_id: int) -> bool:
    """Upsert the latest profiles of one batch of posts; False for a replayed batch."""
    last = table.last_committed()
    if last is not None and batch_id <= last:
        return False
    current = table.read()
    updates = profile_updates(posts)
    if current is not None:
        # A user's stored row wins over an older update in this batch.
        updates = latest_per_key(current.unionByName(updates), "user_id", PROFILE_SEQUENCE, [*PROFILE_FIELDS, "post_id"])
    return table.commit(upsert(current, updates, "user_id", [*PROFILE_FIELDS, "post_id"]), batch_id)


def apply_global_count_batch(table: SnapshotTable, rows: DataFrame, batch_id: int) -> bool:
    """Append ``(batch_id, count, total)`` to the running-total table; replays are skipped."""
    last = table.last_committed()
    if last is not None and batch_id <= last:
        return False
    spark = rows.sparkSession
    n = rows.count()
    previous = table.read()
    total = n if previous is None else n + (previous.agg(F.max("total")).first()[0] or 0)
    row = spark.createDataFrame([(batch_id, n, total)], "batch_id long, count long, total long")
    return table.commit(row if previous is None else previous.unionByName(row), batch_id)


def apply_word_histogram_batch(counts: SnapshotTable, changes: SnapshotTable, posts: DataFrame,
                               batch_id: int) -> bool:
    """Add one batch's words to the word counts and record the histogram buckets it changed.

    ``changes`` accumulates ``(batch_id, bucket, keys)`` for every bucket some
    word entered or left in the batch (0 when emptied). The histogram table is
    committed first and the counts last, under the same batch id; a batch id
    already committed in the counts is a replay and changes nothing.
    """
    last = counts.last_committed()
    if last is not None and batch_id <= last:
        return False
    batch_counts = counts_of(words_of(posts))
    current = counts.read()
    if current is None:
        before = batch_counts.select("word", F.lit(0).cast("bigint").alias("_before"), F.col("count").alias("_after"))
        merged = batch_counts
    else:
        before = (batch_counts.join(current.withColumnRenamed("count", "_before"), "word", "left")
                  .select("word", F.coalesce("_before", F.lit(0)).alias("_before"),
                          (F.coalesce("_before", F.lit(0)) + F.col("count")).alias("_after")))
        merged = current.unionByName(batch_counts).groupBy("word").agg(F.sum("count").alias("count"))
    merged = merged.persist()
    new_b = (F.col("_after") / F.lit(10)).cast("bigint")
    old_b = (F.col("_before") / F.lit(10)).cast("bigint")
    touched = (before.where((F.col("_before") == 0) | (new_b != old_b))
               .select(F.explode(F.array_compact(F.array(new_b, F.when(F.col("_before") > 0, old_b)))).alias("bucket"))
               .distinct())
    histogram = count_histogram(merged, "count", 10)
    after = (touched.join(histogram, "bucket", "left")
             .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "bucket",
                     F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys")))
    previous = changes.read()
    changes.commit(after if previous is None else previous.unionByName(after), batch_id)
    committed = counts.commit(merged, batch_id)
    merged.unpersist()
    return committed


def run_counter_table(spark: SparkSession, posts: DataFrame, root: str, checkpoint: str,
                      available_now: bool = False, period: str = "10 seconds") -> StreamingQuery:
    """Keep the hashtag counter table at ``root`` current from a stream of posts."""
    table = SnapshotTable(spark, root)
    writer = (posts.writeStream.foreachBatch(lambda df, bid: apply_counter_batch(table, df, bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)
    return writer.start()


def run_profile_table(spark: SparkSession, posts: DataFrame, root: str, checkpoint: str,
                      available_now: bool = False, period: str = "10 seconds") -> StreamingQuery:
    """Keep the user table at ``root`` current from a stream of posts; each version is published complete."""
    table = SnapshotTable(spark, root)
    writer = (posts.writeStream.foreachBatch(lambda df, bid: apply_profile_batch(table, df, bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)
    return writer.start()


def _run(stream: DataFrame, apply, checkpoint: str, available_now: bool, period: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)
    return writer.start()


def run_frequency_histogram(spark: SparkSession, posts: DataFrame, root: str, checkpoint: str,
                            available_now: bool = False, period: str = "10 seconds") -> StreamingQuery:
    """Keep word counts (``root/counts``) and the per-batch histogram changes (``root/changes``)."""
    counts = SnapshotTable(spark, root + "/counts")
    changes = SnapshotTable(spark, root + "/changes")
    return _run(posts, lambda df, bid: apply_word_histogram_batch(counts, changes, df, bid), checkpoint,
                available_now, period)


def run_global_count(spark: SparkSession, rows: DataFrame, root: str, checkpoint: str,
                     available_now: bool = False, period: str = "10 seconds") -> StreamingQuery:
    """Per micro-batch row count and exactly-once running total in the table at ``root``."""
    table = SnapshotTable(spark, root)
    return _run(rows, lambda df, bid: apply_global_count_batch(table, df, bid), checkpoint, available_now, period)


def run_word_count(spark: SparkSession, posts: DataFrame, root: str, checkpoint: str,
                   available_now: bool = False, period: str = "10 seconds") -> StreamingQuery:
    """Running word counts kept in the streaming state store (checkpointed) and
    published as a queryable table version after every trigger."""
    table = SnapshotTable(spark, root)
    counts = counts_of(words_of(posts))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)
    return writer.start()


def run_upper_word_count(spark: SparkSession, posts: DataFrame, root: str, checkpoint: str, word: str = "THE",
                         available_now: bool = False, period: str = "10 seconds") -> StreamingQuery:
    """Running count of one word, kept in the state store and published as a queryable table after every trigger."""
    table = SnapshotTable(spark, root)
    writer = (upper_count(posts, word).writeStream.outputMode("complete")
              .foreachBatch(lambda df, bid: table.commit(df, bid) and None).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)
    return writer.start()


def apply_ranking_batch(latest: SnapshotTable, published: SnapshotTable, reports: DataFrame, batch_id: int, n: int = TOP) -> bool:
    """Merge one batch of partial rankings and publish the current top ``n``; False for a replayed batch.

    ``latest`` holds the newest entry of every hashtag, those with 0 included, so that
    an older report that arrives late changes nothing.
    """
    last = latest.last_committed()
    if last is not None and batch_id <= last:
        return False
    current, entries = latest.read(), ranking_entries(reports)
    merged = latest_per_key(entries if current is None else current.unionByName(entries), "hashtag", ENTRY_ORDER, ["count", *ENTRY_ORDER]).persist()
    ranked = merged.where(F.col("count") > 0).orderBy(F.col("count").desc(), "hashtag").limit(n)
    published.commit(ranked.select("hashtag", "count"), batch_id)
    committed = latest.commit(merged, batch_id)
    merged.unpersist()
    return committed


def run_merged_rankings(spark: SparkSession, reports: DataFrame, root: str, checkpoint: str,
                        available_now: bool = False, period: str = "5 minutes") -> StreamingQuery:
    """Keep the merged ranking current in ``root/ranking``, published once each ``period``."""
    latest, published = (SnapshotTable(spark, f"{root}/{name}") for name in ("latest", "ranking"))
    return _run(reports, lambda df, bid: apply_ranking_batch(latest, published, df, bid) and None, checkpoint, available_now, period)
