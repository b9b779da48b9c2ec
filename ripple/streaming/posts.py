"""Interval top words on a live post stream.

Posts wait in the state of a streaming aggregation until the watermark has passed
their interval, so an interval arrives whole in one micro-batch. ``foreachBatch``
then reads the control table as it is at that moment, filters the posts by the
values in effect when they were written, counts and ranks their words and writes
both outputs -- the interval's posts (quoted CSV) and its ranking -- into one folder
per interval id, zero-padded to four digits. Intervals without posts write nothing.
Rewriting an interval folder is idempotent, so a replayed batch leaves the same files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripple.functions.text import zero_pad
from ripple.functions.time import floor_seconds
from ripple.operators.ranking import top_fraction
from ripple.plans.posts import INTERVAL_SECONDS, filtered_interval_texts, interval_id, interval_word_counts


def closed_interval_posts(posts: DataFrame, lateness: str) -> DataFrame:
    """Distinct posts of a stream, emitted when their interval is final."""
    kept = posts.select(
        floor_seconds("created_at", INTERVAL_SECONDS).alias("interval_start"), "created_at", "text", "hashtags",
        F.struct("user.friends_count").alias("user"))
    return kept.withWatermark("interval_start", lateness).groupBy(kept.columns).agg(F.count(F.lit(1)).alias("copies")).drop("copies")


def write_interval_outputs(texts: DataFrame, stop_words: DataFrame, out: str) -> None:
    """Rank the closed intervals in ``texts`` and write ``posts/`` and ``words/`` per interval folder."""
    folder = zero_pad(interval_id("interval_start")).alias("interval")
    texts = texts.persist()
    counts = interval_word_counts(texts, stop_words)
    ranked = top_fraction(counts, ["interval_start"], "count", "word", 0.5)
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    (texts.select(folder, "interval_start", "text").write.mode("overwrite").options(**writer_opts)
     .option("quoteAll", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").partitionBy("interval").csv(out + "/posts"))
    (ranked.select(folder, "interval_start", "rank", "word", "count").write.mode("overwrite")
     .options(**writer_opts).partitionBy("interval").parquet(out + "/words"))
    texts.unpersist()


def run_interval_top_words(spark: SparkSession, posts: DataFrame, controls: Callable[[], DataFrame],
                           stop_words: DataFrame, out: str, checkpoint: str, lateness: str = "16 minutes",
                           available_now: bool = False, period: str = "30 seconds") -> StreamingQuery:
    """Start the stream. ``controls`` reads the control table and is called for every
    micro-batch, so rows added while the stream runs take effect; the last value of
    each kind holds until a later one comes."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_interval_outputs(filtered_interval_texts(batch, controls()), stop_words, out)
        batch.unpersist()

    writer = (closed_interval_posts(posts, lateness).writeStream.outputMode("append").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)
    return writer.start()
