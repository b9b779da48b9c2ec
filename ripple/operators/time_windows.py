"""Event-time windows: sliding and tumbling counts, slot-based rolling counts.

Sliding windows use Spark's ``window()``: epoch-aligned ``[start, end)``
windows, each row copied to the windows that hold it, then a grouped
aggregation with a map-side partial count.

Rolling counts follow a slot design: rows are counted per (slot, object) first
-- a hot object collapses to one row per slot and task before any shuffle --
and each slot count is then added to the few windows that end after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.functions.time import floor_seconds
from ripple.operators.ordered import running_max

#: Slots of a key that are put in order together.
SLOTS_TOGETHER = 1000


def sliding_counts(df: DataFrame, ts: str, length: str, slide: str | None, groups: list) -> DataFrame:
    """``(window_start, window_end, *groups, count)`` per window and group with rows."""
    w = F.window(F.col(ts), length, slide) if slide else F.window(F.col(ts), length)
    return (df.groupBy(w.alias("_w"), *groups)
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    *groups, "count"))


def sliding_sums(df: DataFrame, ts: str, value: str, length: str, slide: str) -> DataFrame:
    """``(window_start, window_end, n, <value>_sum)`` per sliding window with rows."""
    return (df.groupBy(F.window(F.col(ts), length, slide).alias("_w"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias(f"{value}_sum"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "n", f"{value}_sum"))


def slot_counts(objects: DataFrame, obj: str, ts: str, slot_seconds: int) -> DataFrame:
    """``(slot_start, obj, n)``: occurrences per object and epoch-aligned slot."""
    return (objects.groupBy(floor_seconds(ts, slot_seconds).alias("slot_start"), F.col(obj))
            .agg(F.count(F.lit(1)).alias("n")))


def trailing_window_counts(slots: DataFrame, obj: str, slot_seconds: int, window_slots: int) -> DataFrame:
    """``(window_end, obj, count)``: the window ending at ``window_end`` covers the
    ``window_slots`` slots before it. Only windows with a positive count appear."""
    ends = F.sequence(F.lit(1), F.lit(window_slots))
    shifted = slots.select(
        F.col(obj), "n",
        F.explode(F.transform(ends, lambda k: F.timestamp_add(
            "SECOND", k * F.lit(slot_seconds), F.col("slot_start")))).alias("window_end"))
    return (shifted.groupBy("window_end", obj)
            .agg(F.sum("n").alias("count"))
            .where(F.col("count") > 0))


def with_final_zero(counts: DataFrame, obj: str, slot_seconds: int) -> DataFrame:
    """Add one zero row where an object's window count first drops to zero.

    ``counts`` holds the positive ``(window_end, obj, count)`` rows; a row whose
    object has no positive count one slot later gets a follower with count 0.
    """
    step = F.timestamp_add("SECOND", F.lit(slot_seconds), F.col("window_end"))
    nxt = counts.select(F.col(obj), step.alias("window_end"))
    present = counts.select(obj, "window_end")
    zeros = (nxt.join(present, [obj, "window_end"], "left_anti")
             .withColumn("count", F.lit(0).cast("bigint")))
    return counts.unionByName(zeros)


def covered_seconds(window_end: Column, first_slot: Column, slot_seconds: int, window_slots: int) -> Column:
    """Length actually covered by a window: ``min(slot ends elapsed, window_slots) * slot``."""
    elapsed = ((F.unix_micros(window_end) - F.unix_micros(first_slot)) / F.lit(slot_seconds * 1_000_000))
    return (F.least(elapsed.cast("bigint"), F.lit(window_slots)) * F.lit(slot_seconds)).cast("bigint")


def session_starts(rows: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """``rows`` with ``session_start``: a key's session goes on while its next row comes within ``gap_seconds``.

    Time is cut into slots of ``gap_seconds``, at least 1. Rows of a key and slot are never
    further apart, so they share a session, and only the slot's first row can begin one. Slots
    are put in order instead of rows, at most ``SLOTS_TOGETHER`` of a key in one group.
    """
    slots = (rows.select(key, floor_seconds(ts, gap_seconds).alias(ts), F.col(ts).alias("_time"))
             .groupBy(key, ts).agg(F.min("_time").alias("_first"), F.max("_time").alias("_last"))
             .withColumn("_group", floor_seconds(ts, gap_seconds * SLOTS_TOGETHER)))
    known = running_max(slots, [key], [ts], F.col("_group"), F.col("_last"), "_previous", include_current=False)
    late = F.unix_micros("_first") - F.unix_micros("_previous") > gap_seconds * 1_000_000
    begins = known.withColumn("_start", F.when(F.col("_previous").isNull() | late, F.col("_first")))
    placed = running_max(begins, [key], [ts], F.col("_group"), F.col("_start"), "session_start")
    placed = placed.select(key, F.col(ts).alias("_slot"), "session_start")
    return (rows.withColumn("_slot", floor_seconds(ts, gap_seconds)).join(placed, [key, "_slot"])
            .select(*rows.columns, "session_start"))
