"""Row-count windows over numbered rows.

Rows carry a 1-based ``row_no`` per key (see ``ordered.number_rows``). With
``length`` and ``slide``, window ``j`` fires at row ``j * slide`` and covers
rows ``max(1, j * slide - length + 1)`` to ``j * slide``: leading windows are
short, and rows after the last firing point give no output. Each row is copied
to the (at most ``ceil(length / slide)``) windows that hold it and the windows
are aggregated with an ordinary grouped aggregation, so a key's rows are spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripple.operators.ordered import running_total


def _last_row(numbered: DataFrame, keys: list[str], row_no: str) -> DataFrame:
    return numbered.groupBy(*keys).agg(F.max(row_no).alias("_last"))


def sliding_windows(numbered: DataFrame, keys: list[str], value: str, length: int, slide: int,
                    row_no: str = "row_no") -> DataFrame:
    """``(keys, window_no, n, total)`` for every fired sliding window."""
    r = F.col(row_no)
    first = F.ceil(r / F.lit(slide)).cast("bigint")
    last = F.floor((r + F.lit(length - 1)) / F.lit(slide)).cast("bigint")
    copies = numbered.select(*keys, value, F.explode(F.sequence(first, last)).alias("window_no"))
    sums = (copies.groupBy(*keys, "window_no")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total")))
    fired = sums.join(_last_row(numbered, keys, row_no), keys)
    return (fired.where(F.col("window_no") * F.lit(slide) <= F.col("_last"))
            .select(*keys, "window_no", "n", "total"))


def tumbling_windows(numbered: DataFrame, keys: list[str], value: str, length: int,
                     row_no: str = "row_no") -> DataFrame:
    """``(keys, window_no, n, total)`` for every complete window of ``length`` rows."""
    window_no = ((F.col(row_no) - 1) / F.lit(length)).cast("bigint") + 1
    return (numbered.groupBy(*keys, window_no.alias("window_no"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
            .where(F.col("n") == length))


def window_deltas(numbered: DataFrame, keys: list[str], value: str, length: int, slide: int,
                  row_no: str = "row_no") -> DataFrame:
    """Per fired window, the rows that entered and expired since the previous firing.

    Entered: rows ``j*slide - slide + 1`` to ``j*slide``. Expired: rows in window
    ``j - 1`` but not in ``j``. Requires ``length`` to be a multiple of ``slide``.
    """
    if length % slide:
        raise ValueError("length must be a multiple of slide")
    r = F.col(row_no)
    added_in = F.ceil(r / F.lit(slide)).cast("bigint")
    expired_in = added_in + F.lit(length // slide)
    tagged = numbered.select(
        *keys, value,
        F.explode(F.array(F.struct(added_in.alias("window_no"), F.lit(True).alias("added")),
                          F.struct(expired_in.alias("window_no"), F.lit(False).alias("added")))).alias("_t"))
    tagged = tagged.select(*keys, value, "_t.window_no", "_t.added")
    added = F.col("added")
    sums = tagged.groupBy(*keys, "window_no").agg(
        F.count(F.when(added, 1)).alias("added_n"),
        F.coalesce(F.sum(F.when(added, F.col(value))), F.lit(0.0)).alias("added_sum"),
        F.count(F.when(~added, 1)).alias("expired_n"),
        F.coalesce(F.sum(F.when(~added, F.col(value))), F.lit(0.0)).alias("expired_sum"))
    fired = sums.join(_last_row(numbered, keys, row_no), keys)
    return (fired.where(F.col("window_no") * F.lit(slide) <= F.col("_last"))
            .select(*keys, "window_no", "added_n", "added_sum", "expired_n", "expired_sum"))


def grouped_average(windows: DataFrame, keys: list[str], total: str, group_size: int,
                    window_no: str = "window_no") -> DataFrame:
    """Average consecutive window totals ``group_size`` at a time; incomplete groups give nothing."""
    group_no = ((F.col(window_no) - 1) / F.lit(group_size)).cast("bigint") + 1
    return (windows.groupBy(*keys, group_no.alias("group_no"))
            .agg(F.count(F.lit(1)).alias("_n"), F.avg(total).alias("avg"))
            .where(F.col("_n") == group_size)
            .drop("_n"))


def cumulative_totals(windows: DataFrame, keys: list[str], total: str, window_no: str = "window_no",
                      bucket_size: int = 4096) -> DataFrame:
    """Running sum of window totals along ``window_no``, per key."""
    bucket = (F.col(window_no) / F.lit(bucket_size)).cast("bigint")
    return running_total(windows, keys, [window_no], bucket, F.col(total), out="cumulative")


def prefix_sum_window(df: DataFrame, keys: list[str], order: list, value: str) -> DataFrame:
    """Running sum with one window per key; for small, already aggregated inputs."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("cumulative", F.sum(value).over(w))
