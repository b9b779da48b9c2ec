"""Row numbers and running totals along an order, without one task per key.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every
row of a key to one task; a queue partition or a hot word can hold a third of
the data. These helpers split each key into ordered buckets (a caller-given
expression that is monotone in the order, such as ``offset div 4096`` or the
minute of a timestamp):

1. count or sum per ``(key, bucket)`` -- one small row per bucket;
2. a running total over the buckets of each key, on that small table;
3. a row number or running sum inside each ``(key, bucket)``, plus the total of
   the earlier buckets.

Only step 3 touches raw rows, and each of its groups is one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_offsets(df: DataFrame, keys: list[str], value: Column | None) -> DataFrame:
    amount = F.count(F.lit(1)) if value is None else F.sum(value)
    per_bucket = df.groupBy(*keys, "_bucket").agg(amount.alias("_amount"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(*keys, "_bucket",
                             F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("_before"))


def running_total(df: DataFrame, keys: list[str], order: list, bucket: Column,
                  value: Column | None = None, out: str = "row_no") -> DataFrame:
    """Add ``out`` = running count (``value`` None) or running sum of ``value``.

    The total includes the current row. Rows are ordered by ``order`` within
    each key; ``bucket`` must not decrease along that order. Ties in ``order``
    are numbered in an arbitrary but consistent way.
    """
    b = df.withColumn("_bucket", bucket)
    if value is not None:
        b = b.withColumn("_value", value)
    offsets = _bucket_offsets(b, keys, None if value is None else F.col("_value"))
    joined = b.join(offsets, [*keys, "_bucket"])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    if value is None:
        running = F.row_number().over(inside)
    else:
        running = F.sum("_value").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    result = joined.withColumn(out, F.col("_before") + running)
    drop = ["_bucket", "_before"] + ([] if value is None else ["_value"])
    return result.drop(*drop)


def number_rows(df: DataFrame, keys: list[str], order: list, bucket: Column,
                out: str = "row_no") -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    return running_total(df, keys, order, bucket, None, out)


def running_max(df: DataFrame, keys: list[str], order: list, bucket: Column, value: Column,
                out: str, include_current: bool = True) -> DataFrame:
    """Add ``out`` = greatest ``value`` so far along ``order`` (per key), bucketed as above.

    With ``include_current=False`` the current row is left out (null for the first row).
    """
    b = df.withColumn("_bucket", bucket).withColumn("_value", value)
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.max("_value").alias("_amount"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bucket", F.max("_amount").over(earlier).alias("_before"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1)
    joined = b.join(offsets, [*keys, "_bucket"])
    return (joined.withColumn(out, F.greatest(F.col("_before"), F.max("_value").over(inside)))
            .drop("_bucket", "_before", "_value"))


def latest_before(asked: DataFrame, made: DataFrame, keys: list[str], at: str, value: str) -> DataFrame:
    """Rows of ``asked`` with ``latest(at, value)``: the last row of ``made`` with the same keys and a strictly earlier time.

    Of equal times the largest ``value`` is last; rows that find none are left out. Both
    sides are put in one order instead of being joined, so the work grows with their rows,
    not with the pairs of a key that many rows share.
    """
    own = F.struct(*(c for c in asked.columns if c not in (*keys, at)))
    questions = asked.select(*keys, at, own.alias("_asked"))
    both = questions.unionByName(made.select(*keys, at, F.struct(at, value).alias("_made")), allowMissingColumns=True)
    # At equal times questions come first.
    in_time = Window.partitionBy(*keys).orderBy(at, F.col("_asked").isNull(), "_made").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("latest", F.last("_made", ignorenulls=True).over(in_time))
    return found.where(F.col("_asked").isNotNull() & F.col("latest").isNotNull()).select(*keys, at, "_asked.*", "latest")
