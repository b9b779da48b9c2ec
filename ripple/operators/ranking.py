"""Rankings: top-n per group, the top fraction of a group, bucketed top fractions.

Ties are always broken by the object ascending, so every ranking is
deterministic. ``row_number() <= n`` with a literal ``n`` lets Spark cut each
group to ``n`` rows before the shuffle (a window group limit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripple.functions.text import md5_bucket


def top_n(df: DataFrame, groups: list[str], count: str, obj: str, n: int,
          rank: str = "rank") -> DataFrame:
    """Keep ranks 1..n per group by ``count`` descending, then ``obj`` ascending."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*groups).orderBy(F.col(count).desc(), F.col(obj).asc())
    return (df.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= n))


def top_fraction(df: DataFrame, groups: list[str], count: str, obj: str, fraction: float = 0.5,
                 rank: str = "rank") -> DataFrame:
    """Keep ranks 1..floor(fraction * d) per group, d = the group's number of rows.

    A group with one object keeps nothing when ``fraction`` is 0.5.
    """
    ordered = Window.partitionBy(*groups).orderBy(F.col(count).desc(), F.col(obj).asc())
    whole = Window.partitionBy(*groups)
    keep = F.floor(F.col("_d") * F.lit(fraction))
    return (df.withColumn(rank, F.row_number().over(ordered))
            .withColumn("_d", F.count(F.lit(1)).over(whole))
            .where(F.col(rank) <= keep)
            .drop("_d"))


def top_fraction_bucketed(df: DataFrame, groups: list[str], count: str, obj: str, buckets: int = 5,
                          fraction: float = 0.5, rank: str = "rank") -> DataFrame:
    """Top fraction within each MD5 bucket of the objects, then ranked within the group.

    ``bucket = md5 prefix mod buckets``; each ``(group, bucket)`` keeps its own
    top ``floor(fraction * d)`` and the kept rows are ranked together per group.
    """
    with_bucket = df.withColumn("bucket", md5_bucket(F.col(obj), buckets))
    kept = top_fraction(with_bucket, [*groups, "bucket"], count, obj, fraction, rank="_bucket_rank")
    w = Window.partitionBy(*groups).orderBy(F.col(count).desc(), F.col(obj).asc())
    return kept.drop("_bucket_rank").withColumn(rank, F.row_number().over(w))


def latest_ranking(rankings: DataFrame, obj: str, count: str, seq: str, n: int,
                   rank: str = "rank") -> DataFrame:
    """Merge rankings: the latest count of each object replaces earlier ones.

    Objects whose latest count is zero are removed; the rest are ranked by count
    descending, object ascending, and cut to ``n``.
    """
    latest = (rankings.groupBy(obj)
              .agg(F.max_by(F.col(count), F.col(seq)).alias(count))
              .where(F.col(count) > 0))
    return top_n(latest.withColumn("_all", F.lit(0)), ["_all"], count, obj, n, rank).drop("_all")


def top_n_over_time(entries: DataFrame, periods: DataFrame, obj: str, count: str, order: list[str], n: int,
                    rank: str = "rank") -> DataFrame:
    """``(period, rank, obj, count)``: the ranking in force at the end of each of ``periods(period)``.

    ``entries(obj, count, period, *order)`` report an object's count, which holds until
    the object's next entry by ``order``, however many periods later; 0 takes it out.
    Periods are whole numbers, and entries may come in any order.

    A count is in force over a span of periods. Instead of a row for each of them, the
    span is cut into blocks of 1, 2, 4, ... periods, of which it needs two of a size at
    most. Only the ``n`` best of a block can be among the ``n`` best of a period in it, so
    every period ranks the few that are left in the blocks around it.
    """
    first, last = periods.agg(F.min("period"), F.max("period")).first()
    if first is None:
        first = last = 0
    sizes = F.sequence(F.lit(0), F.lit((last - first + 1).bit_length()))

    changes = entries.groupBy(obj, "period").agg(F.max_by(count, F.struct(*order)).alias(count))
    later = F.lead("period", 1, last + 1).over(Window.partitionBy(obj).orderBy("period"))
    spans = changes.select(obj, count, (F.col("period") - first).alias("_from"), (later - first).alias("_to")).where(F.col(count) > 0)
    power = lambda size: F.call_function("shiftleft", F.lit(1).cast("bigint"), size)
    low = lambda size: F.call_function("shiftright", F.col("_from") + power(size) - 1, size)
    high = lambda size: F.call_function("shiftright", F.col("_to"), size)
    ends = lambda size: F.array(F.when(low(size) % 2 == 1, low(size)), F.when(high(size) % 2 == 1, high(size) - 1))
    blocks = F.flatten(F.transform(sizes, lambda size: F.transform(
        F.when(low(size) < high(size), F.array_compact(ends(size))).otherwise(F.array().cast("array<bigint>")),
        lambda block: F.struct(size.alias("_size"), block.alias("_block")))))
    held = spans.select(obj, count, F.inline(blocks))
    best = top_n(held, ["_size", "_block"], count, obj, n, rank).drop(rank)

    around = periods.distinct().select("period", F.explode(sizes).alias("_size"))
    around = around.withColumn("_block", F.expr(f"shiftright(period - {first}, _size)"))
    ranked = top_n(around.join(best, ["_size", "_block"]), ["period"], count, obj, n, rank)
    return ranked.select("period", rank, obj, count)
