"""Aggregations: count histograms, latency and throughput summaries, arg-min/max,
batch counts with running totals, and the frequency-histogram changelog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripple.operators.ordered import running_total


def count_histogram(counts: DataFrame, count: str = "count", width: int = 10) -> DataFrame:
    """``(bucket, keys)``: keys per bucket of ``width`` occurrences (``count div width``)."""
    return (counts.groupBy((F.col(count) / F.lit(width)).cast("bigint").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("keys")))


def exact_percentiles(rows: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                      buckets: int = 4096) -> DataFrame:
    """Exact percentiles per group without holding a group's values in one place.

    A percentile ``p`` interpolates linearly between the sorted values at
    0-based ranks ``floor((n - 1) p)`` and the next one. Pass 1 counts each
    group's values in ``buckets`` equal-width buckets between its min and max
    and finds the bucket holding each needed rank; pass 2 ranks only the
    distinct values of those buckets. Every step is a grouped aggregation or
    a window over one group's buckets or one bucket's distinct values.
    Returns ``groups`` plus one column per name in ``probs``.
    """
    v = F.col(value)
    stats = rows.groupBy(*groups).agg(F.count(v).alias("_n"), F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((v - F.col("_lo")) / width * F.lit(buckets)), F.lit(buckets - 1))).cast("int")
    tagged = rows.where(v.isNotNull()).join(stats, groups).select(*groups, v.alias("_v"), bucket.alias("_b"))
    hist = tagged.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_before", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    wanted = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(p)
        low = F.floor(pos).cast("bigint")
        high = F.least(low + 1, F.col("_n") - 1)
        wanted.append(F.struct(F.lit(name).alias("name"), F.lit("low").alias("end"), low.alias("rank"),
                               (pos - low).alias("frac")))
        wanted.append(F.struct(F.lit(name).alias("name"), F.lit("high").alias("end"), high.alias("rank"),
                               (pos - low).alias("frac")))
    ranks = stats.select(*groups, F.explode(F.array(*wanted)).alias("_t")).select(*groups, "_t.*")
    located = (ranks.join(hist, groups)
               .where((F.col("rank") >= F.col("_before")) & (F.col("rank") < F.col("_before") + F.col("_c")))
               .select(*groups, "name", "end", "frac", "_b", (F.col("rank") - F.col("_before")).alias("_local")))
    needed = located.select(*groups, "_b").distinct()
    values = (tagged.join(needed, [*groups, "_b"], "left_semi")
              .groupBy(*groups, "_b", "_v").agg(F.count(F.lit(1)).alias("_k")))
    upto = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumn("_to", F.sum("_k").over(upto)).withColumn("_from", F.col("_to") - F.col("_k"))
    picked = (located.join(values, [*groups, "_b"])
              .where((F.col("_local") >= F.col("_from")) & (F.col("_local") < F.col("_to")))
              .select(*groups, "name", "end", "frac", "_v"))
    ends = picked.groupBy(*groups, "name").agg(
        F.max(F.when(F.col("end") == "low", F.col("_v"))).alias("_low"),
        F.max(F.when(F.col("end") == "high", F.col("_v"))).alias("_high"),
        F.max("frac").alias("_frac"))
    result = ends.select(*groups, "name",
                         (F.col("_low") + (F.col("_high") - F.col("_low")) * F.col("_frac")).alias("_p"))
    return result.groupBy(*groups).pivot("name", list(probs)).agg(F.first("_p"))


def latency_summary(rows: DataFrame, groups: list, latency: str = "latency_ms") -> DataFrame:
    """n, min, max, mean, population stddev and exact p99 / p99.9 per group.

    Percentiles interpolate linearly between the sorted values at position
    ``(n - 1) * p`` (see ``exact_percentiles``); the moments aggregate map-side.
    """
    v = F.col(latency)
    moments = rows.groupBy(*groups).agg(
        F.count(v).alias("n"),
        F.min(v).alias("min_ms"),
        F.max(v).alias("max_ms"),
        F.avg(v).alias("mean_ms"),
        F.stddev_pop(v).alias("stddev_ms"),
    )
    tails = exact_percentiles(rows, groups, latency, {"p99_ms": 0.99, "p999_ms": 0.999})
    return moments.join(tails, groups)


def throughput_summary(rows: DataFrame, groups: list, status: str, latency: str,
                       period_seconds: int) -> DataFrame:
    """Acknowledged and failed rows, acknowledged rows per second, mean acknowledged latency."""
    ok = F.col(status) == "ok"
    failed = F.col(status) == "failed"
    return (rows.groupBy(*groups).agg(
        F.count(F.when(ok, 1)).alias("acked"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.avg(F.when(ok, F.col(latency))).alias("mean_latency_ms"))
        .where((F.col("acked") + F.col("failed")) > 0)
        .withColumn("acked_per_second", F.col("acked") / F.lit(float(period_seconds))))


def arg_extremes(rows: DataFrame, groups: list, value: str, tiebreak: list[str], carry: list[str]) -> DataFrame:
    """Two rows per group: the whole row with the greatest (``kind='max'``) and the
    least (``kind='min'``) ``value``; ties go to the smaller ``tiebreak`` columns.

    ``max_by`` / ``min_by`` aggregate map-side, so a large group never gathers
    in one place.
    """
    row = F.struct(*[F.col(c) for c in carry])
    hi_key = F.struct(F.col(value), *[-F.col(c) for c in tiebreak])
    lo_key = F.struct(F.col(value), *[F.col(c) for c in tiebreak])
    agg = rows.groupBy(*groups).agg(F.max_by(row, hi_key).alias("_max"), F.min_by(row, lo_key).alias("_min"))
    both = agg.select(*groups, F.explode(F.array(
        F.struct(F.lit("max").alias("kind"), F.col("_max").alias("r")),
        F.struct(F.lit("min").alias("kind"), F.col("_min").alias("r")))).alias("_x"))
    return both.select(*groups, F.col("_x.kind").alias("kind"), *[F.col("_x.r." + c).alias(c) for c in carry])


def batch_totals(rows: DataFrame, batch: Column, bucket_size: int = 1024) -> DataFrame:
    """``(batch_id, count, total)``: rows per batch and the running total over batches."""
    per_batch = rows.groupBy(batch.alias("batch_id")).agg(F.count(F.lit(1)).alias("count"))
    bucket = (F.col("batch_id") / F.lit(bucket_size)).cast("bigint")
    keyed = per_batch.withColumn("_k", F.lit(0))
    return (running_total(keyed, ["_k"], ["batch_id"], bucket, F.col("count"), out="total")
            .drop("_k"))


def merge_latest_partials(partials: DataFrame, key: str, source: str, count: str, seq: str) -> DataFrame:
    """``(key, total)``: the latest partial count of every source, added up per key."""
    latest = partials.groupBy(key, source).agg(F.max_by(F.col(count), F.col(seq)).alias("_latest"))
    return latest.groupBy(key).agg(F.sum("_latest").alias("total"))


def count_changelog(occurrences: DataFrame, key: str, batch: str) -> DataFrame:
    """Per batch and key it touches: ``(batch, key, count, previous)`` running totals.

    The window runs per key over that key's batches (one row per batch), so its
    size grows with the number of batches, not with the number of occurrences.
    """
    per = occurrences.groupBy(key, batch).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    after = F.sum("_c").over(w)
    return per.select(batch, key, after.alias("count"), (after - F.col("_c")).alias("previous"))


def histogram_changelog(occurrences: DataFrame, word: str, batch: str, width: int = 10) -> DataFrame:
    """Per batch, the buckets some word entered or left, with their key counts after it.

    ``occurrences`` holds one row per ``(word, batch)`` occurrence. A word's
    count after batch ``b`` is its occurrences in batches ``<= b``, its bucket
    ``count div width``. A word moving buckets gives ``+1`` to the new bucket and
    ``-1`` to the old one (nothing old for a new word); keys per bucket are the
    running sum of those deltas. An emptied bucket reports 0.
    """
    cum = (count_changelog(occurrences, word, batch)
           .withColumnRenamed("count", "_after").withColumnRenamed("previous", "_before"))
    new_b = (F.col("_after") / F.lit(width)).cast("bigint")
    old_b = (F.col("_before") / F.lit(width)).cast("bigint")
    moved = cum.where((F.col("_before") == 0) | (new_b != old_b))
    deltas = moved.select(batch, F.explode(F.array_compact(F.array(
        F.struct(new_b.alias("bucket"), F.lit(1).alias("delta")),
        F.when(F.col("_before") > 0, F.struct(old_b.alias("bucket"), F.lit(-1).alias("delta")))))).alias("_d"))
    net = (deltas.groupBy(batch, F.col("_d.bucket").alias("bucket"))
           .agg(F.sum("_d.delta").alias("_net")))
    wb = Window.partitionBy("bucket").orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return net.select(F.col(batch).alias("batch_id"), "bucket",
                      F.sum("_net").over(wb).cast("bigint").alias("keys"))


def observed(df: DataFrame, name: str, *metrics) -> DataFrame:
    """The same rows, with metrics (default: the row count) observed as they pass.

    The values appear in ``Observation`` objects or a stream's progress under ``name``.
    """
    return df.observe(name, *(metrics or (F.count(F.lit(1)).alias("rows"),)))


def user_activity(rows: DataFrame, user: str, code: str, ts: str, codes: dict[str, str]) -> DataFrame:
    """Per user: a count per code (``codes`` maps output name to code), all rows, first and last time."""
    counts = [F.count(F.when(F.col(code) == c, 1)).alias(name) for name, c in codes.items()]
    return rows.groupBy(user).agg(*counts, F.count(F.lit(1)).alias("total"),
                                  F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
