"""Mixing of corpus sources to target weights by Poisson replication, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.storage import Workspace
from ripple.session import table_path

#: A higher rate is drawn in parts of at most this mean, whose sum has the same distribution.
RATE_AT_ONCE = 64

def uniform(*columns: Column) -> Column:
    """A number in [0, 1) that is fixed by the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def cumulative_poisson(rate: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events at a mean of ``rate``, until the rest is below double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.ln(rate) - F.ln(k)
        total = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(state["sums"], F.array(total)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["sums"])


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    size: float = 1.0,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with documents repeated or left out so that sources reach target shares, in random order.

    ``weights`` names each source's share of the mixed text; they need not add up to
    one, and sources that it doesn't name are left out. Without it all sources, the
    null one too, get the same share. The mix has ``size`` times the text of ``docs``.

    A source's rate is its share of the target over what it has, in characters and
    one more per document. Each document is repeated a Poisson number of times with
    that mean, drawn by a hash of ``seed``, id and text: the same call gives the same
    mix, also after a lost executor, and rows that repeat both id and text repeat
    alike. A tiny source with a large share has a high rate; its documents are drawn
    in parts, so the work grows with the copies made. The shuffle sends every copy to a random place. Columns stay as they are.
    """
    length = F.coalesce(F.length(text_col), F.lit(0)) + 1
    sources = Workspace(docs.sparkSession, "mixing").save(
        docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(length).cast("double").alias("has")), "sources")
    if weights is None:
        weight = F.lit(1.0)
    else:
        weight = F.coalesce(*(F.when(F.col("source") == k, float(w)) for k, w in weights.items()), F.lit(0.0))
    totals = sources.agg(F.sum("has"), F.sum(weight)).first()
    target, weights_sum = (x or 1.0 for x in totals)
    rate = weight / weights_sum * size * target / F.col("has")
    parts = F.ceil(rate / RATE_AT_ONCE)
    rates = sources.where(weight > 0).select("source", parts.alias("parts"), cumulative_poisson(rate / parts).alias("sums"))

    drawn = docs.select(
        F.struct("*").alias("doc"), F.col(source_col).alias("of"), F.xxhash64(F.lit(seed), id_col, text_col).alias("row"))
    drawn = drawn.join(rates, F.col("of").eqNullSafe(F.col("source")))
    drawn = drawn.select("doc", "row", "sums", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("parts"))).alias("part"))
    copies = F.size(F.filter("sums", lambda p: p <= uniform(F.col("row"), F.col("part"))))
    return (
        drawn.select("doc", "row", "part", copies.alias("copies")).where(F.col("copies") > 0)
        .select("doc", "row", "part", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("doc", F.xxhash64("row", "part", "copy").alias("place"))
        .repartition("place").sortWithinPartitions("place").select("doc.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source has the same share of the text, in random order."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
