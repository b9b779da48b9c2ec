"""Importance resampling: a random share of the documents whose words look like those of a target corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.llm.storage import Workspace
from ripple.session import table_path

#: For each byte, what it counts as: A-Z become lower case, other ASCII characters that are no letter or digit a space.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
#: Gains and random terms are whole thousandths.
UNITS = 1000
#: The place of a row without an id among equal scores: the last.
NO_ID = (1 << 63) - 1


class Key(NamedTuple):
    """A document's place in the drawing: high scores first, then small ids."""

    score: int
    id: int


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


def feature_hashes(words: list[bytes], longest: int) -> np.ndarray:
    """CRC-32 of every run of 1 to ``longest`` words, joined by spaces; a run's checksum continues that of the shorter one."""
    spaced, found, hashes = [b" " + w for w in words], [], list(map(crc32, words))
    for n in range(1, longest + 1):
        found += hashes
        hashes = list(map(crc32, spaced[n:], hashes))
    return np.array(found, np.int64)


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """Features in each bucket over all rows; each task sums its own, so the driver receives ``buckets`` numbers."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, feature_hashes(split_words(text.as_py()), longest) % buckets, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    summed = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(counts, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in summed.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a document's weight: how much likelier it is in the target."""
    all_raw, all_target = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    return np.array([math.floor(UNITS * math.log((t + 1) * all_raw / ((s + 1) * all_target))) for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, longest: int) -> DataFrame:
    """``(id, n_words, n_features, weight)`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = split_words(text.as_py())
                hashes = feature_hashes(words, longest)
                found.append((len(words), len(hashes), int(gains[hashes % len(gains)].sum())))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, columns)], ["id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        weights, "id long, n_words long, n_features long, weight long")


def random_term(id_col: Column, seed: int) -> Column:
    """A Gumbel-distributed number fixed by the id; adding it turns the highest scores into a weighted random draw."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-UNITS * F.log(-F.log(uniform)))


def before(key: Key, or_equal: bool = False) -> Column:
    """Whether a row of ``(score, id)`` comes before ``key``."""
    score, own = F.col("score"), F.col("id")
    return (score > key.score) | ((score == key.score) & (own <= key.id if or_equal else own < key.id))


def weighted_median(medians: list[tuple[Key, int]]) -> Key:
    """The key at which half of the weight is reached, best keys first."""
    ordered = sorted(medians, key=lambda m: (-m[0].score, m[0].id))
    half, reached = sum(n for _, n in ordered) / 2, 0
    for key, n in ordered:
        reached += n
        if reached >= half:
            return key
    raise ValueError("no keys are left")


def find_cutoff(keys: DataFrame, count: int) -> Key:
    """The ``count``-th key of ``keys(score, id)``, found without sorting them.

    In each round every partition reports the median of its remaining keys on either
    side of the last pivot, and how many they are. The next pivot is the median of the
    medians on the side that holds the cutoff, weighted by those numbers; at least a
    quarter of that side's keys lie before it and a quarter behind it, so each round
    discards such a share. The driver receives two rows for each partition.
    """

    def medians(pivot: Key | None):
        def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [(b["score"].to_numpy(), b["id"].to_numpy()) for b in batches]
            score, own = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*held) if held else ((), ())))
            side = np.ones(len(score), np.int64)
            if pivot:
                first = (score > pivot.score) | ((score == pivot.score) & (own < pivot.id))
                side = np.where(first, -1, np.where((score == pivot.score) & (own == pivot.id), 0, 1))
            rows = []
            for s in (-1, 0, 1):
                at = np.flatnonzero(side == s)
                if len(at):
                    middle = at[np.lexsort((own[at], -score[at]))[(len(at) - 1) // 2]]
                    rows.append((s, len(at), int(score[middle]), int(own[middle])))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4, ["side", "n", "score", "id"])
        return of_partition

    pivot, passed, left = None, 0, keys.select("score", "id")
    while True:
        rows = left.mapInArrow(medians(pivot), "side long, n long, score long, id long").collect()
        n = {s: sum(r.n for r in rows if r.side == s) for s in (-1, 0, 1)}
        if pivot and passed + n[-1] < count <= passed + n[-1] + n[0]:
            return pivot
        side = -1 if count <= passed + n[-1] else 1
        if pivot:
            left = left.where(before(pivot) if side < 0 else ~before(pivot, or_equal=True))
            passed += 0 if side < 0 else n[-1] + n[0]
        pivot = weighted_median([(Key(r.score, r.id), r.n) for r in rows if r.side == side])


def number_sorted(rows: DataFrame, order: list[Column], work: Workspace, name: str) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in ``order``; sorted in ranges, whose sizes alone are added up in one place."""
    place = F.monotonically_increasing_id()
    placed = work.save(rows.orderBy(*order).select("*", F.shiftright(place, 33).alias("range"), place.bitwiseAND((1 << 33) - 1).alias("place")), name)
    sizes = placed.groupBy("range").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return placed.join(offsets, "range").withColumn("rank", F.col("offset") + F.col("place") + 1).select(*rows.columns, "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    buckets: int = 10_000,
    longest: int = 3,
) -> DataFrame:
    """Draws ``percent`` of the documents with ``min_words`` or more, likelier the more they resemble ``target``.

    Returns ``(id_col, n_features, weight, score, rank)`` of every document; ``rank``
    counts the drawn ones from 1, best first, and is null for all others.

    Features are runs of 1 to ``longest`` words, hashed into ``buckets``. A document's
    weight is the logarithm of how much likelier its features are in ``target`` than
    in ``docs``; its score adds a random term that its id and ``seed`` fix, so the
    highest scores are a draw without replacement in proportion to the weights.
    Equal scores go to the smaller id.

    Null and empty texts have no features, weight 0 and are never drawn, unless
    ``min_words`` is 0. Repeated rows count each time and have equal scores. Ids are
    integers; a null id comes last. Other columns are ignored, and an empty target
    weighs every bucket by its rareness in ``docs`` alone.
    """
    work = Workspace(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_text_col, buckets, longest))
    weighed = weigh(docs, gains, id_col, text_col, longest)
    scored = work.save(weighed.withColumn("score", F.col("weight") + random_term(F.col("id"), seed)), "scored")

    eligible = F.col("n_words") >= min_words
    keys = scored.where(eligible).select("score", F.coalesce("id", F.lit(NO_ID)).alias("id"))
    count = percent * keys.count() // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not count:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    named = scored.withColumn("own_id", F.col("id")).withColumn("id", F.coalesce("id", F.lit(NO_ID)))
    drawn = eligible & before(find_cutoff(keys, count), or_equal=True)
    ranked = number_sorted(named.where(drawn), [F.col("score").desc(), F.col("id")], work, "drawn")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    everyone = ranked.unionByName(named.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
    return everyone.drop("id").withColumnRenamed("own_id", "id").select(*columns, "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document, and the twentieth of them drawn towards the benchmark texts."""
    return resample(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
