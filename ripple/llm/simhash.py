"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.components import link_groups, unsigned_hex
from ripple.llm.storage import Workspace
from ripple.session import table_path

SEED = 42
#: Shingles whose bits are counted at once; bounds the memory that a very long text takes.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The 64-bit SimHash of a text, signed; zero for a text without words.

    ``bytes.lower`` and ``bytes.split`` touch only A-Z and ASCII white space.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)))) if len(words) > words_per_shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[at:at + SHINGLES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row of ``docs``."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = pa.array((fingerprint(t.as_py(), words_per_shingle) for t in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], found], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(batches, f"id {kind}, fingerprint bigint")


def block_keys(value: Column, max_distance: int) -> Column:
    """Keys of which two fingerprints share one if they differ in ``max_distance`` bits or fewer.

    The bits fall into ``max_distance + 2`` blocks, so two blocks are free of
    differences; a key holds the number and the bits of one pair of blocks.
    """
    edges = [round(64 * i / (max_distance + 2)) for i in range(max_distance + 3)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return F.array(*(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(signed(a | b)))) for i, (a, b) in enumerate(combinations(masks, 2))))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 3,
    max_distance: int = 3,
    pivots: int = 16,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` of every document.

    A fingerprint bit is set if it is set in over half of the hashes of the text's
    word shingles. Fingerprints that differ in ``max_distance`` bits or fewer are
    linked; ``component_id`` is the smallest id that links lead to.

    Documents with one fingerprint count as one point, so copies cost nothing. The
    distance of every point to ``pivots`` reference fingerprints is computed
    beforehand. Two points whose distances to any reference differ by more than
    ``max_distance`` cannot be linked and are discarded; the rest are verified bit
    by bit. Points are compared only where two blocks of their bits agree, which
    holds for every linked pair.

    Null, empty and blank texts have fingerprint zero and are linked like others.
    Repeated rows are returned as often as they come. A null id never becomes a
    component's id while another id is there. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.save(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    points = work.save(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "points")

    references = [int.from_bytes(xxhash.xxh64_digest(str(i), SEED), "big", signed=True) for i in range(pivots)]
    table = [f"to_{i}" for i in range(pivots)]
    distance = lambda a, b: F.bit_count(a.bitwiseXOR(b))

    found = link_groups(
        points.select(F.explode(block_keys(F.col("fingerprint"), max_distance)).alias("key"), F.col("fingerprint").alias("id")),
        work,
        describe=lambda frame: frame.withColumns({c: distance(F.col("id"), F.lit(r)).cast("byte") for c, r in zip(table, references)}),
        close=lambda a, b: reduce(and_, (F.abs(a[c] - b[c]) <= max_distance for c in table)) & (distance(a["id"], b["id"]) <= max_distance),
    )
    placed = points.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("parent", F.coalesce("parent", "fingerprint"))
    placed = work.save(placed, "point-parents")
    smallest = work.save(placed.groupBy("parent").agg(F.min("first_id").alias("component_id")), "components")
    classes = work.save(placed.join(smallest, "parent").select("fingerprint", "component_id"), "classes")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), unsigned_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    ``options`` are those of ``near_duplicates``. Null ids come last, and rows that
    repeat both id and text are one document.
    """
    row = F.xxhash64(id_col, text_col)
    rank = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), row.alias("row"))
    placed = Workspace(docs.sparkSession, "simhash").save(
        near_duplicates(docs.select(rank.alias("rank"), F.col(text_col).alias("text")), "rank", "text", **options)
        .groupBy("rank.row").agg(F.count("*").alias("rows"), F.min(F.col("rank") != F.col("component_id")).alias("spare")), "placed")
    spare = placed.where("spare").select("row")
    kept = docs.select(F.struct("*").alias("doc"), row.alias("row")).join(spare, "row", "left_anti")
    if not placed.where(~F.col("spare") & (F.col("rows") > 1)).isEmpty():
        kept = kept.dropDuplicates(["row"])
    return kept.select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
