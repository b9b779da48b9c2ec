"""Removal of repeated and nearly repeated lines across a corpus.

Spark finds, joins and groups the lines; their shingles are hashed in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.text import WHITESPACE_CHARS
from ripple.llm.components import link_groups
from ripple.llm.storage import Workspace
from ripple.session import table_path

#: A shingle is ten characters long and one begins at every character that nine more
#: follow, in any script. A shorter line is a single shingle.
SHINGLE = 10
#: Shingle hashes have 44 bits, so that a batch is sorted by line and hash as one 64-bit number.
HASH_BITS = 44
#: Characters (or hashes) and lines handled at once; arrays of this size stay in a core's cache.
CHUNK, CHUNK_LINES = 1 << 16, 1 << 19
#: Bits of a line's bitmap, as words of 64.
BITMAP_WORDS = 16
#: Far less than one shingle; keeps pairs exactly at the threshold from being lost to rounding.
ROUNDING = 1e-6
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers with every bit depending on all of the old ones."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chunks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``CHUNK`` items each, by the rows' bounds among them."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + CHUNK, "right")) - 1
        last = min(max(last, first + 1), first + CHUNK_LINES, len(bounds) - 1)
        yield first, last
        first = last


def characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number above 0 for each character of UTF-8 ``data``, and the rows' bounds among them."""
    begins = (data & 0xC0) != 0x80
    if begins.all():
        return data.astype(np.uint64) + np.uint64(1), bounds
    starts = np.flatnonzero(begins)
    codes, lengths = data[starts].astype(np.uint64), np.diff(starts, append=len(data))
    for more in (1, 2, 3):
        longer = np.flatnonzero(lengths > more)
        codes[longer] = codes[longer] * np.uint64(256) + data[starts[longer] + more]
    return codes + np.uint64(1), np.searchsorted(starts, bounds)


def window_sums(codes: np.ndarray) -> np.ndarray:
    """For each ``SHINGLE`` numbers in a row, their polynomial in ``FACTOR``, from sums over 1, 2, 4, ... of them."""
    power = lambda n: np.uint64(pow(int(FACTOR), n, 1 << 64))
    width, block, done, sums = 1, codes, 0, np.zeros(len(codes) + 1, np.uint64)
    while True:
        if SHINGLE & width:
            sums, done = block[:len(sums) - width] * power(done) + sums[width:], done + width
        if done == SHINGLE:
            return sums
        block, width = block[:-width] * power(width) + block[width:], 2 * width


def line_shingles(lines: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Per chunk of lines: sorted distinct numbers made of a line's place there and a shingle's hash; and how many lines."""
    lines = lines.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)
    for first, last in chunks(bounds):
        codes, ends = characters(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        size, power = len(codes), FACTOR
        codes = np.concatenate([codes, np.zeros(SHINGLE, np.uint64)])
        sums = window_sums(codes)[:size]
        lengths = np.diff(ends)
        row = np.repeat(np.arange(last - first), lengths)
        whole = np.arange(size) + SHINGLE <= ends[1:][row]
        short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE))
        at, own = ends[short], np.zeros(len(short), np.uint64)
        for i in range(SHINGLE):
            own = own * power + np.where(i < lengths[short], codes[at + i], np.uint64(0))
        sums[at], whole[at] = own, True
        hashes = mixed(sums[whole]) >> np.uint64(64 - HASH_BITS)
        found = np.sort((row[whole].astype(np.uint64) << np.uint64(HASH_BITS)) | hashes)
        yield found[np.diff(found, prepend=~found[:1]) != 0], last - first


def split_rows(found: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of ``line_shingles`` and how many each line has."""
    counts = np.bincount((found >> np.uint64(HASH_BITS)).astype(np.int64), minlength=rows)
    return found & np.uint64((1 << HASH_BITS) - 1), counts


def as_lists(values: list[np.ndarray], counts: list[np.ndarray]) -> pa.Array:
    """Rows of whole numbers, of the given sizes."""
    bounds = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
    joined = np.concatenate([np.zeros(0, np.uint64), *values])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(joined.view(np.int64)))


def per_chunk(hashes: pa.Array, work: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """``work`` on the hashes and bounds of some rows at a time: its numbers and how many belong to each row."""
    bounds, values = np.asarray(hashes.offsets), np.asarray(hashes.values).view(np.uint64)
    done = [work(values[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]) for first, last in chunks(bounds)]
    return as_lists([d[0] for d in done], [d[1] for d in done])


def hashes_of(lines: pa.Array) -> pa.Array:
    """Sorted distinct shingle hashes of lower-cased lines."""
    done = [split_rows(found, rows) for found, rows in line_shingles(lines)]
    return as_lists([d[0] for d in done], [d[1] for d in done])


def keys_of(hashes: pa.Array, band_bits: int, rows: int) -> pa.Array:
    """The band keys that ``band_keys`` describes."""
    def keys(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        part = (row << band_bits) | (values >> np.uint64(HASH_BITS - band_bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends, key, padded = bounds[1:][row[starts]], np.zeros(len(starts), np.uint64), np.append(values, np.zeros(rows, np.uint64))
        for i in range(rows):
            key = mixed(key * FACTOR + np.where(starts + i < ends, padded[starts + i] + np.uint64(1), np.uint64(0)))
        return key, np.bincount(row[starts], minlength=len(bounds) - 1)

    return per_chunk(hashes, keys)


def bitmaps_of(hashes: pa.Array) -> pa.Array:
    """The number of hashes, then ``BITMAP_WORDS`` words of bits; each hash flips one, so that large sets do not fill them.

    Sets that differ in n hashes differ in n bits at most.
    """
    def flipped(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes, width, words = np.diff(bounds), 64 * BITMAP_WORDS, []
        for at in range(0, len(sizes), 10_000):
            own, part = sizes[at:at + 10_000], values[bounds[at]:bounds[min(at + 10_000, len(sizes))]]
            place = np.repeat(np.arange(len(own)), own) * width + (part % np.uint64(width)).astype(np.int64)
            odd = (np.bincount(place, minlength=len(own) * width) & 1).astype(np.uint8)
            words.append(np.packbits(odd, bitorder="little").view(np.uint64).reshape(len(own), BITMAP_WORDS))
        return np.column_stack([sizes.astype(np.uint64), np.concatenate(words)]).ravel(), np.full(len(sizes), BITMAP_WORDS + 1)

    return per_chunk(hashes, flipped)


def common_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many distinct shingles the lower-cased lines of each pair share."""
    counts = [np.zeros(0, np.int64)]
    for at in range(0, len(left), 1000):
        sides = []
        for lines in (left[at:at + 1000], right[at:at + 1000]):
            before, found = 0, []
            for numbers, rows in line_shingles(lines):
                found.append(numbers + (np.uint64(before) << np.uint64(HASH_BITS)))
                before += rows
            sides.append(np.concatenate(found))
        both = np.sort(np.concatenate(sides))
        shared = both[1:][both[1:] == both[:-1]] >> np.uint64(HASH_BITS)
        counts.append(np.bincount(shared.astype(np.int64), minlength=before))
    return pa.array(np.concatenate(counts).astype(np.int32))


def shingle_hashes(line: Column) -> Column:
    """Sorted distinct hashes of the character shingles of a line, whatever its letters' case."""
    return F.arrow_udf(hashes_of, "array<bigint>")(F.lower(line))


def band_keys(hashes: Column, band_bits: int, rows: int) -> Column:
    """Band keys of sorted shingle hashes.

    The range of hashes is cut into ``2 ** band_bits`` parts. Where a part has
    hashes, the ``rows`` smallest from its start on are one band's MinHash values.
    """
    return F.arrow_udf(lambda found: keys_of(found, band_bits, rows), "array<bigint>")(hashes)


def replaced(frame: DataFrame, lines: list[str], name: str, kind: str, work: Callable[..., pa.Array]) -> DataFrame:
    """``frame`` with ``work`` of its columns ``lines`` in their place, as ``name``.

    Unlike a function in a ``select``, this never holds back the rows that wait for their results.
    """
    kept = [c for c in frame.columns if c not in lines]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), work(*map(batch.column, lines))], names=[*kept, name])

    return frame.mapInArrow(run, frame.select(*kept, F.lit(None).cast(kind).alias(name)).schema)


def deduplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    band_bits: int = 3,
    rows: int = 4,
) -> DataFrame:
    """``docs`` with each group of equal or similar lines kept once, in one document.

    Two lines are similar if the Jaccard similarity of their shingle sets is
    ``threshold`` or more; groups are the components of those links. MinHash bands
    find the pairs (a pair at 0.8 is found in 98 of 100 cases, or 94 if the lines have
    only 5 shingles; one at 0.9 in practically all). Bitmaps of the sets rule most others out inside the join, and
    what remains is verified on the whole sets. Of a group the
    first line in the document with the smallest id stays. Lines are told apart by 64-bit hashes.

    The order of the remaining lines and all other columns stay. Lines without a
    word are never removed, null texts stay null, and a document that loses every
    line stays with an empty text. Rows that repeat both id and text count as one
    document and keep the same lines.
    """
    work = Workspace(docs.sparkSession, "lines")
    text, row = F.col(text_col), F.xxhash64(F.col(id_col), F.col(text_col))
    rank = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), row.alias("row"))
    occurrences = (
        docs.select(row.alias("row"), rank.alias("rank"), F.split(text, "\n").alias("lines"))
        .select("row", "rank", F.posexplode("lines").alias("at", "line"))
        .where(F.ltrim("line", F.lit(WHITESPACE_CHARS)) != "").withColumn("line_id", F.xxhash64("line")))

    keyed = replaced(occurrences.select("line_id", "rank", F.lower("line").alias("line")), ["line"], "keys", "array<bigint>",
                     lambda lines: keys_of(hashes_of(lines), band_bits, rows))
    distinct = work.save(
        keyed.groupBy("line_id").agg(F.min("rank").alias("rank"), F.count("*").alias("copies"), F.first("keys").alias("keys")), "distinct")

    texts, bits = [], [f"bits_{i}" for i in range(BITMAP_WORDS)]

    def describe(members: DataFrame) -> DataFrame:
        members = work.save(members, "sharing")
        # Saved, so that Spark knows its size and moves the lines of the corpus only if it is large.
        wanted = work.save(distinct.select("line_id", "rank.row").join(members.select(F.col("id").alias("line_id")), "line_id", "left_semi"), "wanted")
        text = occurrences.join(wanted, ["line_id", "row"]).groupBy("line_id").agg(F.first("line").alias("line"))
        marked = replaced(text.withColumn("lower", F.lower("line")), ["lower"], "marks", "array<bigint>", lambda lines: bitmaps_of(hashes_of(lines)))
        marks = [F.get("marks", F.lit(i)).alias(name) for i, name in enumerate(["shingles", *bits])]
        texts.append(work.save(marked.select("line_id", "line", *marks), "texts"))
        return members.join(texts[0].drop("line").withColumnRenamed("line_id", "id"), "id")

    def close(a: DataFrame, b: DataFrame) -> Column:
        different = sum((F.bit_count(a[c].bitwiseXOR(b[c])) for c in bits), F.lit(0))
        return (1 + threshold) * different <= (1 - threshold) * (a["shingles"] + b["shingles"]) + ROUNDING

    def verify(pairs: DataFrame) -> DataFrame:
        # A line takes an eighth of the room of its hashes, so lines travel and are hashed where they meet.
        left, right = (texts[0].select(F.col("line_id").alias(c), F.col("line").alias(f"line_{c}"), F.col("shingles").alias(f"n_{c}")) for c in "ab")
        met = pairs.join(left, "a").join(right, "b").withColumns({f"line_{c}": F.lower(f"line_{c}") for c in "ab"})
        return (replaced(met, ["line_a", "line_b"], "common", "int", common_shingles)
                .where(F.col("common") + ROUNDING >= threshold * (F.col("n_a") + F.col("n_b") - F.col("common"))).select(*pairs.columns))

    found = link_groups(
        distinct.select(F.explode("keys").alias("key"), F.col("line_id").alias("id")), work, close, describe, verify)
    grouped = (distinct.drop("keys").join(found.withColumnRenamed("node", "line_id"), "line_id", "left")
               .withColumn("group", F.coalesce("parent", "line_id")))
    owners = grouped.groupBy("group").agg(F.min("rank").alias("rank"), F.sum("copies").alias("copies")).where(F.col("copies") > 1)
    repeated = work.save(grouped.select("line_id", "group").join(owners, "group").select("line_id", "group", F.col("rank.row").alias("owner")), "repeated")

    positions = F.array_sort(F.collect_list("at"))
    spare = (
        occurrences.select("line_id", "row", "at").join(repeated, "line_id")
        .groupBy("row", "group", (F.col("row") == F.col("owner")).alias("owned")).agg(positions.alias("at"))
        .select("row", F.when(F.col("owned"), F.slice("at", 2, F.size("at"))).otherwise(F.col("at")).alias("at"))
        .where(F.size("at") > 0).groupBy("row").agg(F.flatten(F.collect_list("at")).alias("spare")))
    spare = work.save(spare, "spare")

    lines = F.split(text, "\n")
    joined = docs.select(F.struct("*").alias("doc"), row.alias("row"), lines.alias("lines")).join(spare, "row", "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "spare")
    rest = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return joined.select(F.col("doc").withField(text_col, F.when(F.col("spare").isNull(), F.col("doc")[text_col]).otherwise(rest)).alias("doc")).select("doc.*")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, with lines that repeat anywhere in the corpus kept once."""
    return deduplicate_lines(spark.read.parquet(table_path(data_dir, "documents")))
