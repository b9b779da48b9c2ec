"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ripple.session import table_path

UNKNOWN = "und"
#: Characters whose n-grams are hashed at once; bounds the memory that a very long text takes.
CHARACTERS_AT_ONCE = 1 << 20


def ngram_buckets(codes: np.ndarray, sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """For each size, the bucket of the n-gram that begins at each code point but the last ones."""
    code = codes.astype(np.uint32)
    for n in sizes:
        value = np.full(max(0, len(code) - n + 1), n, np.uint32)
        for i in range(n):
            value = (value ^ code[i:len(code) - n + 1 + i]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
        yield value >> np.uint32(32 - bits)


def pieces(text: str, overlap: int) -> Iterator[np.ndarray]:
    """Code points of a text in lower case with white space collapsed, in pieces that share ``overlap`` of them."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), "<u4")
    for at in range(0, max(1, len(codes) - overlap), CHARACTERS_AT_ONCE):
        yield codes[at:at + CHARACTERS_AT_ONCE + overlap]


def train(docs: DataFrame, label_col: str = "lang", text_col: str = "text", sizes: tuple[int, ...] = (1, 2, 3), bits: int = 16) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix (buckets by languages), from every labelled row.

    Each task sums counts for its rows, and Spark adds them up. The driver receives
    ``2 ** bits`` counts for each language, whatever the size of the corpus.
    """

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            for label, text in zip(frame["label"], frame["text"]):
                own = total.setdefault(label, np.zeros(1 << bits, np.int64))
                for codes in pieces(text, max(sizes) - 1):
                    for buckets in ngram_buckets(codes, sizes, bits):
                        own += np.bincount(buckets, minlength=len(own))
        for label, own in total.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"label": label, "bucket": used, "n": own[used]})

    labelled = docs.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")).dropna()
    summed = labelled.mapInPandas(counts, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    labels = sorted(summed["label"].unique())
    matrix = np.full((1 << bits, len(labels)), 0.5)
    matrix[summed["bucket"], np.searchsorted(labels, summed["label"])] += summed["n"]
    return labels, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def identify(
    docs: DataFrame,
    labels: list[str],
    matrix: np.ndarray,
    keep: list[str],
    text_col: str = "text",
    sizes: tuple[int, ...] = (1, 2, 3),
    evidence: float = 50.0,
) -> DataFrame:
    """``(row, language, score)`` of every row of ``docs``, from its text alone; ``row`` holds the columns ``keep``.

    N-grams overlap and are far from independent, so the log-probabilities of a text
    are averaged and weighted as ``evidence`` independent n-grams at most; ``score``
    is the posterior probability from them. A null text, a text without a letter and
    every text of an untrained model get ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((labels, matrix))

    def predict(text: str | None) -> tuple[str, float]:
        labels, matrix = shared.value
        if not labels or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total, n = np.zeros(len(labels)), 0
        for codes in pieces(text, max(sizes) - 1):
            for buckets in ngram_buckets(codes, sizes, len(matrix).bit_length() - 1):
                total += matrix[buckets].sum(axis=0, dtype=np.float64)
                n += len(buckets)
        odds = total * min(1.0, evidence / n)
        odds = np.exp(odds - odds.max())
        return labels[int(odds.argmax())], float(odds.max() / odds.sum())

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = [predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["row", "language", "score"])

    kept = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    schema = StructType([kept.schema["row"], StructField("language", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(batches, schema)


def remainder(id_col: Column, by: int) -> Column:
    """A fixed split of rows by the checksum of their id; null ids fall into part 0."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % by, F.lit(0))


def languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, by a model learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model never saw. Rows without a label or
    a text teach nothing but are predicted like all others.
    """
    labels, matrix = train(docs.where(remainder(F.col("doc_id"), 4) != 2))
    found = identify(docs, labels, matrix, keep=["doc_id"])
    return found.select("row.doc_id", (remainder(F.col("row.doc_id"), 4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return languages(spark.read.parquet(table_path(data_dir, "documents")))
