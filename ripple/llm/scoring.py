"""Language-model scores of texts by a hidden Markov model over words, trained on the whole corpus."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ripple.llm.language import remainder
from ripple.llm.storage import Workspace
from ripple.session import table_path

END = b""
#: Tokens of a block of documents that share one dictionary; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 20


class Model(NamedTuple):
    """``start`` and ``change`` are state probabilities, ``emit`` those of word classes by state (classes by states)."""

    start: np.ndarray
    change: np.ndarray
    emit: np.ndarray


def block_rows(docs: DataFrame, taught: Column, id_col: str, text_col: str, classes: int) -> DataFrame:
    """Documents in blocks, each with a dictionary of its words.

    Columns: ``block``; ``ids``, ``taught`` and ``lengths`` of the documents; ``codes``,
    the place of each token in ``words``; and for each word its class and ``seen``,
    how often the texts to learn from hold it in this block.
    """
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    schema = (f"block binary, ids array<{docs.schema[id_col].dataType.simpleString()}>, taught binary, lengths binary, "
              "codes binary, words array<binary>, classes binary, seen array<bigint>")

    def block(ids: list, taught: list[bool], codes: list[np.ndarray], known: dict[bytes, int]) -> pa.RecordBatch:
        lengths, flat = np.array(list(map(len, codes)), np.int32), np.concatenate(codes)
        seen = np.bincount(flat[np.repeat(taught, lengths)], minlength=len(known))
        kind = np.fromiter((zlib.crc32(w) % classes for w in known), np.int32, len(known))
        name = hashlib.blake2b(b" ".join(known) + flat.tobytes() + lengths.tobytes(), digest_size=16).digest()
        values = [name, ids, np.array(taught, bool).tobytes(), lengths.tobytes(), flat.tobytes(), list(known), kind.tobytes(), seen]
        types = [pa.binary(), pa.list_(id_type), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.binary(), pa.list_(pa.int64())]
        names = ["block", "ids", "taught", "lengths", "codes", "words", "classes", "seen"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, taught, codes, known, size = [], [], [], {}, 0
        for batch in source:
            for doc, learn, text in zip(*(batch[c].to_pylist() for c in ("id", "taught", "text"))):
                words = (text or b"").lower().split()
                words.append(END)
                if ids and size + len(words) > BLOCK_TOKENS:
                    yield block(ids, taught, codes, known)
                    ids, taught, codes, known, size = [], [], [], {}, 0
                for word in words:
                    if word not in known:
                        known[word] = len(known)
                ids.append(doc)
                taught.append(learn)
                codes.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                size += len(words)
        if ids:
            yield block(ids, taught, codes, known)

    rows = docs.select(F.col(id_col).alias("id"), taught.alias("taught"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(batches, schema)


def expected_counts(model: Model, tokens: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, changes and emissions over texts of word classes, laid end to end.

    Texts are cut into windows of ``window`` tokens, each with its own forward and backward pass.
    """
    ends = np.cumsum(lengths)
    starts = np.concatenate([np.arange(e - n, e, window) for e, n in zip(ends, lengths)])
    size = np.minimum(window, np.repeat(ends, -(-lengths // window)) - starts)
    order = np.argsort(-size, kind="stable")
    starts, size = starts[order], size[order]
    live = np.searchsorted(-size, -np.arange(size[0]), side="left")  # windows longer than t

    states = len(model.start)
    forward, scales, emitted = [], [], []
    now = np.broadcast_to(model.start, (len(starts), states))
    for t, n in enumerate(live):
        emit = model.emit[tokens[starts[:n] + t]]
        now = (now[:n] if t == 0 else now[:n] @ model.change) * emit
        scale = now.sum(axis=1, keepdims=True)
        now = now / scale
        forward.append(now)
        scales.append(scale)
        emitted.append(emit)

    change, counts = np.zeros((states, states)), np.zeros_like(model.emit, dtype=np.float64)
    places, shares = [], []
    later = np.ones((0, states))
    for t in range(len(live) - 1, -1, -1):
        n = live[t]
        backward = np.ones((n, states), forward[t].dtype)
        if len(later):
            change += forward[t][:len(later)].T @ later * model.change
            backward[:len(later)] = later @ model.change.T
        places.append(tokens[starts[:n] + t])
        shares.append(forward[t] * backward)
        later = emitted[t] * backward / scales[t]
    place, share = np.concatenate(places), np.concatenate(shares)
    for s in range(states):
        counts[:, s] = np.bincount(place, share[:, s], minlength=len(counts))
    return shares[-1].sum(axis=0), change, counts


def train(blocks: DataFrame, frequency: np.ndarray, states: int, turns: int, window: int, seed: int) -> Model:
    """Baum-Welch over every text to learn from.

    Tasks add up the expected counts of their blocks and Spark adds up those of the
    tasks; the driver gets one row for each word class and state, however large the
    corpus. ``frequency`` is the share of each class, to which rare classes are drawn.
    """
    spark, classes = blocks.sparkSession, len(frequency)
    noise = np.random.default_rng(seed).lognormal(0, 1, (classes, states)) * frequency[:, None]
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.02 / states) + 0.98 * np.eye(states), noise / noise.sum(axis=0))
    columns = [f"s{i}" for i in range(states)]
    learned = blocks.select("taught", "lengths", "codes", "classes")

    for _ in range(turns):
        shared = spark.sparkContext.broadcast(Model(*(m.astype(np.float32) for m in model)))

        def counted(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            total = None
            for frame in frames:
                for row in frame.itertuples():
                    taught, lengths = np.frombuffer(row.taught, bool), np.frombuffer(row.lengths, np.int32)
                    if taught.any():
                        tokens = np.frombuffer(row.classes, np.int32)[np.frombuffer(row.codes, np.int32)[np.repeat(taught, lengths)]]
                        found = np.vstack(expected_counts(shared.value, tokens, lengths[taught], window))
                        total = found if total is None else total + found
            if total is not None:
                yield pd.DataFrame(total, columns=columns).rename_axis("place").reset_index()

        summed = (learned.mapInPandas(counted, "place long, " + ", ".join(f"{c} double" for c in columns))
                  .groupBy("place").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
        shared.unpersist()
        if summed.empty:
            break
        total = summed.sort_values("place")[columns].to_numpy()
        start, change, emit = total[0] + 1, total[1:states + 1] + 1, total[states + 1:] + frequency[:, None] * classes / 16
        model = Model(start / start.sum(), change / change.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def likelihoods(model: Model, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of each text's word classes, by the scaled forward recursion over the whole text."""
    order = np.argsort(-lengths, kind="stable")
    starts, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    total = np.zeros(len(lengths))
    now = np.broadcast_to(model.start, (len(lengths), len(model.start)))
    live = len(lengths)
    for t in range(size[0]):
        while size[live - 1] <= t:
            live -= 1
        now = (now[:live] if t == 0 else now[:live] @ model.change) * model.emit[tokens[starts[:live] + t]]
        scale = now.sum(axis=1)
        total[:live] += np.log10(scale)
        now = now / scale[:, None]
    found = np.empty(len(lengths))
    found[order] = total
    return found


def score_texts(
    docs: DataFrame,
    taught: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    states: int = 8,
    classes: int = 1 << 14,
    turns: int = 6,
    window: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Score of every text: ``id_col, taught, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the words of the text, A-Z in lower case, and one end. The model learns
    from the rows where ``taught`` holds. ``base_score`` is the log10 probability under
    the smoothed frequencies of single words; ``score`` that of a hidden Markov model:
    states emit word classes, and a class emits its words by their frequencies. A word
    that was never seen has the probability of half an occurrence in its class.

    Words are counted over the whole corpus. Documents are kept in blocks with a
    dictionary each, so the counts are looked up once for each word of a block rather
    than each occurrence. Null texts count as empty and have the end alone; repeated
    rows are scored, and learned from, as often as they come.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "scoring")
    blocks = work.save(block_rows(docs, taught, id_col, text_col, classes), "blocks", maxRecordsPerFile="8", compression="zstd")

    seen = blocks.select(F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("seen").alias("n"))))
    counts = work.save(seen.where(F.col("n") > 0).groupBy("word").agg(F.sum("n").alias("n")), "counts")
    by_class = counts.groupBy((F.crc32("word") % classes).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    occurrences, different = np.zeros(classes), np.zeros(classes)
    occurrences[by_class["class"]], different[by_class["class"]] = by_class["n"], by_class["words"]
    tokens, words = int(occurrences.sum()), int(different.sum())
    frequency = (occurrences + 0.5) / (tokens + 0.5 * classes)
    model = train(blocks, frequency, states, turns, window, seed)
    shared = spark.sparkContext.broadcast((model, occurrences + 0.5 * (different + 1)))

    found = (blocks.select("block", F.posexplode("words").alias("at", "word")).join(counts, "word")
             .groupBy("block").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n")))

    def scored(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, in_class = shared.value
        for batch in frames:
            for i in range(batch.num_rows):
                row = {c: batch[c][i] for c in batch.schema.names}
                lengths, codes, kind = (np.frombuffer(row[c].as_py(), np.int32) for c in ("lengths", "codes", "classes"))
                known = np.zeros(len(kind))
                if row["at"].is_valid:
                    known[row["at"].values.to_numpy()] = row["n"].values.to_numpy()
                firsts = np.cumsum(lengths) - lengths
                each = lambda value: np.add.reduceat(value[codes], firsts)
                base = each(np.log10((known + 0.5) / (tokens + 0.5 * (words + 1))))
                score = likelihoods(model, kind[codes], lengths) + each(np.log10((known + 0.5) / in_class[kind]))
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].values, pa.array(np.frombuffer(row["taught"].as_py(), bool)), pa.array(lengths.astype(np.int64)),
                     pa.array(each((known > 0).astype(np.int64))), pa.array(np.full(len(lengths), tokens)), pa.array(base), pa.array(score)],
                    ["id", "taught", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    joined = blocks.select("block", "ids", "taught", "lengths", "codes", "classes").join(found, "block", "left")
    kind = docs.schema[id_col].dataType.simpleString()
    scores = joined.mapInArrow(scored, f"id {kind}, taught boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scores.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document, by a model learned from four fifths of them."""
    scores = score_texts(spark.read.parquet(table_path(data_dir, "documents")), taught=remainder(F.col("doc_id"), 5) != 1)
    return scores.select("doc_id", (~F.col("taught")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
