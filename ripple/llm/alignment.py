"""Which tokens of one tokenizer correspond to which of another, over a whole corpus."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ripple.llm.storage import Workspace
from ripple.session import table_path

#: Bytes of text whose tokens are aligned at once; a longer text is aligned alone.
BYTES_AT_ONCE = 1 << 22
#: Documents whose words are held at once.
DOCUMENTS_AT_ONCE = 256
#: Words after which a Python worker forgets their tokens.
REMEMBERED_WORDS = 200_000
#: A single space, at which both tokenizers begin a new token; no token of theirs has one further in.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Distinct token pairs that one task of the corpus-wide count gets on average.
PAIRS_PER_RANGE = 1 << 20


def byte_of_symbol() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the rest follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE tokenizer; texts get a leading space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        symbols = byte_of_symbol()
        self.bytes = [bytes(symbols[c] for c in self.tokenizer.id_to_token(i) if c in symbols) for i in range(self.tokenizer.get_vocab_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class PieceTokens:
    """A piece tokenizer with byte fallback, which puts the leading space itself."""

    def __init__(self, path: str):
        self.tokenizer = SentencePieceProcessor(model_file=path)
        ids = range(self.tokenizer.get_piece_size())
        piece = self.tokenizer.id_to_piece
        self.bytes = [bytes([int(piece(i)[1:-1], 16)]) if self.tokenizer.is_byte(i) else piece(i).replace("▁", " ").encode() for i in ids]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


class Tokenizers:
    """Two tokenizers and the tokens of the words met so far.

    ``written`` says how tokens appear in a list of groups: entries ``2 * id`` and
    ``2 * id + 1`` are a token of the first vocabulary inside and at the end of its group;
    those of the second follow.
    """

    def __init__(self, byte_file: str, piece_file: str):
        self.both = ByteTokens(byte_file), PieceTokens(piece_file)
        self.written = [f"{i}{mark}" for tokens, marks in zip(self.both, (",|", ",;")) for i in range(len(tokens.bytes)) for mark in marks]
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.changed: set[str] = set()

    def learn(self, words: set[str]) -> None:
        """Encodes words not met before; ``changed`` are those that a tokenizer does not give back."""
        if len(self.known[0]) > REMEMBERED_WORDS:
            self.known, self.changed = ({}, {}), set()
        new = list(words.difference(self.known[0]))
        for tokens, known in zip(self.both, self.known):
            for word, ids in zip(new, tokens.encode(new)):
                known[word] = array("i", ids).tobytes()
                if b"".join(map(tokens.bytes.__getitem__, ids)) != b" " + word.encode():
                    self.changed.add(word)

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For either tokenizer, the number of tokens of each text and the ids of all; none for texts that one of them changes."""
        found: tuple[list[bytes], list[bytes]] = [], []
        for at in range(0, len(texts), DOCUMENTS_AT_ONCE):
            split = [BETWEEN_WORDS.split(t) if t else [] for t in texts[at:at + DOCUMENTS_AT_ONCE]]
            self.learn(set().union(*split))
            for words in split:
                kept = words if self.changed.isdisjoint(words) else []
                for ids, known in zip(found, self.known):
                    ids.append(b"".join(map(known.__getitem__, kept)))
        return [(np.array([len(x) // 4 for x in ids], np.int64), np.frombuffer(b"".join(ids), np.int32).astype(np.int64)) for ids in found]


@lru_cache(maxsize=1)
def load(files: tuple[str, str]) -> Tokenizers:
    """The tokenizers of a Python worker, from files sent to every task."""
    return Tokenizers(*map(SparkFiles.get, files))


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(i, j)`` of tokens that end at the same byte of the same document.

    ``ends`` are byte offsets in their document, all documents in a row; ``sizes`` are
    their numbers of tokens. Every document has a pointer into either side. In each step
    all documents move at once: the pointer whose token ends first, or both where the
    ends meet, which is a link and a cut. Finished documents leave the vectors.
    """
    stop_a = np.cumsum(sizes_a)
    open_docs = np.flatnonzero((sizes_a > 0) & (sizes_b > 0))
    i, j, stop = (stop_a - sizes_a)[open_docs], (np.cumsum(sizes_b) - sizes_b)[open_docs], stop_a[open_docs]
    partner = np.full(len(ends_a), -1, np.int64)
    while len(i):
        a, b = ends_a[i], ends_b[j]
        met = a == b
        partner[i[met]] = j[met]
        i, j = i + (a <= b), j + (b <= a)
        running = i < stop
        if not running.all():
            i, j, stop = i[running], j[running], stop[running]
    linked = np.flatnonzero(partner >= 0)
    return linked, partner[linked]


def group_places(sizes: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n_a: int, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each token stands if groups follow one another, in each the tokens of A before those of B."""
    groups = np.arange(len(last_a))
    of_a = np.repeat(groups, np.diff(last_a, prepend=-1))
    of_b = np.repeat(groups, np.diff(last_b, prepend=-1))
    earlier_b = np.concatenate([[0], last_b[:-1] + 1]) if len(last_b) else last_b
    return np.arange(n_a) + earlier_b[of_a], np.arange(n_b) + last_a[of_b] + 1


def align_texts(texts: list[str | None], files: tuple[str, str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
    """``(n_a, n_b, n_groups, groups, pairs)`` of each text; a pair is ``id_b << 32 | id_a``."""
    tokenizers = load(files)
    sizes, flat, ends = [], [], []
    for tokens, (n, ids) in zip(tokenizers.both, tokenizers.encode(texts)):
        total = np.concatenate([[0], np.cumsum(np.fromiter(map(len, tokens.bytes), np.int64)[ids])])
        sizes.append(n)
        flat.append(ids)
        ends.append(total[1:] - np.repeat(total[np.cumsum(n) - n], n))
    last_a, last_b = common_ends(*ends, *sizes)
    (a, b), (n_a, n_b) = flat, sizes
    places = group_places(n_a, last_a, last_b, len(a), len(b))
    codes = np.empty(len(a) + len(b), np.int64)
    for place, of, last, start in ((places[0], a, last_a, 0), (places[1], b, last_b, 2 * len(tokenizers.both[0].bytes))):
        ended = np.zeros(len(of), np.int64)
        ended[last] = 1
        codes[place] = start + 2 * of + ended
    pairs = b[last_b] << 32 | a[last_a]
    text_ends, link_ends = np.cumsum(n_a + n_b), np.searchsorted(last_a, np.cumsum(n_a))
    text_at = link_at = 0
    for x, y, text_end, link_end in zip(n_a.tolist(), n_b.tolist(), text_ends.tolist(), link_ends.tolist()):
        groups = "".join(map(tokenizers.written.__getitem__, codes[text_at:text_end].tolist()))[:-1]
        yield x, y, link_end - link_at, groups, pairs[link_at:link_end]
        text_at, link_at = text_end, link_end


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", keep_groups: bool = True) -> DataFrame:
    """Token groups of every document under two tokenizers.

    Columns: ``id_col``; ``n_a`` and ``n_b``, its tokens; ``n_groups``; ``groups``, the
    token ids between bytes at which tokens of both end, as ``a1,a2|b1;a3|b2``, or only
    its SHA-256 without ``keep_groups``; ``pairs``, the two tokens that end each group as
    little-endian 64-bit ``b << 32 | a``; and ``block``, which numbers the documents that
    were aligned together.

    Null and empty texts, and texts that a tokenizer does not give back byte by byte,
    have no tokens and an empty ``groups``. Repeated rows are aligned each; other
    columns are ignored. The tokenizer files are read where the session runs and sent to
    the tasks.
    """
    for path in (byte_file, piece_file):
        docs.sparkSession.sparkContext.addFile(path)
    files = os.path.basename(byte_file), os.path.basename(piece_file)
    names = ["id", "block", "n_a", "n_b", "n_groups", "groups", "pairs"]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in source:
            size = np.cumsum(batch["size"].to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
            for at, n in zip(*np.unique(size, return_index=True, return_counts=True)[1:]):
                part = batch.slice(at, n)
                rows = [(block, *found[:3], found[3] if keep_groups or not found[3] else hashlib.sha256(found[3].encode()).hexdigest(), found[4].tobytes())
                        for found in align_texts(part["text"].to_pylist(), files)]
                types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([part["id"], *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)
                block += 1

    kind = docs.schema[id_col].dataType.simpleString()
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), size.alias("size")).mapInArrow(
        batches, f"id {kind}, block long, n_a long, n_b long, n_groups long, groups string, pairs binary")
    return found.withColumnRenamed("id", id_col)


def numbers(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.int64) for x in column]


def pair_counts(aligned: DataFrame, ranges: int) -> DataFrame:
    """For each block of documents, its distinct pairs with their corpus-wide count, negative unless it is the highest of their B token.

    Blocks send every distinct pair once, to the range of its B token, so that even a
    pair found in every document makes one entry for each block.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for block in np.unique(blocks):
                own = batch.filter(pa.array(blocks == block))
                pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *numbers(own["pairs"])]), return_counts=True)
                part = (pairs >> 32) % ranges
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order])) + 1
                sent = [(int(block), int(part[at[0]]), pairs[at].tobytes(), n[at].astype(np.int64).tobytes()) for at in np.split(order, cuts) if len(at)]
                if sent:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*sent))), ["block", "range", "pairs", "counts"])

    def totals(table: pa.Table) -> pa.Table:
        sent = numbers(table["pairs"])
        pairs, at = np.unique(np.concatenate(sent), return_inverse=True)
        count = np.zeros(len(pairs), np.int64)
        np.add.at(count, at, np.concatenate(numbers(table["counts"])))
        starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(count, starts), np.diff(starts, append=len(pairs)))
        answer = np.split(np.where(count == highest, count, -count)[at], np.cumsum([len(p) for p in sent])[:-1])
        return pa.table({"block": table["block"], "pairs": table["pairs"], "counts": pa.array([a.tobytes() for a in answer], pa.binary())})

    sent = aligned.select("block", "pairs").mapInArrow(distinct, "block long, range long, pairs binary, counts binary")
    return sent.groupBy("range").applyInArrow(totals, "block long, pairs binary, counts binary")


def count_links(aligned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``aligned`` with ``n_best``, its links whose count is the highest of their B token, and ``count_sum`` over all its links.

    A pair's count is how many links of the whole corpus hold it. ``pairs`` is dropped.
    """
    total = aligned.agg(F.sum("n_groups")).first()[0] or 0
    counted = pair_counts(aligned, 1 + total // PAIRS_PER_RANGE)
    names = [c for c in aligned.columns if c not in ("block", "pairs")]

    def look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
        links, sizes = numbers(docs["pairs"]), np.array([len(p) // 8 for p in docs["pairs"].to_pylist()], np.int64)
        pairs, count = (np.concatenate([np.zeros(0, np.int64), *numbers(counts[c])]) for c in ("pairs", "counts"))
        order = np.argsort(pairs)
        found = count[order][np.searchsorted(pairs[order], np.concatenate([np.zeros(0, np.int64), *links]))]
        ends = np.cumsum(sizes)
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (found > 0, np.abs(found))]
        return docs.select(names).append_column("n_best", pa.array(sums[0][ends] - sums[0][ends - sizes])).append_column(
            "count_sum", pa.array(sums[1][ends] - sums[1][ends - sizes]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in names)
    return aligned.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(look_up, f"{schema}, n_best long, count_sum long")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document.

    The vocabularies are those in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align(
        spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), keep_groups=False)
    counted = count_links(Workspace(spark, "alignment").save(aligned, "aligned", compression="zstd"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
