"""Removal of passages that repeat word by word anywhere in a corpus."""

from __future__ import annotations

from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.session import table_path

#: Bytes of text in one block of documents, which a task holds at once.
BLOCK_BYTES = 1 << 22
#: Bytes of text behind the windows that one task compares across blocks.
RANGE_BYTES = 1 << 24
#: No level has shorter windows than this.
SHORTEST = 5
#: The place of a document without an id: the last.
NO_ID = (1 << 63) - 1
SENT = "range long, block long, keys binary, ids binary"
ANSWER = "block long, range long, found binary"


def mixed(value: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    for factor in (0xD6E8FEB86659FD93, 0xCF5AD432745937F1):
        value = (value ^ value >> np.uint64(32)) * np.uint64(factor)
    return value ^ value >> np.uint64(32)


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring parts, as one."""
    return mixed(first * np.uint64(0x9E3779B97F4A7C15) + second)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts, and its hash, taken eight bytes at a time."""
    padded = np.frombuffer(b" " + data + b" " * 8, np.uint8)
    blank = (padded == 0x20) | (padded >= 0x09) & (padded <= 0x0D)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eight_bytes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes, rows, at = sizes.astype(np.uint64), np.arange(len(sizes)), 0
    while len(rows):
        unused = np.maximum(0, 8 - (sizes[rows] - at)).astype(np.uint64) * np.uint64(8)
        hashes[rows] = joined(hashes[rows], eight_bytes[starts[rows] + at] << unused)
        at += 8
        rows = rows[sizes[rows] > at]
    return starts - 1, hashes


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; the last ones have none."""
    if length == 1:
        return words
    half = window_hashes(words, length // 2)
    whole = joined(half[:-(length // 2)], half[length // 2:])
    return joined(whole[:-1], words[length - 1:]) if length % 2 else whole


class Block(NamedTuple):
    """Some documents in order of their ids, and the hashes of their words in a row."""

    ids: pa.ChunkedArray
    texts: list[bytes]
    sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, docs: pa.Table) -> Block:
        docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
        texts = [t or b"" for t in docs["text"].cast(pa.binary()).to_pylist()]
        starts, words = word_hashes(b" ".join(texts))
        ends = np.cumsum([len(t) + 1 for t in texts])
        return cls(docs["id"], texts, np.diff(np.searchsorted(starts, ends), prepend=0), words)

    def fitting(self, length: int) -> np.ndarray:
        """Words from which ``length`` words follow in the same document."""
        left = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(len(self.words))
        return left >= length

    def distinct(self, open_windows: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Sorted distinct hashes of the open windows, where each occurs first, which of them each window has, and their numbers."""
        at = np.flatnonzero(open_windows)
        hashes, first, which, n = np.unique(window_hashes(self.words, length)[at] if len(at) else self.words[:0], return_index=True, return_inverse=True, return_counts=True)
        return hashes, at[first], which, n


def levels(min_words: int) -> list[int]:
    """Window lengths, each twice the one before, that end with ``min_words``."""
    lengths = [min_words]
    while lengths[0] % 2 == 0 and lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def compare_windows(sent: pa.Table) -> pa.Table:
    """For each key that a block sent to this range, whether an earlier block has it too, or any other one if no ids came along.

    Rows of a negative range are a block's message to itself and come back as they are.
    """
    if sent["range"][0].as_py() < 0:
        return pa.table([sent["block"], sent["range"], sent["keys"]], ["block", "range", "found"])
    ordered = sent["ids"].null_count == 0
    parts = [np.frombuffer(k, np.uint64 if ordered else np.uint32) for k in sent["keys"].to_pylist()]
    keys, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
    if ordered:
        ids = np.concatenate([np.frombuffer(i, np.int64) for i in sent["ids"].to_pylist()])
        order = np.lexsort((np.repeat(sent["block"].to_numpy(), np.diff(ends, prepend=0)), ids, keys))
    else:
        order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:]] = same
    if not ordered:
        found[order[:-1]] |= same
    answers = [np.packbits(f).tobytes() for f in np.split(found, ends[:-1])]
    return pa.table([sent["block"], sent["range"], pa.array(answers, pa.binary())], ["block", "range", "found"])


def remove_repeated_passages(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_removed, text)`` of every document, without passages that occur earlier.

    A window is ``min_words`` words in a row. Every word is removed that lies in a window
    whose words also occur in a document with a smaller id, or earlier in the same one;
    so the first occurrence of a passage stays whole. ``text`` has the other words, joined
    by single spaces.

    Windows of a few words are compared first. Only where two neighbouring ones both
    repeat are they extended to one of twice their length, and so on up to ``min_words``;
    where no candidate survives, nothing more is compared. Longer passages consist of such windows.

    Documents are dealt into blocks. A block sends each distinct window once, so a
    passage that every document holds does not gather in one task. Windows are told
    apart by 64-bit hashes.

    Null and empty texts have no words. Ids are integers; a null id comes last, and of
    rows with equal ids the one with the smaller text comes first. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks, range_bits, lengths = 1 + size // BLOCK_BYTES, (size // RANGE_BYTES).bit_length(), levels(min_words)
    own, text = F.col(id_col).cast("long"), F.col(text_col)
    dealt = docs.select(own.alias("id"), text.alias("text"), F.pmod(F.xxhash64(own, text), F.lit(blocks)).alias("block"))

    def send(number: int, block: Block, level: int, open_windows: np.ndarray) -> pa.Table:
        """The distinct windows by range of hashes; those of the last level whole and with the id of the first document."""
        hashes, first, _, _ = block.distinct(open_windows, lengths[level])
        last = level == len(lengths) - 1
        ids = np.repeat(block.ids.fill_null(NO_ID).to_numpy(), block.sizes)[first] if last else hashes
        part = hashes >> np.uint64(64 - range_bits) if range_bits else np.zeros(len(hashes), np.uint64)
        rows = [(-1 - number, number, np.packbits(open_windows).tobytes(), None)]
        for at in np.split(np.arange(len(hashes)), np.flatnonzero(np.diff(part)) + 1):
            if len(at):
                keys = hashes[at] if last else hashes[at].astype(np.uint32)  # the range has the upper bits
                rows.append((int(part[at[0]]), number, keys.tobytes(), ids[at].tobytes() if last else None))
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["range", "block", "keys", "ids"])

    def hear(block: Block, level: int, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Windows of the level that occur anywhere else, and those that occur earlier."""
        message, *found = (row["found"] for row in answers.sort_by("range").to_pylist())
        open_windows = np.unpackbits(np.frombuffer(message, np.uint8), count=len(block.words)).astype(bool)
        hashes, first, which, n = block.distinct(open_windows, lengths[level])
        part = hashes >> np.uint64(64 - range_bits) if range_bits else np.zeros(len(hashes), np.uint64)
        each = np.unique(part, return_counts=True)[1]
        elsewhere = np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(f, np.uint8), count=k).astype(bool) for f, k in zip(found, each))])
        repeated, earlier = np.zeros((2, len(block.words)), bool)
        at = np.flatnonzero(open_windows)
        repeated[at] = (elsewhere | (n > 1))[which]
        earlier[at] = elsewhere[which] | (at != first[which])
        return repeated, earlier

    def begin(key: tuple, docs: pa.Table) -> pa.Table:
        block = Block.read(docs)
        return send(key[0].as_py(), block, 0, block.fitting(lengths[0]))

    def extend(level: int):
        def of_block(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
            block, half = Block.read(docs), lengths[level - 1]
            repeated, _ = hear(block, level - 1, answers)
            both = repeated & np.concatenate([repeated[half:], np.zeros(min(half, len(repeated)), bool)])
            return send(key[0].as_py(), block, level, both & block.fitting(lengths[level]))
        return of_block

    def finish(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block.read(docs)
        _, earlier = hear(block, len(lengths) - 1, answers)
        change = np.zeros(len(earlier) + min_words + 1, np.int64)
        change[:len(earlier)] += earlier
        change[min_words:min_words + len(earlier)] -= earlier
        kept, rows, at = np.cumsum(change)[:len(earlier)] == 0, [], 0
        for text, n in zip(block.texts, block.sizes.tolist()):
            stays = kept[at:at + n]
            rows.append((n, n - int(stays.sum()), b" ".join(compress(text.split(), stays.tolist()))))
            at += n
        n_words, n_removed, texts = zip(*rows)
        return pa.table([block.ids, pa.array(n_words), pa.array(n_removed), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "text"])

    sent = dealt.groupBy("block").applyInArrow(begin, SENT)
    for level in range(1, len(lengths) + 1):
        answers = sent.groupBy("range").applyInArrow(compare_windows, ANSWER)
        both = dealt.groupBy("block").cogroup(answers.groupBy("block"))
        if level < len(lengths):
            sent = both.applyInArrow(extend(level), SENT)
    found = both.applyInArrow(finish, "id long, n_words long, n_removed long, text string")
    return found.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_words", "n_removed", F.col("text").alias(text_col))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, words removed as part of an earlier passage of twenty words, and the digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
