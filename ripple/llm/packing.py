"""Tokenising documents and packing them into training sequences of equal length and even attention cost."""

from __future__ import annotations

import heapq
import itertools
import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from ripple.session import table_path

#: New words after which a Python worker forgets those that it has not met since the last such time.
REMEMBERED_WORDS = 300_000
#: Bytes of text, or one document, whose words are held at once.
BYTES_AT_ONCE = 1 << 21
#: Words encoded in one call, with a special token between them that no word can hold.
WORDS_AT_ONCE = 256
BETWEEN_WORDS = " \n "
#: Letters of Latin-1 in UTF-8, then punctuation up to the word's end.
LETTERS_AND_MARKS = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)")
_state: dict[str, tuple[Tokenizer, bool, dict[bytes, bytes], dict[bytes, bytes]]] = {}


def word_bytes(words: list[bytes], tokenizer: Tokenizer) -> Iterator[bytes]:
    """Little-endian 32-bit token ids of each word."""
    between = tokenizer.token_to_id(BETWEEN_WORDS)
    for at in range(0, len(words), WORDS_AT_ONCE):
        text = BETWEEN_WORDS.join(w.decode("utf-8", "replace") for w in words[at:at + WORDS_AT_ONCE])
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        tokens, start = ids.tobytes(), 0
        for end in (4 * np.flatnonzero(ids == between)).tolist():
            yield tokens[start:end]
            start = end + 4
        yield tokens[start:]


def separates_letters(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer ignores case, and hands letters to its model apart from punctuation that follows them."""
    normalizer, splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
    if normalizer is None or splitter is None or normalizer.normalize_str(string.ascii_uppercase) != string.ascii_lowercase:
        return False
    return all([part for part, _ in splitter.pre_tokenize_str(f"ab{mark}")] == ["ab", mark] for mark in string.punctuation)


def part_bytes(parts: list[bytes], tokenizer: Tokenizer) -> Iterator[tuple[bytes, bytes]]:
    """Parts of words with their token ids, for a tokenizer that ``separates_letters``; a to z go straight to its model."""
    model, others = tokenizer.model, []
    for part in parts:
        if part.isalpha():
            yield part, array("I", [token.id for token in model.tokenize(part.decode())]).tobytes()
        else:
            others.append(part)
    yield from zip(others, word_bytes(others, tokenizer))


def learn(words: list[bytes], tokenizer: Tokenizer, in_parts: bool, known: dict[bytes, bytes], older: dict[bytes, bytes]) -> None:
    """Add the token ids of ``words`` to ``known``; with ``in_parts``, letters are encoded once for any case and punctuation."""
    def unmet(wanted: Iterable[bytes]) -> list[bytes]:
        new = [word for word in wanted if word not in known]
        known.update((word, older[word]) for word in new if word in older)
        return [word for word in new if word not in known]

    new = unmet(words)
    if not in_parts:
        known.update(zip(new, word_bytes(new, tokenizer)))
        return
    letters, marks = [], []
    for word in new:
        match = LETTERS_AND_MARKS.fullmatch(word)
        letters.append(match[1].lower() if match else word)
        marks.append(match[2] if match else b"")
    known.update(part_bytes(unmet({*letters, *marks}), tokenizer))
    known.update((word, known[first] + known[last]) for word, first, last in zip(new, letters, marks))


def token_bytes(texts: pa.Array, tokenizer_json: str) -> Iterator[bytes]:
    """Little-endian 32-bit token ids of each text, given in UTF-8.

    The tokenizer never joins letters across white space, so the ids of a text are
    those of its words, and a word is encoded once for many texts.
    """
    if tokenizer_json not in _state:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.add_special_tokens([BETWEEN_WORDS])
        _state.clear()
        _state[tokenizer_json] = tokenizer, separates_letters(tokenizer), {b"": b""}, {}
    tokenizer, in_parts, known, older = _state[tokenizer_json]
    if len(known) > REMEMBERED_WORDS:
        known, older = {b"": b""}, known
        _state[tokenizer_json] = tokenizer, in_parts, known, older
    split = pc.ascii_split_whitespace(texts.fill_null(b"").view(pa.string()))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.view(pa.binary()).to_pylist()
    learn(words, tokenizer, in_parts, known, older)
    tokens = pa.array([known[word] for word in words], pa.large_binary()).take(coded.indices)
    _, ends, data = tokens.buffers()
    bounds = np.frombuffer(ends, np.int64)[np.asarray(split.offsets)].tolist()
    for start, end in itertools.pairwise(bounds):
        yield data[start:end].to_pybytes() if end > start else b""


def portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and number of texts in a row that hold about ``BYTES_AT_ONCE`` bytes, or one text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield start, end - start
        start = end


def pack(lengths: list[int], capacity: int, linear: float, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """``(item, start, length, sequence, offset)`` of pieces that fill every sequence.

    Whole sequences take ``capacity`` tokens; what is left over goes to sequences of
    smaller powers of two. Pieces are dealt longest first, each to the sequence of
    the lowest cost so far that has room for it. If none has, the roomiest one takes
    the beginning, and the rest is dealt in its turn.
    """
    whole, rest = divmod(sum(lengths), capacity)
    room = [capacity] * whole + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    used = [0] * len(room)
    pieces = [(-n, item, 0) for item, n in enumerate(lengths) if n]
    heapq.heapify(pieces)
    by_cost, by_room = [(0.0, s) for s in range(len(room))], []
    while pieces:
        length, item, start = heapq.heappop(pieces)
        length = -length
        while by_room and -by_room[0][0] >= length:
            _, cost, s = heapq.heappop(by_room)
            heapq.heappush(by_cost, (cost, s))
        while by_cost and room[by_cost[0][1]] < length:
            cost, s = heapq.heappop(by_cost)
            heapq.heappush(by_room, (-room[s], cost, s))
        if by_cost:
            cost, s = heapq.heappop(by_cost)
            part = length
        else:
            _, cost, s = heapq.heappop(by_room)
            part = room[s]
            heapq.heappush(pieces, (part - length, item, start + part))
        yield item, start, part, s, used[s]
        used[s] += part
        room[s] -= part
        if room[s]:
            heapq.heappush(by_cost, (cost + linear * part + quadratic * part * part, s))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_token: int = 2,
    linear: float = 1.0,
    quadratic: float = 1 / 4096,
    pool_tokens: int = 1 << 21,
) -> DataFrame:
    """Pieces of tokenised documents, placed in sequences of ``capacity`` tokens or a smaller power of two.

    Columns: ``id_col``; ``start`` and ``length`` of the piece in its document's
    tokens; ``ids``, its tokens as little-endian 32-bit integers; ``doc_tokens``, the
    document's length with ``end_token``; ``sequence_id`` and ``offset`` there.

    A piece costs ``linear * n + quadratic * n * n``, as attention within a document
    does. Each task packs its own documents in pools of about ``pool_tokens`` tokens,
    so nothing is shuffled and memory is bounded. Sequences are full: none needs
    padding. A null or empty text is one ``end_token``; repeated rows are packed as
    often as they come; other columns are ignored.

    ``tokenizer_file`` is read where the session runs and sent to the tasks; the
    default is the word vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_token]).tobytes()
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def packed(pool: list[tuple], first: int) -> tuple[pa.RecordBatch, int]:
        rows, last = [], -1
        for item, start, n, s, offset in pack([len(t) // 4 for _, t in pool], capacity, linear, quadratic):
            doc, tokens = pool[item]
            rows.append((doc, start, n, tokens[4 * start:4 * (start + n)], len(tokens) // 4, first + s, offset))
            last = max(last, s)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names), first + last + 1

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, size, first = [], 0, TaskContext.get().partitionId() << 32
        for batch in source:
            for at, rows in portions(batch.column("text")):
                ids, texts = batch.slice(at, rows).columns
                for doc, tokens in zip(ids.to_pylist(), token_bytes(texts, shared.value)):
                    pool.append((doc, tokens + end))
                    size += len(tokens) // 4 + 1
                    if size >= pool_tokens:
                        out, first = packed(pool, first)
                        yield out
                        pool, size = [], 0
        if pool:
            yield packed(pool, first)[0]

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(batches, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document went, with the checksum of its tokens."""
    pieces = pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
