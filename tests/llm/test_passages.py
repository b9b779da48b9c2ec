import random
import re

import numpy as np
import pytest

from ripple.llm import passages
from ripple.llm.passages import levels, remove_repeated_passages, window_hashes, word_hashes

from .rows import documents, odd_documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plainly_removed(docs, length):
    """(words, removed, text) by id; the first window of every word sequence stays."""
    seen, found = set(), {}
    for i, text in sorted(docs):
        own = WORD.findall(text or "")
        gone = set()
        for at in range(len(own) - length + 1):
            window = tuple(own[at:at + length])
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        found[i] = len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone)
    return found


def shared_texts(seed, n):
    """Texts of invented words that share passages of 3 to 70 words, also within themselves."""
    pick, passage = random.Random(seed), [words(i, 3 + i * 4) for i in range(17)]
    return ["\n".join(pick.choice([words(pick.random(), pick.randint(1, 30)), pick.choice(passage), "a b " * pick.randint(0, 20)]) for _ in range(pick.randint(0, 9))) for _ in range(n)]


@pytest.mark.parametrize("block_bytes", [1 << 22, 2000])
@pytest.mark.parametrize("length", [20, 7, 12])
def test_equals_the_rule_written_out(spark, monkeypatch, length, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(passages, "RANGE_BYTES", 4 * block_bytes)
    texts = shared_texts(length, 80) + [None, "", "Word", "é ß 漢字\x0bx " * 9]
    ids = random.Random(1).sample(range(-50, 900), len(texts))
    docs = documents(spark, texts, doc_id=ids)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs.repartition(4), length).collect()}
    expected = plainly_removed(zip(ids, texts), length)
    assert found == expected
    assert sum(n for _, n, _ in expected.values()) > 500


def test_lengths_double():
    assert levels(20) == [5, 10, 20] and levels(7) == [7] and levels(50) == [25, 50]


def test_hashes_tell_words_and_windows_apart():
    own = [bytes([97 + i % 26]) * (1 + i % 40) for i in range(2000)]
    starts, hashes = word_hashes(b"\t " + b" ".join(own))
    assert len(starts) == 2000 and len(set(zip(own, hashes.tolist()))) == len(set(own)) == len(set(hashes.tolist()))
    found = window_hashes(hashes, 13)
    assert len(found) == 1988 and len({tuple(own[i:i + 13]) for i in range(1988)}) == len(np.unique(found))
    assert [len(x) for x in word_hashes(b"")] == [0, 0]


def test_repeated_rows_and_odd_ones(spark):
    docs = odd_documents(spark)
    found = remove_repeated_passages(docs).collect()
    assert len(found) == docs.count()
    assert sorted(r.n_removed for r in found if r.doc_id == 4) == [0, 80]
    assert all((r.n_words, r.text) == (0, "") for r in found if r.doc_id in (0, 1, 2))
    assert remove_repeated_passages(docs.limit(0)).count() == 0
