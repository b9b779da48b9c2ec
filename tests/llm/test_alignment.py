import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ripple.llm.alignment import align, common_ends, count_links
from ripple.llm.storage import Workspace

from .rows import documents, odd_documents, words

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_ends(text):
    """(id, end) of every token under both tokenizers; none if the text is not given back."""
    byte, piece = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    byte.encode_special_tokens = True
    ids = byte.encode(" " + text, add_special_tokens=False).ids if text else []
    sides, decoded, total = [[], []], b"", 0
    for i in ids:  # a byte-level token has one character for each byte
        total += len(byte.id_to_token(i))
        sides[0].append((i, total))
    for i in piece.encode(text or ""):
        p = piece.id_to_piece(i)
        decoded += bytes.fromhex(p[3:5]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
        sides[1].append((i, len(decoded)))
    return sides if text and byte.decode(ids) == " " + text and decoded == (" " + text).encode() else ([], [])


def plain_groups(a, b):
    cuts = sorted({e for _, e in a} & {e for _, e in b})
    part = lambda side, low, high: ",".join(str(i) for i, e in side if low < e <= high)
    return ";".join(f"{part(a, low, high)}|{part(b, low, high)}" for low, high in zip([0, *cuts], cuts))


def test_equals_a_comparison_of_all_token_ends(spark):
    texts = [words(i, 1 + i) for i in range(40)] + ["é 12  x\n, 3 a's don't b_c ١ ａ " * 30,
        "", None, "The <s> ends <|endoftext|> here", "two  spaces\n\tand tabs ", "é ß 漢字 🎉 naïve", "a ▁ b", "▁", " lead", "x" * 300, "ﬁne ½", words(3, 4), words(3, 4)]
    found = {r.doc_id: r for r in count_links(Workspace(spark, "test").save(align(documents(spark, texts).repartition(3), BYTE_FILE, PIECE_FILE), "aligned")).collect()}
    ends = [plain_ends(t) for t in texts]
    links = [[(i, j) for i, x in a for j, y in b if x == y] for a, b in ends]
    count = Counter(p for doc in links for p in doc)
    highest = {}
    for (_, j), n in count.items():
        highest[j] = max(n, highest.get(j, 0))
    for at, ((a, b), doc) in enumerate(zip(ends, links)):
        row = found[at]
        assert row.groups == plain_groups(a, b), texts[at]
        assert (row.n_a, row.n_b, row.n_groups) == (len(a), len(b), len(doc))
        assert row.count_sum == sum(count[p] for p in doc)
        assert row.n_best == sum(count[p] == highest[p[1]] for p in doc)
    assert found[texts.index("a ▁ b")].n_a == 0 and found[texts.index("é ß 漢字 🎉 naïve")].n_a > 0


def test_lockstep_moves_documents_of_unequal_length():
    ends_a, ends_b = np.array([2, 5, 9, 1, 4, 3]), np.array([1, 2, 9, 4, 2, 3])
    i, j = common_ends(ends_a, ends_b, np.array([3, 0, 2, 1]), np.array([3, 0, 1, 2]))
    assert list(zip(i.tolist(), j.tolist())) == [(0, 1), (2, 2), (4, 3), (5, 5)]


def test_only_the_digest_of_groups(spark):
    docs = documents(spark, [words(1, 20), None])
    whole, short = ({r.doc_id: r.groups for r in align(docs, BYTE_FILE, PIECE_FILE, keep_groups=k).collect()} for k in (True, False))
    assert short == {0: hashlib.sha256(whole[0].encode()).hexdigest(), 1: ""}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = count_links(Workspace(spark, "test").save(align(docs, BYTE_FILE, PIECE_FILE), "aligned")).collect()
    assert len(found) == docs.count()
    assert all((r.n_a, r.n_b, r.n_groups, r.n_best, r.count_sum, r.groups) == (0, 0, 0, 0, 0, "") for r in found if r.doc_id in (0, 1))
    assert count_links(Workspace(spark, "test").save(align(docs.limit(0), BYTE_FILE, PIECE_FILE), "aligned")).count() == 0
