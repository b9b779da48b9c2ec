"""Token ids of words that differ in case or punctuation only."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ripple.llm.packing import BETWEEN_WORDS, learn, separates_letters, token_bytes

with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
    VOCABULARY = file.read()


def test_letters_are_encoded_once_for_any_case_and_punctuation():
    tokenizer, known = Tokenizer.from_str(VOCABULARY), {b"": b""}
    tokenizer.add_special_tokens([BETWEEN_WORDS])
    assert separates_letters(tokenizer)
    learn([b"river"], tokenizer, True, known, {})
    known[b"river"] = b"kept"
    learn([b"River.", b"RIVER,\"", b"river"], tokenizer, True, known, {})
    assert all(known[word].startswith(b"kept") for word in (b"River.", b"RIVER,\"", b"river"))


def test_ids_are_those_of_whole_texts():
    """The texts are made up for this test; some hold control characters, combining marks and a special token."""
    texts = ["It's HERE, isn't it?", "don't' 's a;;", "ÉTÉ. été's, ß. ẞ!", "x́. e̸, İx.", "a\x1cb a\x85b. a\xa0b,",
             "x<|endoftext|>. <|endoftext|>", "12. ab12. 漢字。 ΟΔΟΣ. ªº.", "  lead\n\ntrail  ", ""]
    whole = Tokenizer.from_str(VOCABULARY)
    found = token_bytes(pa.array([None, *(t.encode() for t in texts)], pa.binary()), VOCABULARY)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [[], *(whole.encode(t, add_special_tokens=False).ids for t in texts)]
