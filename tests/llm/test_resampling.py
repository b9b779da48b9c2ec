import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ripple.llm.resampling import Key, find_cutoff, resample

from .rows import documents, odd_documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(found), [" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def plainly_resampled(docs, target, percent=5, min_words=20):
    """The rule written out for rows ``(id, text)``."""
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s, t = (Counter(bucket(f) for x in texts for f in features(x)[1]) for texts in ([x for _, x in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, text in docs:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= min_words))
    long_enough = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(long_enough[:percent * len(long_enough) // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_equals_the_rule_written_out(spark):
    texts = [words(i, 5 + i) + (" Über-Maß, 漢字 x1 " + words(9, 12).upper()) * (i % 3) for i in range(120)] + [None, "", "--", "One"]
    target = [words(9, 40), words(5, 30), None]
    docs = documents(spark, texts).repartition(5)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=10).collect()
    assert sorted(map(tuple, found)) == plainly_resampled(list(enumerate(texts)), target, percent=10)
    assert sum(r.rank is not None for r in found) == 11


@pytest.mark.parametrize("scores", [5, 1000, 10**9])
def test_cutoff_is_the_key_at_that_place(spark, scores):
    pick = random.Random(scores)
    keys = [(pick.randrange(scores) - scores // 2, i) for i in range(3000)]
    frame = spark.createDataFrame(keys, "score long, id long").repartition(7)
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    for place in (1, 1500, 3000):
        assert find_cutoff(frame, place) == Key(*ordered[place - 1])


def test_repeated_rows_share_a_score_and_the_number_drawn_is_exact(spark):
    docs = documents(spark, [words(1, 30)] * 40, doc_id=[7] * 40)
    found = resample(docs, docs, percent=50).collect()
    assert len({r.score for r in found}) == 1
    assert sorted(r.rank for r in found if r.rank) == list(range(1, 21))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = resample(docs, docs.select("text"), percent=100).collect()
    assert len(found) == docs.count() and any(r.doc_id is None for r in found)
    assert all((r.n_features, r.weight, r.rank) == (0, 0, None) for r in found if r.doc_id in (0, 1, 2))
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs.where(F.length("text") < 5), docs.limit(0)).where("rank is not null").count() == 0
