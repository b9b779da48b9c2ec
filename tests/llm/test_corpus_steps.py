"""Language identification, mixing, packing, scoring and the pipeline on small invented texts."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ripple.llm.language import languages
from ripple.llm.mixing import cumulative_poisson, mix_sources
from ripple.llm.packing import pack_documents
from ripple.llm.scoring import Model, likelihoods, score_texts

from .rows import documents, odd_documents, words

SAMPLES = {
    "en": "the house and the garden of my brother are near the old river where we walk",
    "de": "das haus und der garten meines bruders liegen nahe am alten fluss wo wir gehen",
}


def spoken(language, i):
    found = SAMPLES[language].split()
    return " ".join(found[(i * 7 + j * 3) % len(found)] for j in range(12))


def test_held_out_languages_are_found(spark):
    langs = ["en", "de"] * 60
    texts = [spoken(lang, i) for i, lang in enumerate(langs)] + ["12 34 !", None]
    found = {r.doc_id: r for r in languages(documents(spark, texts, lang=[*langs, "en", "en"])).collect()}
    assert all(found[i].lang_pred == lang for i, lang in enumerate(langs))
    assert [(found[i].lang_pred, found[i].score) for i in (120, 121)] == [("und", 0.0)] * 2
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())


def test_poisson_sums(spark):
    for rate in (0.2, 3.0, 900.0):
        found = spark.range(1).select(cumulative_poisson(F.lit(rate)).alias("sums")).first()["sums"]
        each = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(len(found))]
        assert np.allclose(found, np.cumsum(each)) and abs(found[-1] - 1) < 1e-9


def test_mix_reaches_the_weights(spark):
    sources = ["big"] * 3000 + ["small"] * 600 + [None] * 600
    docs = documents(spark, [words(i, 10) for i in range(4200)], source=sources)
    found = mix_sources(docs, {"big": 1, "small": 3}, size=2).cache()
    share = {r.source: r.n for r in found.groupBy("source").agg(F.sum("n_chars").alias("n")).collect()}
    assert set(share) == {"big", "small"} and 0.7 < share["small"] / sum(share.values()) < 0.8
    assert sorted(found.collect()) == sorted(mix_sources(docs, {"big": 1, "small": 3}, size=2).collect())
    even = {r.source: r.n for r in mix_sources(docs).groupBy("source").agg(F.sum("n_chars").alias("n")).collect()}
    assert len(even) == 3 and max(even.values()) < 1.3 * min(even.values())


def test_tiny_sources_repeat_by_the_distribution(spark):
    """The copies of 400 documents at a mean near 300 vary as a Poisson distribution does."""
    docs = documents(spark, [words(i, 10) for i in range(8400)], source=["tiny"] * 400 + ["big"] * 8000)
    counts = [r["count"] for r in mix_sources(docs, {"tiny": 1}, size=14.3).groupBy("doc_id").count().collect()]
    mean = np.mean(counts)
    assert len(counts) == 400 and 280 < mean < 320 and 0.75 < np.var(counts) / mean < 1.3
    texts = [words(i, 10) for i in range(2000)]
    rate = 100 * sum(len(t) + 1 for t in texts) / (len(texts[0]) + 1)
    one = documents(spark, texts, source=["one"] + ["big"] * 1999)
    assert abs(mix_sources(one, {"one": 1}, size=100).count() - rate) < 5 * rate ** 0.5


def test_packed_tokens_are_those_of_the_documents(spark):
    texts = [words(i, 3 + i * i) for i in range(60)] + ["Don't stop it, É é ß!\n\n12 <b>", "", None, words(1, 30_000)]
    pieces = pack_documents(documents(spark, texts)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append((p.start, list(np.frombuffer(p.ids, "<u4"))))
        of_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        assert [t for _, ids in sorted(of_doc[i]) for t in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in of_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0  # full, or a smaller power of two


def test_likelihood_sums_over_all_paths():
    pick = np.random.default_rng(0)
    model = Model(*(m / m.sum(axis=axis, keepdims=True) for m, axis in ((pick.random(3), 0), (pick.random((3, 3)), 1), (pick.random((5, 3)), 0))))
    texts = [[0, 3, 2, 4], [1], [2, 2]]

    def paths(text, before=None):
        if not text:
            return 1.0
        return sum((model.start[s] if before is None else model.change[before, s]) * model.emit[text[0], s] * paths(text[1:], s) for s in range(3))

    found = likelihoods(model, np.array(sum(texts, [])), np.array(list(map(len, texts))))
    assert np.allclose(found, [math.log10(paths(t)) for t in texts])


def test_scores(spark):
    texts = [spoken("en" if i % 2 else "de", i) for i in range(200)] + ["neverseen", None]
    found = {r.doc_id: r for r in score_texts(documents(spark, texts), F.col("doc_id") < 150, states=2, classes=256).collect()}
    tokens = [[*(t or "").split(), ""] for t in texts]
    counts = Counter(w for t in tokens[:150] for w in t)
    total = sum(counts.values())
    for i, text in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in text)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(text), sum(w in counts for w in text), total)
        assert math.isclose(found[i].base_score, base)
    held_out = [found[i] for i in range(150, 200)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    for frame in (docs, docs.limit(0)):
        n = frame.count()
        assert languages(frame).count() == n
        assert score_texts(frame, F.lit(True), states=2, classes=64, turns=1).count() == n
        assert pack_documents(frame).agg(F.sum("length")).first()[0] == (pack_documents(frame).where("start = 0").agg(F.sum("doc_tokens")).first()[0])
        assert mix_sources(frame).columns == docs.columns


def test_every_stage_takes_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name
        found = stage(spark, docs, "")
        assert found.count() > 0 and (name == "packing" or found.columns == docs.columns)
