import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ripple.llm.simhash import near_duplicates

from .rows import documents, odd_documents, words


def plain_fingerprint(text):
    found = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(points):
    """Smallest id reachable over fingerprints at most three bits apart; ``points`` are (id, fingerprint)."""
    values = np.array([p for _, p in points], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    label = [i for i, _ in points]
    changed = True
    while changed:
        lowest = [min(label[j] for j in np.flatnonzero(row)) for row in near]
        changed, label = lowest != label, lowest
    return label


def edited(text, seed, edits):
    pick, found = random.Random(seed), text.split()
    for _ in range(edits):
        found[pick.randrange(len(found))] = "changed"
    return " ".join(found)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    base = words(9, 400)
    texts = [edited(base, i, i % 4) for i in range(60)] + [words(i, 30 + i) for i in range(40)] + [words(7, 2), words(7, 2).upper(), "", None]
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints}
    assert [found[i].component_id for i in range(len(texts))] == plain_components(prints)
    assert len({r.component_id for r in found.values()}) < 100


def test_chains_of_links_form_one_group(spark):
    """The links are tested on fingerprints planted directly, 2 bits apart, so that only neighbours are linked."""
    from ripple.llm.components import link_groups
    from ripple.llm.simhash import block_keys
    from ripple.llm.storage import Workspace

    values = [0]
    for i in range(0, 60, 2):
        values.append(values[-1] | 3 << i)
    frame = spark.createDataFrame([(v,) for v in values], "id long")
    found = link_groups(
        frame.select(F.explode(block_keys(F.col("id"), 3)).alias("key"), "id"), Workspace(spark, "test"),
        close=lambda a, b: F.bit_count(a["id"].bitwiseXOR(b["id"])) <= 3)
    assert {r.node: r.parent for r in found.collect()} == {v: 0 for v in values[1:]}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    empty = [r for r in found if r.fingerprint == "0" * 16]
    assert len(empty) == 4 and {r.component_id for r in empty} == {0}
    assert near_duplicates(docs.limit(0)).count() == 0
