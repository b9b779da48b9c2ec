import itertools
import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from ripple.llm.lines import band_keys, bitmaps_of, deduplicate_lines, hashes_of, line_shingles, shingle_hashes

from .rows import documents, odd_documents, words


def kept_lines(found):
    return [(r.doc_id, line) for r in found.collect() for line in (r.text or "").split("\n") if line.strip()]


def test_each_group_of_similar_lines_stays_once(spark):
    """Groups are those of all pairs, each compared by its whole shingle sets."""
    pick, lines = random.Random(3), []
    for group in range(12):
        base = words(group, 60).split()
        for _ in range(6):
            changed = list(base)
            for _ in range(pick.randrange(3)):
                changed[pick.randrange(60)] = "other"
            lines.append(" ".join(changed))
    pick.shuffle(lines)
    docs = documents(spark, ["\n".join(lines[i:i + 4]) for i in range(0, len(lines), 4)])

    sets = {r.line: set(r.hashes) for r in spark.createDataFrame([(x,) for x in set(lines)], "line string").select("line", shingle_hashes(F.col("line")).alias("hashes")).collect()}
    parent = {x: x for x in sets}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            parent[root(a)] = root(b)
    kept = [root(line) for _, line in kept_lines(deduplicate_lines(docs))]
    assert sorted(kept) == sorted({root(x) for x in sets})


def test_lines_exactly_at_the_threshold_are_similar(spark):
    pick, pairs = random.Random(1), []
    for _ in range(8):
        text = lambda *lengths: " ".join("".join(pick.choices("abdeilmnorstu", k=n)) for n in lengths)
        rest = text(*[4] * 14, 5, 5)
        pairs.append((text(3, 3, 4, 4) + " " + rest, rest))
    hashes = [shingle_hashes(F.col(c)) for c in "ab"]
    sizes = spark.createDataFrame(pairs, "a string, b string").select(F.size(F.array_intersect(*hashes)), F.size(F.array_union(*hashes)))
    assert all(5 * common == 4 * total for common, total in sizes.collect())
    assert kept_lines(deduplicate_lines(documents(spark, ["\n".join(p) for p in pairs]))) == [(i, p[0]) for i, p in enumerate(pairs)]


def test_bands_find_pairs_at_the_threshold_at_every_length(spark):
    """The second line lacks the first fifth of the shingles, so every pair is at exactly 0.8."""
    pick, pairs = random.Random(6), []
    for shingles in (5, 10, 20, 50, 200):
        for _ in range(1000):
            line = "".join(pick.choices("abdeilmnorstu ", k=shingles + 9))
            pairs.append((shingles, line, line[shingles // 5:]))
    hashed = spark.createDataFrame(pairs, "shingles int, a string, b string").select("shingles", *(shingle_hashes(F.col(c)).alias(c) for c in "ab")).cache()
    found = hashed.select("shingles", F.arrays_overlap(*(band_keys(F.col(c), 3, 4) for c in "ab")).cast("int").alias("met"))
    recall = {r.shingles: r.recall for r in found.groupBy("shingles").agg(F.avg("met").alias("recall")).collect()}
    assert len(recall) == 5 and min(recall.values()) >= 0.9, recall


def test_a_character_more_in_a_long_run_without_spaces_leaves_lines_similar(spark):
    """The web address and the run of Thai letters are made up for this test."""
    pick = random.Random(2)
    path = "".join(pick.choices("abdeilmnorstu/-", k=380))
    thai = "".join(pick.choices([chr(c) for c in range(0x0E01, 0x0E2F)], k=400))
    texts = [f"http://example.org/{path}", f"https://example.org/{path}", thai, thai[:3] + "\u0E01" + thai[3:], "2 spoons", "3 spoons"]
    assert [i for i, _ in kept_lines(deduplicate_lines(documents(spark, texts)))] == [0, 2, 4, 5]


def test_bitmaps_rule_out_long_lines_that_are_a_little_too_different():
    """Such pairs would otherwise grow with the square of a group of loosely similar lines."""
    line = "".join(random.Random(4).choices("abdeilmnorstu ", k=709))
    a, b = bitmaps_of(hashes_of(pa.array([line, line[:500] + line[500:].upper()]))).to_pylist()
    different = sum(((x ^ y) & (2 ** 64 - 1)).bit_count() for x, y in zip(a[1:], b[1:]))
    assert a[0] == 700 and different > 0.2 / 1.8 * (a[0] + b[0])


def test_hashing_many_lines_takes_little_memory():
    lines = pa.array([words(i, 60) for i in range(200)] * 50)
    tracemalloc.start()
    shingles = sum(len(found) for found, _ in line_shingles(lines))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shingles > 3_000_000 and peak < 20_000_000


def test_order_blank_lines_and_the_first_document_stay(spark):
    docs = documents(spark, ["b b\n\na a\nb b", "new one\na a\n\nB B\nlast", "a a", None])
    assert {r.doc_id: r.text for r in deduplicate_lines(docs).collect()} == {0: "b b\n\na a", 1: "new one\n\nlast", 2: "", 3: None}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = deduplicate_lines(docs)
    assert found.columns == docs.columns and found.count() == docs.count()
    assert deduplicate_lines(docs.limit(0)).count() == 0
