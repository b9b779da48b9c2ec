"""Small invented tables for the tests of this folder, with the odd rows that real ones hold."""

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use inside; a table may have columns of the same names.
CLASHING = ["id", "key", "parent", "line", "node", "component", "a", "b", "count", "length", "fingerprint", "tokens", "rate"]


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeilmnorstu", k=pick.randint(2, 8))) for _ in range(n))


def documents(spark, texts, **columns):
    """One document per text; ``columns`` replaces the default value of a column, row by row."""
    rows = []
    for i, text in enumerate(texts):
        row = {"doc_id": i, "text": text, "lang": "en", "source": f"s{i % 3}", "n_chars": len(text or "")}
        rows.append(tuple({**row, **{c: v[i] for c, v in columns.items()}}.values()))
    return spark.createDataFrame(rows, DOCUMENT)


def odd_documents(spark):
    """Null, empty, blank, repeated and very long texts, null ids and sources, and clashing column names."""
    from pyspark.sql import functions as F

    long_text = words(5, 60_000)
    texts = [None, "", " \n\t ", "word", words(1, 80), words(1, 80), words(2, 80) + "\n" + words(3, 40), "\n".join([words(4, 9)] * 30), long_text, "é ß 漢字 🎉 " * 20, None, "x"]
    ids = [0, 1, 2, 3, 4, 4, 6, 7, 8, 9, None, None]
    sources = ["s0", None, "s0", "s1", "s0", "s0", "s0", "s1", "s0", "", None, "s0"]
    langs = ["en", "en", None, "de", "en", "en", "de", "en", "en", "", None, "en"]
    frame = documents(spark, texts, doc_id=ids, source=sources, lang=langs)
    return frame.withColumns({c: F.lit("other") for c in CLASHING})
