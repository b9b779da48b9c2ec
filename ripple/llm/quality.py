"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.session import table_path

SPACES = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent short words of English, French, German and Spanish; running text of any length holds some.
STOP_WORDS = """
a and as at be by for in is of on that the this to was with
au dans de des du elle en est et il la le les pour que qui sur un une
das dem den der die ein eine es ist mit nicht sich und von zu
al con del el las los no por se su
""".split()


class Rule(NamedTuple):
    """A text passes if ``measure`` lies between ``least`` and ``most``; a side that is None is open."""

    name: str
    measure: Column
    least: float | None = None
    most: float | None = None

    def passed(self) -> Column:
        sides = [self.measure >= self.least] * (self.least is not None) + [self.measure <= self.most] * (self.most is not None)
        return reduce(and_, sides, F.lit(True))


def default_rules() -> list[Rule]:
    """Thresholds over the columns of ``measures``."""
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return [
        Rule("words", F.col("n_words"), least=50),
        Rule("repeated words", per_word("n_repeat_words"), most=0.5),
        Rule("word length", per_word("word_chars"), least=2, most=15),
        Rule("symbols", per_word("n_symbols"), most=0.2),
        Rule("emphasis", per_word("n_emphasis"), most=0.2),
        Rule("stop words", F.col("n_stop_words"), least=2),
        Rule("repeated lines", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), most=0.5),
    ]


def measures(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` as struct ``row``, and counts of every whole text.

    ``n_words`` and ``word_chars``; ``n_symbols`` (``#*$%&|<>``); ``n_emphasis`` (double
    exclamation marks); ``n_stop_words`` (different ones); ``n_lines`` (with a word) and
    ``n_dup_lines`` (equal to an earlier one); ``n_repeat_words`` (words in three-word
    windows that occur twice or more). A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.struct(*keep).alias("row"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD)).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(text, F.lit("!!")).alias("n_emphasis"))

    word = lambda i: F.get("words", i)
    starts = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    windows = split.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))))

    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    ordered = windows.withColumn("ordered", F.when(repeats, placed)).drop("windows")

    same = lambda window, i: F.coalesce(window["hash"] == F.get("ordered", i)["hash"], F.lit(False))
    found = F.filter("ordered", lambda window, i: same(window, i + 1) | ((i > 0) & same(window, F.greatest(i - 1, F.lit(0)))))
    repeated = ordered.withColumn("repeated", F.transform(found, lambda window: window["at"])).drop("ordered")

    after = lambda n: F.transform("repeated", lambda i: i + n)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_emphasis": F.col("n_emphasis"),
        "n_stop_words": F.size(F.array_intersect(F.split(F.lower(F.array_join("words", " ")), " "), F.array(*map(F.lit, STOP_WORDS)))),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.size(F.array_union(F.array_union("repeated", after(1)), after(2))), F.lit(0)),
    }
    return repeated.select("row", *(c.cast("long").alias(name) for name, c in counts.items()))


def judge(docs: DataFrame, keep: list[str], text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``measures`` of every text with ``failed``, the names of the rules that it breaks."""
    rules = default_rules() if rules is None else rules
    broken = F.array_compact(F.array(*(F.when(~rule.passed(), F.lit(rule.name)) for rule in rules), F.lit(None).cast("string")))
    return measures(docs, keep, text_col).withColumn("failed", broken)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(docs, ["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size("failed") == 0)).alias("kept"), "failed")
