"""Small list files: the watch list and word lists (stop words, block lists)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.functions.text import strip_control


def watch_list_users(watch_list: DataFrame, line_no_col: str = "line_no",
                     line_col: str = "line") -> DataFrame:
    """The watched user ids: line 1 only, split on ``,``, items exactly as written.

    Empty items (a trailing comma) are dropped; an item with a leading blank is
    kept as is and then matches nobody. Later lines are not part of the list.
    The result is one line's worth of ids, so its size is bounded by a line.
    """
    first = watch_list.where(F.col(line_no_col) == 1)
    return (first.select(F.explode(F.split(F.col(line_col), ",")).alias("user"))
            .where(F.col("user") != "")
            .distinct())


def clean_word_list(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Normalised distinct words: strip characters <= U+0020 at both ends, lower-case, drop blanks."""
    cleaned = F.lower(strip_control(F.col(word_col)))
    return (words.select(cleaned.alias("word"))
            .where(F.col("word") != "")
            .distinct())


def literal_word_list(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct words exactly as written (case-sensitive), empty lines dropped."""
    return (words.select(F.col(word_col).alias("word"))
            .where(F.col("word").isNotNull() & (F.col("word") != ""))
            .distinct())


def read_word_file(spark, path: str) -> DataFrame:
    """One word per line from a text file, as a ``word`` column."""
    return spark.read.text(path).withColumnRenamed("value", "word")
