"""Extension points: user functions in SQL, a table function, and a two-phase
custom aggregate.

Prefer the first: a SQL function is expanded into built-in expressions and
runs inside generated code. The table function and the custom aggregate run
Python, batched through Arrow; the aggregate keeps one partial per key and
input partition, so a key's raw rows never gather in one place.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

# Scalar functions declared in SQL; each body is a built-in expression.
SQL_FUNCTIONS = {
    "normalize_token": "(t STRING) RETURNS STRING RETURN regexp_replace(lower(t), '^#', '')",
    "is_word": "(t STRING) RETURNS BOOLEAN RETURN t RLIKE '^\\\\p{IsAlphabetic}+$'",
    "collapse_whitespace": "(t STRING) RETURNS STRING RETURN regexp_replace(t, '[ \\\\t\\\\n\\\\r\\\\f\\\\x0B]+', ' ')",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Declare the package's scalar functions as temporary SQL functions."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)


@udtf(returnType="position int, word string")
class SplitWords:
    """Table function: one row per whitespace-separated word, with its 1-based position."""

    def eval(self, text: str):
        for i, word in enumerate((text or "").split()):
            yield i + 1, word


def register_table_functions(spark: SparkSession) -> list[str]:
    """Make ``split_words(text)`` usable in SQL, e.g. with ``LATERAL``."""
    spark.udtf.register("split_words", SplitWords)
    return ["split_words"]


def two_phase_aggregate(df: DataFrame, key: str, value: str, partial: Callable[[pd.Series], object],
                        merge: Callable[[pd.Series], object], result_type: str) -> DataFrame:
    """A custom associative aggregate of ``value`` per ``key``.

    ``partial`` folds a key's values inside one input batch, ``merge`` folds
    the partials of a key; both see pandas Series. Partials are computed in
    ``mapInPandas`` before any shuffle, then one grouped pandas function per key
    merges them.
    """
    def partials(batches):
        for pdf in batches:
            if len(pdf):
                out = pdf.groupby(key, dropna=False)[value].agg(partial).reset_index()
                yield out.rename(columns={value: "_partial"})

    key_type = df.schema[key].dataType.simpleString()
    staged = df.select(key, value).mapInPandas(partials, f"{key} {key_type}, _partial {result_type}")

    @F.pandas_udf(result_type)
    def merged(values: pd.Series) -> object:
        return merge(values)

    return staged.groupBy(key).agg(merged(F.col("_partial")).alias(value))
