"""Web edge lists: text lines ``src<whitespace>dst`` into (src, dst) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.functions.text import WHITESPACE_RUN, strip_whitespace


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split edge-list lines into edges and rejected lines.

    Each line is stripped; empty lines and ``#`` comment lines are skipped
    silently. The rest is split on whitespace runs: two or more tokens give an
    edge ``(src, dst)`` from the first two tokens (extra tokens ignored), a
    single token is rejected with a reason. Duplicate edges and self-loops are
    kept: they carry weight in PageRank. Returns ``(edges, rejects)``.
    """
    stripped = F.col("_stripped")
    tokens = F.split(stripped, WHITESPACE_RUN)
    parsed = (lines
              .select(F.col(line_col).alias("line"))
              .withColumn("_stripped", strip_whitespace("line"))
              .where((stripped != "") & ~stripped.startswith("#"))
              .withColumn("_tokens", tokens))
    edges = (parsed.where(F.size("_tokens") >= 2)
             .select(F.get("_tokens", 0).alias("src"), F.get("_tokens", 1).alias("dst")))
    rejects = (parsed.where(F.size("_tokens") < 2)
               .select("line", F.lit("fewer than two tokens").alias("reason")))
    return edges, rejects


def read_edge_list(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a text edge list (one edge per line) from files and parse it."""
    return parse_edge_lines(spark.read.text(path).withColumnRenamed("value", "line"))
