"""Steps written in another language, run per batch of rows.

``mapInPandas`` hands each task its rows in Arrow batches; every batch is
written to one external process (one text per line) and the process's output
lines come back as rows. The process runs once per batch, never per row, and
Spark partitions and schedules the work like any other map step.
"""

from __future__ import annotations

import subprocess

import pandas as pd
from pyspark.sql import DataFrame

# An awk program that prints every whitespace-separated field on its own line.
AWK_SPLIT_WORDS = ["awk", "{ for (i = 1; i <= NF; i++) print $i }"]

# Line breaks and the whitespace awk does not split on become spaces before piping.
_FLATTEN = str.maketrans({"\n": " ", "\r": " ", "\f": " ", "\v": " "})


def run_lines(command: list[str], lines: list[str]) -> list[str]:
    """Feed ``lines`` to ``command`` on stdin and return its output lines."""
    data = ("\n".join(lines) + "\n").encode("utf-8") if lines else b""
    done = subprocess.run(command, input=data, stdout=subprocess.PIPE, check=True)
    out = done.stdout.decode("utf-8", errors="replace")
    return [line for line in out.split("\n") if line != ""]


def pipe_words(df: DataFrame, text: str, command: list[str] | None = None) -> DataFrame:
    """One ``word`` row per word the command prints for the texts of ``df``."""
    cmd = list(command or AWK_SPLIT_WORDS)

    def run(batches):
        for pdf in batches:
            texts = [("" if t is None else t).translate(_FLATTEN) for t in pdf[text].tolist()]
            yield pd.DataFrame({"word": run_lines(cmd, texts)}, dtype=object)

    return df.select(text).mapInPandas(run, "word string")
