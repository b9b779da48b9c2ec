"""Counter sequence checks: does each key count 0, 1, 2, ... in arrival order?

The expected value starts at 0, rises by one on every match and does not move
on a mismatch, so after a gap every row fails until the missing value
arrives. That stuck expectation is an ordered fold, which ``lag`` cannot
express. In batch the rows are sorted by key and arrival inside hash
partitions and streamed through the fold with one integer of state; on a
stream the same fold keeps one integer per key as state (see
``streaming.state``). Either way a key's history is never held in memory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

VIOLATION_SCHEMA = "key string, partition int, offset bigint, seq bigint, expected bigint"


def fold_violations(seqs: np.ndarray, start: int = 0) -> tuple[np.ndarray, np.ndarray, int]:
    """Run the fold over ordered counters; return (violation mask, expected values, final expected)."""
    expected = start
    bad = np.zeros(len(seqs), dtype=bool)
    exp = np.empty(len(seqs), dtype=np.int64)
    for i, n in enumerate(seqs.tolist()):
        exp[i] = expected
        if n == expected:
            expected += 1
        else:
            bad[i] = True
    return bad, exp, expected


def _fold_sorted(batches):
    """Run the fold over rows sorted by key then arrival, one Arrow batch at a time.

    Only the current key and its expected value are kept between batches.
    """
    key, expected = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf["key"].to_numpy()
        seqs = pdf["seq"].to_numpy()
        bad = np.zeros(len(pdf), dtype=bool)
        exp = np.empty(len(pdf), dtype=np.int64)
        for i in range(len(pdf)):
            if keys[i] != key:
                key, expected = keys[i], 0
            exp[i] = expected
            if seqs[i] == expected:
                expected += 1
            else:
                bad[i] = True
        out = pdf.loc[bad, ["key", "partition", "offset", "seq"]].copy()
        out["expected"] = exp[bad]
        yield out


def sequence_violations(rows: DataFrame, key: str = "key", seq: str = "seq") -> DataFrame:
    """``(key, partition, offset, seq, expected)`` for every row that breaks the sequence.

    Rows are hash-partitioned by key and sorted by key and arrival
    (``partition``, ``offset``) inside each partition; the fold then streams
    through them with one integer of state, so memory stays bounded by the
    batch size however long a key's history is.
    """
    data = rows.select(rows[key].alias("key"), "partition", "offset", rows[seq].alias("seq"))
    ordered = data.repartition("key").sortWithinPartitions("key", "partition", "offset")
    return ordered.mapInPandas(_fold_sorted, VIOLATION_SCHEMA)
