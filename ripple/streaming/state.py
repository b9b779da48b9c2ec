"""Keyed state on streams: running sums and counter-sequence checks.

Rows of one key inside a micro-batch arrive unordered, so every update sorts
them by the key's arrival order first. The state per key is a few numbers, so
a key's history never has to be held anywhere, and the checkpoint makes a
restart resume the sums instead of starting over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ripple.operators.sequence_check import fold_violations

RUNNING_OUT = "partition int, offset long, running_sum double, sum_of_sums double"
RUNNING_STATE = "running_sum double, sum_of_sums double"


def _running(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches)).sort_values("offset", kind="stable")
    run0, sos0 = state.get if state.exists else (0.0, 0.0)
    running = run0 + pdf["temperature"].cumsum().to_numpy()
    sums = sos0 + np.cumsum(running)
    state.update((float(running[-1]), float(sums[-1])))
    yield pd.DataFrame({"partition": pdf["partition"].to_numpy(), "offset": pdf["offset"].to_numpy(),
                        "running_sum": running, "sum_of_sums": sums})


def chained_running_sums(readings: DataFrame) -> DataFrame:
    """Per queue partition: running sum of temperatures and the running sum of those sums."""
    return (readings.select("partition", "offset", "temperature").groupBy("partition")
            .applyInPandasWithState(_running, RUNNING_OUT, RUNNING_STATE, "append", GroupStateTimeout.NoTimeout))


WINDOW_OUT = "partition int, window_no long, total double"
WINDOW_STATE = "n long, total double, b1 double, b2 double, b3 double, b4 double"


def _window_totals(length: int, slide: int):
    if length - 1 > 4:
        raise ValueError("the state keeps at most four trailing values")

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches)).sort_values("offset", kind="stable")
        if state.exists:
            n, total, *buf = state.get
            buf = [b for b in buf if b is not None and not pd.isna(b)]
        else:
            n, total, buf = 0, 0.0, []
        out_w, out_t = [], []
        for v in pdf["temperature"].tolist():
            n += 1
            buf.append(v)
            if n % slide == 0:
                total += sum(buf[-length:])
                out_w.append(n // slide)
                out_t.append(total)
            buf = buf[-(length - 1):] if length > 1 else []
        padded = (buf + [None] * 4)[:4]
        state.update((n, total, *padded))
        yield pd.DataFrame({"partition": [key[0]] * len(out_w), "window_no": out_w, "total": out_t})

    return update


def cumulative_window_totals(readings: DataFrame, length: int = 5, slide: int = 3) -> DataFrame:
    """Per queue partition, the running total of sliding count-window sums, fired every ``slide`` rows."""
    return (readings.select("partition", "offset", "temperature").groupBy("partition")
            .applyInPandasWithState(_window_totals(length, slide), WINDOW_OUT, WINDOW_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


SEQUENCE_OUT = "device_id string, partition int, offset long, seq long, expected long"


def _sequence(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches)).sort_values(["partition", "offset"], kind="stable")
    start = state.get[0] if state.exists else 0
    bad, expected, final = fold_violations(pdf["seq"].to_numpy(), start)
    state.update((int(final),))
    out = pdf.loc[bad, ["device_id", "partition", "offset", "seq"]].copy()
    out["expected"] = expected[bad]
    yield out


def sequence_violations_stream(keyed: DataFrame) -> DataFrame:
    """Streaming counter check: one integer of state (the expected value) per device."""
    return (keyed.select("device_id", "partition", "offset", "seq").groupBy("device_id")
            .applyInPandasWithState(_sequence, SEQUENCE_OUT, "expected long", "append",
                                    GroupStateTimeout.NoTimeout))
