"""Jobs whose result has no exact SQL statement, checked against brute force
computed in plain Python or against exact counts within the promised error."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from ripple.plans import interactions
from ripple.session import table_path
from tests.conftest import sf_dir
from tests.support import duckdb_frame, spark_rows


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_active_users_estimate_within_five_percent(spark, data):
    folder = sf_dir(data)
    exact = {r[0]: r[1] for r in duckdb_frame(interactions.DISTINCT_ACTIVE_USERS_EXACT_SQL, folder)
             .itertuples(index=False)}
    approx = {r[0]: r[1] for r in spark_rows(interactions.distinct_active_users_approx(spark, folder))}
    assert {k.replace(tzinfo=None) if hasattr(k, "tzinfo") else k for k in exact} == set(approx)
    for k, v in exact.items():
        assert abs(approx[k.to_pydatetime()] - v) <= 0.05 * v


def _parse(ts):
    try:
        if ts is None or len(ts) != 19 or not (ts[4] == "-" and ts[7] == "-" and ts[10] == " "):
            return None
        return dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_late_counts_match_row_by_row_watermark(spark):
    folder = sf_dir("sf0.001")
    table = pq.read_table(table_path(folder, "interactions")).to_pylist()
    lateness = dt.timedelta(hours=1)
    seen_max = None
    want = {}
    for row in table:
        t = _parse(row["ts"])
        if t is None:
            continue
        late = seen_max is not None and t < seen_max - lateness
        seen_max = t if seen_max is None else max(seen_max, t)
        start = t.replace(minute=0 if t.minute < 30 else 30, second=0)
        for w in (start, start - dt.timedelta(minutes=30)):
            c = want.setdefault((w, row["interaction"]), [0, 0])
            c[1 if late else 0] += 1
    got = {(r[0], r[2]): [r[3], r[4]] for r in spark_rows(interactions.late_interaction_counts(spark, folder))}
    assert got == want
