"""Bucketed row numbers and running totals equal a plain sequential computation."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ripple.operators.ordered import running_max, running_total

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 50), st.integers(-5, 20)),
                min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.integers(1, 9))
def test_running_totals_match_sequential(spark, rows, width):
    # Distinct order values per key keep the expected numbering unambiguous.
    seen, data = set(), []
    for k, o, v in rows:
        if (k, o) not in seen:
            seen.add((k, o))
            data.append((k, o, v))
    df = spark.createDataFrame(data, "k string, o long, v long")
    bucket = (F.col("o") / F.lit(width)).cast("bigint")
    got_n = {(r.k, r.o): r.n for r in running_total(df, ["k"], ["o"], bucket, None, "n").collect()}
    got_s = {(r.k, r.o): r.s for r in running_total(df, ["k"], ["o"], bucket, F.col("v"), "s").collect()}
    got_m = {(r.k, r.o): r.m for r in running_max(df, ["k"], ["o"], bucket, F.col("v"), "m", False).collect()}
    for key in {k for k, _, _ in data}:
        ordered = sorted((o, v) for k, o, v in data if k == key)
        total, best = 0, None
        for i, (o, v) in enumerate(ordered, 1):
            assert got_m[(key, o)] == best
            total += v
            best = v if best is None else max(best, v)
            assert got_n[(key, o)] == i
            assert got_s[(key, o)] == total
