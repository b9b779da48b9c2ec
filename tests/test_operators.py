"""Small hand-built inputs for each operator's rules, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ripple.functions.text import is_alphabetic, normalize_token, split_whitespace
from ripple.operators.aggregates import batch_totals, histogram_changelog
from ripple.operators.count_windows import (cumulative_totals, grouped_average, sliding_windows,
                                            tumbling_windows, window_deltas)
from ripple.operators.ordered import number_rows, running_total
from ripple.operators.ranking import latest_ranking, top_fraction, top_n
from ripple.operators.sequence_check import fold_violations
from ripple.operators.time_windows import slot_counts, trailing_window_counts, with_final_zero
from ripple.plans.interactions import mentions, watched_counts, window_counts
from ripple.plans.posts import passes_filter
from ripple.sources.edges import parse_edge_lines
from ripple.sources.lists import clean_word_list, watch_list_users
from ripple.sources.post_logs import parse_post_log
from ripple.sources.sensors import decode_messages, encode_readings

UTC = dt.timezone.utc


def ts(h, m=0, s=0, day=2):
    return dt.datetime(2016, 11, day, h, m, s, tzinfo=UTC)


# Graph ---------------------------------------------------------------------------

SMALL_GRAPH = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "f"), ("f", "a")]
EXPECTED_RANKS = {
    1: {"a": 1.425, "b": 0.716667, "c": 1.283333, "d": 0.575, "f": 1.0},
    2: {"a": 1.545417, "b": 0.9575, "c": 1.162917, "d": 0.695417},
    3: {"a": 0.64424, "b": 1.025736, "c": 1.401743, "d": 0.64424},
    10: {"a": 0.426032, "b": 0.392766, "c": 0.621599, "d": 0.426032},
}


def test_edge_parse_dirty_lines(spark):
    lines = spark.createDataFrame([("# comment",), ("",), ("   ",), ("1\t2",), ("  3  4 extra",), ("5",),
                                   ("6 6",), ("1\t2",), (" # not a comment? no: starts with #",)], "line string")
    edges, rejects = parse_edge_lines(lines)
    assert sorted(map(tuple, edges.collect())) == [("1", "2"), ("1", "2"), ("3", "4"), ("6", "6")]
    assert [r.line for r in rejects.collect()] == ["5"]


# Text ------------------------------------------------------------------------------

def test_tokens_normalise_and_filter(spark):
    df = spark.createDataFrame([("The #Spark spark, ##x @bob 2016 café #",)], "text string")
    words = (df.select(F.explode(split_whitespace("text")).alias("w"))
             .select(normalize_token("w").alias("w")).where(is_alphabetic("w")))
    stop = clean_word_list(spark.createDataFrame([("\tThe ",)], "word string"))
    kept = [r.w for r in words.join(stop.withColumnRenamed("word", "w"), "w", "left_anti").collect()]
    assert sorted(kept) == ["café", "spark"]


def test_split_whitespace_drops_empty_tokens(spark):
    df = spark.createDataFrame([(" a\t\tb\n c \x0b",), ("",)], "t string")
    assert [list(r.w) for r in df.select(split_whitespace("t").alias("w")).collect()] == [["a", "b", "c"], []]


def test_watch_list_first_line_only(spark):
    wl = spark.createDataFrame([(1, "1, 2,9,"), (2, "3")], "line_no int, line string")
    assert sorted(r.user for r in watch_list_users(wl).collect()) == [" 2", "1", "9"]


# Interactions -------------------------------------------------------------------------

def test_window_counts_and_mentions(spark):
    rows = [("1", "2", "2016-11-02 00:10:00", "MT"), ("3", "2", "2016-11-02 00:30:00", "MT"),
            ("1", "4", "2016-11-02 00:45:00", "MT"), ("1", "5", "2016-11-31 25:61:00", "MT"),
            ("1", "5", None, "MT"), (None, None, "2016-11-02 00:50:00", " mt")]
    df = spark.createDataFrame(rows, "user_a string, user_b string, ts string, interaction string")
    counts = {(r.window_start.strftime("%H:%M"), r.interaction): r["count"] for r in window_counts(df).collect()}
    assert counts == {("23:30", "MT"): 1, ("00:00", "MT"): 3, ("00:30", "MT"): 2,
                      ("00:00", " mt"): 1, ("00:30", " mt"): 1}
    assert sorted(r.user_b for r in mentions(df).collect()) == ["2", "2", "4", "5", "5"]


def test_watchlist_counts_exact_ids(spark):
    df = spark.createDataFrame([("1", "2", "x", "MT"), ("3", "2", "x", "MT"), ("1", "4", "x", "RT")],
                               "user_a string, user_b string, ts string, interaction string")
    users = spark.createDataFrame([("1",), ("9",)], "user string")
    assert [tuple(r) for r in watched_counts(df, users).collect()] == [("1", 2)]
    assert [tuple(r) for r in watched_counts(df, users, ["RT", "RE"]).collect()] == [("1", 1)]


# Posts ---------------------------------------------------------------------------------

def test_filter_lower_cases_hashtags_and_limits_friends(spark):
    df = spark.createDataFrame([(["Spark"], 99), (["Spark"], 100), (None, 1), (["x", None], 1), (["spark"], None)],
                               "hashtags array<string>, friends int")
    out = df.select(passes_filter(F.col("hashtags"), F.array(F.lit("spark")), F.col("friends"), F.lit(100)).alias("p"))
    assert [r.p for r in out.collect()] == [True, False, False, False, False]


def test_post_log_records(spark):
    # A made-up captured feed body for the test: junk before the first record,
    # a record spanning lines, trailing blank lines, a CST record.
    body = ("junk line\n"
            "Wed Nov 02 22:08:19 CDT 2016\tfirst line\nsecond line\n\n"
            "Sun Nov 06 01:30:00 CST 2016\tlast\n")
    logs = spark.createDataFrame([(7, body)], "log_id long, body string")
    rows = [tuple(r) for r in parse_post_log(logs).orderBy("record_no").collect()]
    assert [r[1] for r in rows] == [1, 2]
    assert rows[0][3] == "first line\nsecond line" and rows[1][3] == "last"
    assert rows[0][2] == dt.datetime(2016, 11, 3, 3, 8, 19)
    assert rows[1][2] == dt.datetime(2016, 11, 6, 7, 30, 0)


# Rankings ----------------------------------------------------------------------------

def test_top_n_and_validation(spark):
    df = spark.createDataFrame([("g", o, c) for o, c in zip("ABCDEFGH", range(1, 9))], "g string, obj string, n long")
    assert [r.obj for r in top_n(df, ["g"], "n", "obj", 2).orderBy("rank").collect()] == ["H", "G"]
    with pytest.raises(ValueError):
        top_n(df, ["g"], "n", "obj", 0)


def test_top_fraction_rules(spark):
    df = spark.createDataFrame([("i", "a", 5), ("i", "b", 3), ("i", "c", 3), ("i", "d", 1), ("i", "e", 1),
                                ("j", "z", 9)], "g string, w string, n long")
    kept = [(r.g, r.w) for r in top_fraction(df, ["g"], "n", "w").orderBy("g", "rank").collect()]
    assert kept == [("i", "a"), ("i", "b")]
    buckets = spark.createDataFrame([("i", 0, "a", 5), ("i", 0, "b", 4), ("i", 1, "c", 2), ("i", 1, "d", 1)],
                                    "g string, bucket int, w string, n long")
    assert sorted(r.w for r in top_fraction(buckets, ["g", "bucket"], "n", "w").collect()) == ["a", "c"]


def test_latest_ranking_replaces_and_prunes(spark):
    rows = [("A", 1, 1), ("A", 3, 2), ("B", 2, 1), ("Z", 5, 1), ("Z", 0, 2), ("C", 3, 1)]
    df = spark.createDataFrame(rows, "obj string, n long, seq long")
    assert [r.obj for r in latest_ranking(df, "obj", "n", "seq", 10).orderBy("rank").collect()] == ["A", "C", "B"]


# Rolling counts ---------------------------------------------------------------------------------

# Uses of one object in each slot, and its count over the trailing window then; None once it has left.
ROLLING_CASES = [
    (2, [4, 0, 0, 0, 6, 1], [4, 4, 0, None, 6, 7]),
    (3, [1, 0, 2, 0, 0, 0, 0], [1, 1, 3, 2, 2, 0, None]),
    (4, [5, 5, 0, 7, 1], [5, 10, 10, 17, 13]),
]


@pytest.mark.parametrize("slots,occurrences,expected", ROLLING_CASES)
def test_rolling_counts(spark, slots, occurrences, expected):
    rows = [("x", ts(0, i)) for i, n in enumerate(occurrences) for _ in range(n)]
    df = spark.createDataFrame(rows, "obj string, t timestamp")
    counts = with_final_zero(trailing_window_counts(slot_counts(df, "obj", "t", 60), "obj", 60, slots), "obj", 60)
    got = {r.window_end: r["count"] for r in counts.collect()}
    for i, want in enumerate(expected):
        assert got.get(ts(0, i + 1).replace(tzinfo=None)) == want


# Row-count windows ------------------------------------------------------------------------------

def numbered(spark, values, key="k"):
    df = spark.createDataFrame([(key, i, float(v)) for i, v in enumerate(values)], "k string, o long, v double")
    return number_rows(df, ["k"], ["o"], (F.col("o") / 7).cast("bigint"))


def test_number_rows_across_buckets(spark):
    rows = numbered(spark, range(50)).orderBy("o").collect()
    assert [r.row_no for r in rows] == list(range(1, 51))


def test_sliding_and_smoothed_windows(spark):
    w = sliding_windows(numbered(spark, range(1, 61)), ["k"], "v", 30, 10)
    assert [r.total for r in w.orderBy("window_no").collect()] == [55, 210, 465, 765, 1065, 1365]
    avg = [round(r.avg, 3) for r in grouped_average(w, ["k"], "total", 3).orderBy("group_no").collect()]
    assert avg == [243.333, 1065.0]


def test_cumulative_window_sum(spark):
    w = sliding_windows(numbered(spark, range(1, 11)), ["k"], "v", 5, 3)
    assert [r.total for r in w.orderBy("window_no").collect()] == [6, 20, 35]
    c = cumulative_totals(w, ["k"], "total", bucket_size=2)
    assert [r.cumulative for r in c.orderBy("window_no").collect()] == [6, 26, 61]


def test_tumbling_and_deltas(spark):
    t = tumbling_windows(numbered(spark, range(1, 11)), ["k"], "v", 3)
    assert [r.total for r in t.orderBy("window_no").collect()] == [6, 15, 24]
    d = window_deltas(numbered(spark, range(1, 51)), ["k"], "v", 30, 10).orderBy("window_no").collect()
    assert [(r.added_n, r.expired_n) for r in d] == [(10, 0), (10, 0), (10, 0), (10, 10), (10, 10)]
    assert d[3].expired_sum == sum(range(1, 11))


def test_chained_running_sum(spark):
    df = spark.createDataFrame([("k", i, float(v)) for i, v in enumerate([1, 2, 3])], "k string, o long, v double")
    first = running_total(df, ["k"], ["o"], F.col("o"), F.col("v"), "s1")
    second = running_total(first, ["k"], ["o"], F.col("o"), F.col("s1"), "s2").orderBy("o").collect()
    assert [r.s1 for r in second] == [1, 3, 6] and [r.s2 for r in second] == [1, 4, 10]


# Batches, histograms, sequences ----------------------------------------------------------------------

def test_batch_totals(spark):
    df = spark.createDataFrame([(b,) for b, n in [(1, 9), (2, 7), (3, 3)] for _ in range(n)], "b long")
    rows = batch_totals(df, F.col("b"), bucket_size=2).orderBy("batch_id").collect()
    assert [(r["count"], r.total) for r in rows] == [(9, 9), (7, 16), (3, 19)]


def test_histogram_changelog(spark):
    occ = [("w", 1)] * 9 + [("w", 2)] * 3 + [("w", 3)] * 3
    df = spark.createDataFrame(occ, "word string, b long")
    got = sorted((r.batch_id, r.bucket, r.keys) for r in histogram_changelog(df, "word", "b").collect())
    assert got == [(1, 0, 1), (2, 0, 0), (2, 1, 1)]


def test_sequence_fold_keeps_expectation():
    import numpy as np
    bad, expected, final = fold_violations(np.array([0, 1, 3, 4, 2, 3]))
    assert bad.tolist() == [False, False, True, True, False, False]
    assert expected.tolist() == [0, 1, 2, 2, 2, 3] and final == 4


# Joins ---------------------------------------------------------------------------------------------


# Sensor messages ---------------------------------------------------------------------------------------

def test_decode_and_encode_round_trip(spark):
    msgs = [("/users/u1/attic/dv1", 0, 0, "dv1#0", "17.5/46.7"), ("users/u1/attic/dv1", 0, 1, "dv1#1", "1.0/2.0"),
            ("/users/u1/attic/dv1", 0, 2, "dv1#x", "1.0/2.0"), ("/users/u1/attic/dv1", 0, 3, "dv1#2", "nan/"),
            ("/users/u1/attic/dv1", 0, 4, "dv1#3", "21.5/40.0/7"), ("/users/u1/attic/dv1", 0, 5, "dv1#4", "-2.2/65.2")]
    df = spark.createDataFrame([(t, p, o, ts(0), k.encode(), v.encode()) for t, p, o, k, v in msgs],
                               "topic string, partition int, offset long, ts timestamp, key binary, value binary")
    readings, rejects = decode_messages(df)
    assert sorted(r.offset for r in readings.collect()) == [0, 5]
    assert sorted((r.offset, r.reason) for r in rejects.collect()) == [
        (1, "bad topic"), (2, "bad key"), (3, "bad value"), (4, "bad value")]
    enc = {r.offset: (r.topic, bytes(r.payload)) for r in encode_readings(readings).collect()}
    assert enc == {0: ("/users/u1/attic/dv1", b"17.5/46.7"), 5: ("/users/u1/attic/dv1", b"-2.2/65.2")}


def test_keyword_collector_rules(spark):
    from ripple.plans.posts import collect_keyword_posts
    # Made-up posts for the test.
    df = spark.createDataFrame([("en", "Spark is FAST", 0), ("en", "spark, fast", 1), ("fr", "spark fast", 2),
                                ("en", "big data  spark", 3), (None, "spark fast", 4)],
                               "lang string, text string, _row long").withColumn("_file", F.lit("posts"))
    got = [r.text for r in collect_keyword_posts(df, ["SPARK fast", "Big Data"], 10).collect()]
    assert sorted(got) == ["Spark is FAST", "big data spark"]
    assert len(collect_keyword_posts(df, [], 10).collect()) == 5  # without keywords, posts in any language pass
    capped = [r.text for r in collect_keyword_posts(df, [], 2).collect()]
    assert sorted(capped) == ["Spark is FAST", "spark, fast"]
