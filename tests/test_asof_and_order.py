"""Expected rows worked out by hand for joins and caps that depend on time and order."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from ripple.operators.time_windows import session_starts
from ripple.plans.posts import attach_controls, keyword_collector

START = dt.datetime(2016, 11, 2, 12)
CONTROL = "control_id long, valid_from timestamp, kind string, tags array<string>, max_friends int"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_last_control_holds_for_good_and_far_dates_do_no_harm(spark):
    controls = spark.createDataFrame([
        (1, at(0), "tags", ["a"], None), (2, at(0), "limit", None, 10),
        (3, at(5), "tags", ["b"], None), (3, at(5), "tags", ["b"], None), (4, at(5), "tags", ["c"], None)], CONTROL)
    times = [at(-1), at(0), at(4.99), at(5), at(60 * 24 * 300), dt.datetime(9990, 1, 1)]
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "post_id long, created_at timestamp")
    found = {r.post_id: (r.tags, r.max_friends) for r in attach_controls(posts, controls).collect()}
    assert found == {1: (["a"], 10), 2: (["a"], 10), 3: (["c"], 10), 4: (["c"], 10), 5: (["c"], 10)}


def test_collector_keeps_the_first_posts_in_file_order(spark, tmp_path):
    """The later file is the larger one, which a scan reads first."""
    posts = spark.range(900).select(
        F.format_string("post %d", "id").alias("text"), F.when(F.col("id") % 3 == 0, "de").otherwise("en").alias("lang"), "id")
    folder = str(tmp_path / "posts.parquet")
    for low, high, name in ((0, 100, "part-0"), (100, 900, "part-1")):
        posts.where(F.col("id").between(low, high - 1)).coalesce(1).write.parquet(str(tmp_path / name))
        (tmp_path / "posts.parquet").mkdir(exist_ok=True)
        next((tmp_path / name).glob("part-*.parquet")).rename(f"{folder}/{name}.parquet")
    english = [f"post {i}" for i in range(900) if i % 3]
    for cap in (1, 11, 66, 67, 200, 5000):
        assert sorted(r.text for r in keyword_collector(spark, str(tmp_path), ["post"], cap).collect()) == sorted(english[:cap])


def test_sessions_place_each_time_once(spark):
    rows = spark.sql("select string(id div 1000) as who, timestamp_seconds(600 * (id % 5) + if(id % 5 > 2, 1900, 0)) as at from range(1000)")
    placed = session_starts(rows, "who", "at", 1800)
    assert sorted(r["count"] for r in placed.groupBy("session_start").count().collect()) == [400, 600]
    assert re.search(r"Aggregate \[who#\d+, at#\d+\]", placed._jdf.queryExecution().optimizedPlan().toString())


def test_sessions_are_found_from_one_row_for_half_an_hour(spark):
    pick = random.Random(4)
    times = {who: sorted(pick.choice([-1, 1]) * pick.randrange(10 ** 6) ** 2 // 400_000 for _ in range(400)) for who in "ab"}
    rows = spark.createDataFrame([(who, t, str(t % 3)) for who, ts in times.items() for t in ts] + [(None, 5, "x"), ("a", None, "x")], "who string, t long, to string")
    placed = session_starts(rows.withColumn("at", F.timestamp_seconds("t")), "who", "at", 1800)
    expected, start = [], None
    for who, ts in times.items():
        for before, t in zip([None, *ts], ts):
            start = t if before is None or t - before > 1800 else start
            expected.append((who, t, str(t % 3), start))
    assert len({e[3] for e in expected}) > 20
    found = placed.select("who", "t", "to", F.unix_seconds("session_start")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    # Slots are put in order, of which only the first and last time are known.
    assert re.search(r"Aggregate \[who#\d+, at#\d+\], \[.*min\(_time#\d+\)", placed._jdf.queryExecution().optimizedPlan().toString())
