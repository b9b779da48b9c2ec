"""Joins, rankings, sessions and graph walks on hand-worked rows."""

import datetime as dt
import random
from pathlib import Path

from pyspark.sql import functions as F
from ripple.operators.ordered import latest_before
from ripple.operators.ranking import top_n_over_time
from ripple.operators.time_windows import session_starts
from ripple.plans.ops import host_snapshot_join, host_snapshot_rejects
from ripple.session import read_table
from ripple.sinks.snapshots import SnapshotTable
from ripple.streaming.hosts import run_host_snapshot_join
from ripple.streaming.tables import run_merged_rankings, run_upper_word_count
from tests.conftest import sf_dir
from tests.support import spark_rows


def test_stream_join_equals_the_table_across_a_restart(spark, tmp_path):
    """A made-up snapshot two days later lets every earlier one be decided."""
    counters = read_table(spark, sf_dir("sf0.001"), "host_counters", spread=False).orderBy("ts").coalesce(1)
    newest = counters.agg(F.max("ts")).first()[0]
    middle = newest - dt.timedelta(hours=9)
    landing, out, rejects, state = (str(tmp_path / n) for n in ("landing", "out", "rejects", "state"))
    late = spark.createDataFrame([("end", newest + dt.timedelta(days=d), "diskstats", "8 0 sda" + " 1" * 11) for d in (2, 4)], counters.schema)
    for part in (counters.where(F.col("ts") <= middle), counters.where(F.col("ts") > middle).union(late.limit(1)), late):
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(counters.schema).parquet(landing)
        run_host_snapshot_join(spark, stream, out, rejects, state, available_now=True).awaitTermination()
    read = lambda path: spark.read.parquet(*(str(p) for p in Path(path).glob("batch=*"))).where("host != 'end'")
    assert spark_rows(read(out)) == spark_rows(host_snapshot_join(spark, sf_dir("sf0.001")))
    assert spark_rows(read(rejects)) == spark_rows(host_snapshot_rejects(spark, sf_dir("sf0.001")))


def test_counts_hold_until_the_next_entry(spark):
    pick = random.Random(4)
    entries = [(f"t{pick.randrange(12)}", pick.randrange(6), pick.randrange(100, 160), i) for i in range(150)]
    periods = sorted({p for *_, p, _ in entries if p % 3} | {175})
    expected = []
    for period in periods:
        latest = {}
        for tag, count, _, _ in sorted((e for e in entries if e[2] <= period), key=lambda e: (e[2], e[3])):
            latest[tag] = count
        best = sorted((-c, t) for t, c in latest.items() if c)[:3]
        expected += [(period, rank, t, -c) for rank, (c, t) in enumerate(best, 1)]
    frame = spark.createDataFrame(pick.sample(entries, len(entries)), "tag string, n int, period long, at int")
    found = top_n_over_time(frame, spark.createDataFrame([(p,) for p in periods * 2], "period long"), "tag", "n", ["period", "at"], 3)
    assert sorted(map(tuple, found.collect())) == expected


def test_published_ranking_ignores_late_reports(spark, tmp_path):
    landing, root, state = (str(tmp_path / n) for n in ("landing", "root", "state"))
    schema = "report_id long, ranker string, emitted_at timestamp, rankings array<struct<hashtag string, count long>>"
    at = lambda minute: dt.datetime(2016, 11, 2, 0, minute)
    batches = [[(1, "r", at(5), [("a", 9), ("b", 4)])], [(2, "s", at(9), [("a", 0), ("c", 3), (None, 8), ("d", -1)])], [(3, "r", at(7), [("a", 7), ("b", 5)])]]
    published = []
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
        run_merged_rankings(spark, spark.readStream.schema(schema).parquet(landing), root, state, available_now=True).awaitTermination()
        published.append([tuple(r) for r in SnapshotTable(spark, root + "/ranking").read().collect()])
    assert published == [[("a", 9), ("b", 4)], [("b", 4), ("c", 3)], [("b", 5), ("c", 3)]]


def test_chosen_word_is_kept_as_a_table(spark, tmp_path):
    landing, root, state = (str(tmp_path / n) for n in ("landing", "root", "state"))
    for texts, count in ((["The the\tTHE, the", "a"], 2), (["tHE"], 3)):
        spark.createDataFrame([(t,) for t in texts], "text string").write.mode("append").parquet(landing)
        run_upper_word_count(spark, spark.readStream.schema("text string").parquet(landing), root, state, available_now=True).awaitTermination()
        assert [tuple(r) for r in SnapshotTable(spark, root).read().collect()] == [("THE", count)]


def test_latest_row_before_each_question(spark):
    """The last of equally late rows counts, and rows of one key are never paired."""
    pick = random.Random(8)
    asked = [(pick.randrange(3), pick.randrange(9), i) for i in range(80)]
    made = [(pick.randrange(3), pick.randrange(9), i) for i in range(25)]
    expected = {i: max(((t, v) for k, t, v in made if k == key and t < at), default=None) for key, at, i in asked}
    found = latest_before(spark.createDataFrame(asked, "k int, at int, id int"), spark.createDataFrame(made, "k int, at int, v int"), ["k"], "at", "v")
    assert {r.id: tuple(r.latest) for r in found.collect()} == {i: best for i, best in expected.items() if best}
    assert "Join" not in found._jdf.queryExecution().toString()


def test_sessions_span_buckets_and_end_after_the_gap(spark):
    at = lambda minute: dt.datetime(2016, 11, 2) + dt.timedelta(minutes=minute)
    minutes = [50, 50, 80, 110, 140, 171, 171, 300]  # 30 minutes apart is one session, 31 is not
    rows = spark.createDataFrame([("a", at(m)) for m in minutes] + [("b", at(60))], "who string, at timestamp")
    found = session_starts(rows, "who", "at", 1800).collect()
    starts = sorted((r.who, r["at"], r.session_start) for r in found)
    assert starts == [("a", at(m), at(50 if m <= 140 else 171 if m < 300 else 300)) for m in minutes] + [("b", at(60), at(60))]
