"""Streams give the same answers as the batch jobs, also across restarts and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ripple.plans import interactions as inter
from ripple.plans import posts as post_jobs
from ripple.plans import sensors as sensor_jobs
from ripple.session import read_table
from ripple.sinks.snapshots import SnapshotTable
from ripple.streaming import interactions as stream_inter
from ripple.streaming.posts import run_interval_top_words
from ripple.streaming.state import chained_running_sums, cumulative_window_totals, sequence_violations_stream
from ripple.streaming.tables import apply_counter_batch, apply_global_count_batch, run_counter_table
from ripple.plans.trending import hashtag_counter_table
from ripple.sources.sensors import key_device, key_sequence
from tests.conftest import sf_dir
from tests.support import spark_rows

NULL = "\\N"
CSV_OPTS = {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": NULL}


def write_csv_parts(df, folder, parts):
    """Write ``df`` as ``parts`` headerless CSV files, one write per file so they land in order."""
    n = df.count()
    numbered = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = numbered.approxQuantile("_i", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None, *bounds, None]
    for i in range(parts):
        part = numbered
        if edges[i] is not None:
            part = part.where(F.col("_i") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_i") <= edges[i + 1])
        part.drop("_i").coalesce(1).write.mode("append").options(**CSV_OPTS).csv(folder)
    return n


@pytest.fixture(scope="module")
def interactions_csv(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("interactions_csv"))
    rows = read_table(spark, sf_dir("sf0.001"), "interactions", spread=False)
    write_csv_parts(rows, folder + "/first", 3)
    write_csv_parts(rows, folder + "/second", 1)
    return folder, rows


def test_window_counts_stream_restart(spark, interactions_csv, tmp_path):
    folder, rows = interactions_csv
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    os.makedirs(landing)
    for name in os.listdir(folder + "/first"):
        if name.endswith(".csv"):
            os.link(os.path.join(folder, "first", name), os.path.join(landing, name))
    stream_inter.run_window_counts(spark, landing, out, cp, available_now=True,
                                   max_files_per_trigger=1, null_value=NULL).awaitTermination()
    assert spark_rows(spark.read.parquet(out)) == spark_rows(inter.window_counts(rows))
    for name in os.listdir(folder + "/second"):
        if name.endswith(".csv"):
            os.link(os.path.join(folder, "second", name), os.path.join(landing, "b-" + name))
    stream_inter.run_window_counts(spark, landing, out, cp, available_now=True, null_value=NULL).awaitTermination()
    twice = rows.unionByName(rows)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(inter.window_counts(twice))


def test_mentions_and_watchlist_streams(spark, interactions_csv, tmp_path):
    folder, rows = interactions_csv
    src = folder + "/first"
    out, cp = str(tmp_path / "m"), str(tmp_path / "mcp")
    stream_inter.run_mentions(spark, src, out, cp, available_now=True, null_value=NULL).awaitTermination()
    stream_inter.run_mentions(spark, src, out, cp, available_now=True, null_value=NULL).awaitTermination()
    assert spark_rows(spark.read.parquet(out)) == spark_rows(inter.mentions(rows))
    wl = read_table(spark, sf_dir("sf0.001"), "watch_list", spread=False)
    out2, cp2 = str(tmp_path / "w"), str(tmp_path / "wcp")
    stream_inter.run_watchlist(spark, src, wl, out2, cp2, available_now=True, null_value=NULL).awaitTermination()
    assert spark_rows(spark.read.parquet(out2)) == spark_rows(inter.watchlist_activity(spark, sf_dir("sf0.001")))


def test_counter_table_skips_replays(spark, tmp_path):
    posts = read_table(spark, sf_dir("sf0.001"), "posts")
    table = SnapshotTable(spark, str(tmp_path / "counters"))
    first = posts.where(F.col("created_at") < F.lit("2016-11-03 00:00:00").cast("timestamp"))
    second = posts.where(F.col("created_at") >= F.lit("2016-11-03 00:00:00").cast("timestamp"))
    assert apply_counter_batch(table, first, 0)
    assert apply_counter_batch(table, second, 1)
    assert not apply_counter_batch(table, second, 1)
    got = table.read().select("tag", F.col("uses").cast("bigint").alias("uses"), "last_seen")
    assert spark_rows(got) == spark_rows(hashtag_counter_table(spark, sf_dir("sf0.001")))


def test_counter_table_stream(spark, tmp_path):
    src = sf_dir("sf0.001")
    schema = read_table(spark, src, "posts", spread=False).schema
    posts = spark.readStream.schema(schema).option("pathGlobFilter", "posts.parquet").parquet(src)
    root, cp = str(tmp_path / "t"), str(tmp_path / "cp")
    run_counter_table(spark, posts, root, cp, available_now=True).awaitTermination()
    run_counter_table(spark, posts, root, cp, available_now=True).awaitTermination()
    got = SnapshotTable(spark, root).read().select("tag", F.col("uses").cast("bigint").alias("uses"), "last_seen")
    assert spark_rows(got) == spark_rows(hashtag_counter_table(spark, src))


def test_global_count_replay(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "g"))
    rows = spark.range(9)
    assert apply_global_count_batch(table, rows, 0)
    assert apply_global_count_batch(table, spark.range(7), 1)
    assert not apply_global_count_batch(table, spark.range(7), 1)
    assert apply_global_count_batch(table, spark.range(3), 2)
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [(0, 9, 9), (1, 7, 16), (2, 3, 19)]


@pytest.fixture(scope="module")
def readings_files(spark, tmp_path_factory):
    """Decoded readings written as three files in offset order, for streaming."""
    folder = str(tmp_path_factory.mktemp("readings"))
    readings = sensor_jobs.readings(spark, sf_dir("sf0.01"))
    for lo, hi in [(0, 100), (100, 400), (400, 10 ** 12)]:
        (readings.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1)
         .write.mode("append").parquet(folder))
    return folder, readings.schema


def test_running_sums_stream_equals_batch(spark, readings_files, tmp_path):
    folder, schema = readings_files
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out, cp = str(tmp_path / "o"), str(tmp_path / "cp")
    (chained_running_sums(stream).writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", cp).trigger(availableNow=True).start().awaitTermination())
    got = spark_rows(spark.read.parquet(out))
    want = spark_rows(sensor_jobs.chained_running_sum(spark, sf_dir("sf0.01")))
    assert len(got) == len(want)
    assert all(g[:2] == w[:2] and abs(g[2] - w[2]) < 1e-6 and abs(g[3] - w[3]) < 1e-3 for g, w in zip(got, want))
    out2, cp2 = str(tmp_path / "o2"), str(tmp_path / "cp2")
    (cumulative_window_totals(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder))
     .writeStream.format("parquet").option("path", out2).option("checkpointLocation", cp2)
     .trigger(availableNow=True).start().awaitTermination())
    got2 = spark_rows(spark.read.parquet(out2))
    want2 = spark_rows(sensor_jobs.cumulative_window_sum(spark, sf_dir("sf0.01")))
    assert len(got2) == len(want2)
    assert all(g[:2] == w[:2] and abs(g[2] - w[2]) < 1e-6 for g, w in zip(got2, want2))


def test_sequence_check_stream_equals_batch(spark, readings_files, tmp_path):
    src = sf_dir("sf0.01")
    msgs = read_table(spark, src, "sensor_messages", spread=False)
    folder = str(tmp_path / "msgs")
    keyed = (msgs.select(key_device("key").alias("device_id"), key_sequence("key").alias("seq"), "partition", "offset")
             .where(F.col("seq").isNotNull()))
    for lo, hi in [(0, 200), (200, 10 ** 12)]:
        keyed.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(keyed.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out, cp = str(tmp_path / "o"), str(tmp_path / "cp")
    (sequence_violations_stream(stream).writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", cp).trigger(availableNow=True).start().awaitTermination())
    # Files split by offset keep each device's arrival order (partition, offset) only
    # when a device stays in one partition, which the counter feed does.
    assert spark_rows(spark.read.parquet(out)) == spark_rows(sensor_jobs.sensor_sequence_check(spark, src))


def test_interval_top_words_stream_closed_intervals(spark, tmp_path):
    src = sf_dir("sf0.001")
    posts_schema = read_table(spark, src, "posts", spread=False).schema
    stream = spark.readStream.schema(posts_schema).option("pathGlobFilter", "posts.parquet").parquet(src)
    stop = read_table(spark, src, "stop_words", spread=False)
    out, cp = str(tmp_path / "o"), str(tmp_path / "cp")
    run_interval_top_words(spark, stream, lambda: read_table(spark, src, "filter_controls", spread=False), stop,
                           out, cp, lateness="16 minutes", available_now=True).awaitTermination()
    batch = post_jobs.interval_top_words(spark, src)
    cutoff = batch.agg(F.max("interval_start")).first()[0]
    got = spark.read.parquet(out + "/words").select("interval_start", "rank", "word", "count")
    closed = F.col("interval_start") < F.lit(cutoff) - F.expr("INTERVAL 17 MINUTES")
    assert spark_rows(got.where(closed)) == spark_rows(batch.where(closed))
    folders = [f for f in os.listdir(out + "/words") if f.startswith("interval=")]
    assert folders and all(len(f.split("=")[1]) >= 4 and f.split("=")[1].isdigit() for f in folders)
    texts = (spark.read.option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false")
             .option("ignoreTrailingWhiteSpace", "false").schema("interval_start timestamp, text string")
             .csv(out + "/posts").select("interval_start", "text"))
    batch_texts = post_jobs.interval_posts(spark, src)
    assert spark_rows(texts.where(closed)) == spark_rows(batch_texts.where(closed))


def test_keyword_collector_stops_at_cap(spark, tmp_path):
    from ripple.streaming.words import collected_count, run_keyword_collector, stop_when_full
    src = sf_dir("sf0.001")
    schema = read_table(spark, src, "posts", spread=False).schema
    posts = spark.readStream.schema(schema).option("pathGlobFilter", "posts.parquet").parquet(src)
    out, cp = str(tmp_path / "kept"), str(tmp_path / "cp")
    query = run_keyword_collector(spark, posts, [], 50, out, cp, rows_per_file=20, available_now=True)
    stop_when_full(spark, query, out, 50, poll_seconds=1)
    assert collected_count(spark, out) == 50
    assert spark.read.text(out).count() == 50
    assert len([f for f in os.listdir(out) if f.endswith(".txt")]) >= 3


def test_pair_join_stream(spark, readings_files, tmp_path):
    from ripple.streaming.sensors import run_pair_join
    folder, schema = readings_files
    stream = spark.readStream.schema(schema).parquet(folder)
    out = str(tmp_path / "pairs")
    run_pair_join(stream, out, str(tmp_path / "cp"), available_now=True).awaitTermination()
    found, expected = set(spark_rows(spark.read.parquet(out))), set(spark_rows(sensor_jobs.sensor_pair_join(spark, sf_dir("sf0.01"))))
    assert expected <= found and len({row[:2] for row in found}) == spark.read.parquet(out).count()


def test_profile_table_batches_and_replay(spark, tmp_path):
    from ripple.plans.trending import user_profile_upsert
    from ripple.streaming.tables import apply_profile_batch
    src = sf_dir("sf0.001")
    posts = read_table(spark, src, "posts", spread=False)
    day = F.lit("2016-11-03 00:00:00").cast("timestamp")
    table = SnapshotTable(spark, str(tmp_path / "users"))
    assert apply_profile_batch(table, posts.where(F.col("created_at") < day), 0)
    assert apply_profile_batch(table, posts.where(F.col("created_at") >= day), 1)
    assert not apply_profile_batch(table, posts.where(F.col("created_at") >= day), 1)
    assert spark_rows(table.read().drop("post_id")) == spark_rows(user_profile_upsert(spark, src))


def test_profile_of_the_larger_post_id_wins_a_tie_across_batches(spark, tmp_path):
    from ripple.streaming.tables import apply_profile_batch
    table = SnapshotTable(spark, str(tmp_path / "users"))
    schema = "post_id long, created_at timestamp, user struct<id:long,screen_name:string,friends_count:int,followers_count:long>"
    when = dt.datetime(2016, 11, 2, 12)
    for batch, post in enumerate([(2, when, (7, "later", 1, 1)), (1, when, (7, "earlier", 1, 1))]):
        apply_profile_batch(table, spark.createDataFrame([post], schema), batch)
    assert [r.screen_name for r in table.read().collect()] == ["later"]


def test_route_and_late_count_streams(spark, interactions_csv, tmp_path):
    from ripple.plans.interactions import route_of
    folder, rows = interactions_csv
    src = folder + "/first"
    out = str(tmp_path / "routes")
    stream_inter.run_routes(spark, src, out, str(tmp_path / "cp"), available_now=True,
                            null_value=NULL).awaitTermination()
    got = spark.read.parquet(out).select("route", "user_a", "user_b", "ts", "interaction")
    want = rows.select(route_of(F.col("interaction")).alias("route"), "user_a", "user_b", "ts", "interaction")
    assert spark_rows(got) == spark_rows(want)
    assert sorted(os.listdir(out)) == ["_spark_metadata", "route=MT", "route=RE", "route=RT", "route=other"]
    late = str(tmp_path / "late")
    query = stream_inter.run_late_counts(spark, src, late, str(tmp_path / "cp2"), lateness="1 hour",
                                         available_now=True, null_value=NULL)
    query.awaitTermination()
    progress = [p for p in query.recentProgress if p.get("stateOperators")]
    assert progress and all("numRowsDroppedByWatermark" in p["stateOperators"][0] for p in progress)
    closed = spark.read.parquet(late)
    assert closed.count() > 0
    total = closed.agg(F.sum("count")).first()[0]
    assert 0 < total <= 2 * inter.timed_interactions(rows).count()
