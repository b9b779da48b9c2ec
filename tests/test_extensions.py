"""Sources, sinks and extension points: round trips and small hand-built cases."""

import datetime as dt
import json

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ripple.functions.text import drop_blank_records, format_record
from ripple.operators.aggregates import count_changelog, merge_latest_partials, observed
from ripple.operators.extend import register_sql_functions, register_table_functions, two_phase_aggregate
from ripple.plans.exports import POST_AVRO_SCHEMA, avro_export
from ripple.session import read_table
from ripple.sinks.files import read_sequence_file, write_sequence_file
from ripple.sinks.snapshots import SnapshotTable
from ripple.sources.posts import POST_SCHEMA, read_posts_json
from ripple.sources.queue import decode_records
from tests.conftest import sf_dir
from tests.support import spark_rows


def test_sql_functions_and_table_function(spark):
    register_sql_functions(spark)
    register_table_functions(spark)
    row = spark.sql("SELECT normalize_token('#SpArk') a, is_word('café') b, is_word('hello,') c, "
                    "collapse_whitespace('a \\t\\n b') d").first()
    assert tuple(row) == ("spark", True, False, "a b")
    spark.createDataFrame([(1, "x  y")], "id int, t string").createOrReplaceTempView("ext_texts")
    rows = spark.sql("SELECT id, s.position, s.word FROM ext_texts, LATERAL split_words(t) s").collect()
    assert [tuple(r) for r in rows] == [(1, 1, "x"), (1, 2, "y")]


def test_two_phase_aggregate_matches_builtin(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").cast("double").alias("v")).repartition(5)
    got = two_phase_aggregate(df, "k", "v", lambda s: s.sum(), lambda s: s.sum(), "double")
    want = df.groupBy("k").agg(F.sum("v").alias("v"))
    assert spark_rows(got) == spark_rows(want)


def test_blank_records_and_format(spark):
    df = spark.createDataFrame([("a", "b"), ("a", " \t"), (None, "b"), ("x", "y")], "p string, q string")
    kept = drop_blank_records(df, ["p", "q"])
    assert sorted(tuple(r) for r in kept.collect()) == [("a", "b"), ("x", "y")]
    assert [r.s for r in df.select(format_record(["p", "q"], "|").alias("s")).collect()] == ["a|b", "a| \t", "|b", "x|y"]


def test_merge_latest_partials_and_changelog(spark):
    parts = spark.createDataFrame([("w", "s1", 3, 1), ("w", "s1", 5, 2), ("w", "s2", 4, 1)],
                                  "key string, src string, n long, seq long")
    assert merge_latest_partials(parts, "key", "src", "n", "seq").first().total == 9
    occ = spark.createDataFrame([("a", 1), ("a", 1), ("a", 3), ("b", 3)], "w string, b long")
    got = sorted(tuple(r) for r in count_changelog(occ, "w", "b").collect())
    assert got == [(1, "a", 2, 0), (3, "a", 3, 2), (3, "b", 1, 0)]


def test_observed_rows(spark):
    obs = Observation("rows_seen")
    df = spark.range(42).observe(obs, F.count(F.lit(1)).alias("rows"))
    df.count()
    assert obs.get["rows"] == 42
    assert observed(spark.range(3), "x").count() == 3


def test_posts_json_round_trip(spark, scratch_dir):
    posts = read_table(spark, sf_dir("sf0.001"), "posts", spread=False).select(*POST_SCHEMA.fieldNames())
    posts.write.json(scratch_dir + "/json")
    back = read_posts_json(spark, scratch_dir + "/json")
    assert spark_rows(back) == spark_rows(posts)


def test_avro_and_sequence_round_trips(spark, scratch_dir):
    back = avro_export(spark, sf_dir("sf0.001"), scratch_dir + "/avro")
    names = [f["name"] for f in json.loads(POST_AVRO_SCHEMA)["fields"]]
    assert back.columns == names
    posts = read_table(spark, sf_dir("sf0.001"), "posts", spread=False)
    flat = posts.select("post_id", "created_at", "text", "lang", "hashtags",
                        F.col("user.id").alias("user_id"), F.col("user.friends_count").alias("friends_count"))
    assert spark_rows(back) == spark_rows(flat)
    pairs = spark.createDataFrame([("k1", "v\n1"), ("k2", "")], "k string, v string")
    write_sequence_file(pairs, "k", "v", scratch_dir + "/seq")
    assert sorted(tuple(r) for r in read_sequence_file(spark, scratch_dir + "/seq").collect()) == [
        ("k1", "v\n1"), ("k2", "")]


def test_decode_queue_records(spark):
    msgs = read_table(spark, sf_dir("sf0.001"), "sensor_messages", spread=False)
    kv = decode_records(msgs, "key_value", with_position=True)
    assert kv.columns == ["topic", "partition", "offset", "key", "value"]
    assert kv.where(F.col("key").isNull()).count() == 0


def test_snapshot_versions(spark, scratch_dir):
    table = SnapshotTable(spark, scratch_dir + "/t")
    assert table.read() is None
    assert table.commit(spark.range(3), 5)
    assert not table.commit(spark.range(4), 5)
    assert not table.commit(spark.range(4), 4)
    assert table.read().count() == 3 and table.committed() == [5]
