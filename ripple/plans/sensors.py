"""Jobs over the home-sensor message dump: decode and encode, extremes,
duplicate keys, sequence checks, event-time and row-count windows, running sums.

Row-count windows number the readings of each queue partition in offset
order. Numbering uses buckets of ``OFFSET_BUCKET`` offsets, so one busy
partition is still numbered by many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.time import floor_seconds
from ripple.operators.aggregates import arg_extremes
from ripple.operators.count_windows import (cumulative_totals, grouped_average, sliding_windows,
                                            tumbling_windows, window_deltas)
from ripple.operators.joins import pair_join, repeated_keys
from ripple.operators.ordered import number_rows, running_total
from ripple.operators.sequence_check import sequence_violations
from ripple.operators.time_windows import sliding_sums
from ripple.session import read_table, run_folder
from ripple.sources.sensors import decode_messages, encode_readings, key_device, key_sequence, key_text

OFFSET_BUCKET = 4096
PAIR_BOUND_SECONDS = 900


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(read_table(spark, data_dir, "sensor_messages"))[0]


def sensor_message_decode(spark: SparkSession, data_dir: str, reject_path: str | None = None) -> DataFrame:
    """Typed readings of every valid message (redeliveries kept).

    Malformed messages are written with their partition, offset and reason to
    ``reject_path`` (default: a new run folder under the shared root).
    """
    good, bad = decode_messages(read_table(spark, data_dir, "sensor_messages"))
    bad.write.mode("overwrite").parquet(reject_path or run_folder(spark, "sensor_rejects"))
    return good


def sensor_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(partition, offset, reason)`` of every malformed message."""
    return decode_messages(read_table(spark, data_dir, "sensor_messages"))[1]


def sensor_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing messages rebuilt from the decoded readings."""
    return encode_readings(readings(spark, data_dir))


def sensor_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, the whole reading with the highest and with the lowest temperature."""
    r = readings(spark, data_dir).withColumn("minute_start", floor_seconds("ts", 60))
    return arg_extremes(r, ["minute_start"], "temperature", ["partition", "offset"],
                        ["partition", "offset", "device_id", "temperature", "humidity"])


def sensor_join_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once, with the first delivery, which a one-to-one join rejects."""
    messages = read_table(spark, data_dir, "sensor_messages")
    rep = repeated_keys(messages, key_text("key"), ["ts", "partition", "offset"], ["partition", "offset"])
    return rep.select("key", "deliveries", F.col("partition").alias("first_partition"),
                      F.col("offset").alias("first_offset"), F.lit("repeated").alias("reason"))


def sensor_pair_join(spark: SparkSession, data_dir: str, bound_seconds: int = PAIR_BOUND_SECONDS) -> DataFrame:
    """Each reading joined one-to-one with its device's next reading within a time bound.

    The two inputs share ``device_id`` and ``seq`` (the second side's counter
    shifted down by one), which the pair join uses as its key.
    """
    r = readings(spark, data_dir)
    current = r.select("device_id", "seq", "ts", "temperature")
    following = r.select("device_id", (F.col("seq") - 1).alias("seq"), F.col("ts").alias("next_ts"),
                         F.col("temperature").alias("next_temperature"))
    return pair_join(current, following, "ts", "next_ts", bound_seconds,
                     ["device_id", "seq", "ts", "temperature", "next_ts", "next_temperature"])


def sensor_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message whose counter breaks the 0, 1, 2, ... sequence of its device."""
    messages = read_table(spark, data_dir, "sensor_messages")
    keyed = (messages.select(key_device("key").alias("device_id"), key_sequence("key").alias("seq"),
                             "partition", "offset")
             .where(F.col("seq").isNotNull()))
    out = sequence_violations(keyed, key="device_id", seq="seq")
    return out.select(F.col("key").alias("device_id"), "partition", "offset", "seq", "expected")


def sensor_sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature count and sum in 5-minute event-time windows starting every 3 minutes."""
    return sliding_sums(readings(spark, data_dir), "ts", "temperature", "5 minutes", "3 minutes")


HOT_READINGS_SQL = "SELECT device_id, ts, temperature FROM {view} WHERE temperature > 30.0"


def sql_stream_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot readings selected by a SQL statement over a view of the decoded readings."""
    view = "sensor_readings_" + uuid.uuid4().hex[:12]
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(HOT_READINGS_SQL.format(view=view))


def numbered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``row_no`` = 1, 2, ... per queue partition in offset order."""
    r = readings(spark, data_dir).select("partition", "offset", "temperature")
    bucket = (F.col("offset") / F.lit(OFFSET_BUCKET)).cast("bigint")
    return number_rows(r, ["partition"], ["offset"], bucket)


def sliding_count_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the last 30 readings, fired every 10 readings, per queue partition."""
    w = sliding_windows(numbered_readings(spark, data_dir), ["partition"], "temperature", 30, 10)
    return w.select("partition", "window_no", "n", "total")


def smoothed_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 30/10 sums averaged three at a time, per queue partition."""
    w = sliding_windows(numbered_readings(spark, data_dir), ["partition"], "temperature", 30, 10)
    return grouped_average(w, ["partition"], "total", 3).select("partition", "group_no", "avg")


def tumbling_count_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average of every three consecutive readings, per queue partition."""
    w = tumbling_windows(numbered_readings(spark, data_dir), ["partition"], "temperature", 3)
    return w.select("partition", "window_no", (F.col("total") / F.col("n")).alias("avg"))


def cumulative_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of the sliding sums of 5 readings every 3 (overlaps count again)."""
    w = sliding_windows(numbered_readings(spark, data_dir), ["partition"], "temperature", 5, 3)
    total = cumulative_totals(w, ["partition"], "total")
    return total.select("partition", "window_no", F.col("cumulative").alias("total"))


def chained_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix sum of readings per partition and, chained, the prefix sum of those sums."""
    r = readings(spark, data_dir).select("partition", "offset", "temperature")
    bucket = (F.col("offset") / F.lit(OFFSET_BUCKET)).cast("bigint")
    first = running_total(r, ["partition"], ["offset"], bucket, F.col("temperature"), "running_sum")
    second = running_total(first, ["partition"], ["offset"], bucket, F.col("running_sum"), "sum_of_sums")
    return second.select("partition", "offset", "running_sum", "sum_of_sums")


def window_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firing of the 30-every-10 window: readings that entered and that expired."""
    d = window_deltas(numbered_readings(spark, data_dir), ["partition"], "temperature", 30, 10)
    return d.select("partition", "window_no", "added_n", "added_sum", "expired_n", "expired_sum")


# The same results in plain SQL (DuckDB dialect) ---------------------------------

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

_READINGS_SQL = r"""
raw AS (
  SELECT "partition", "offset", timezone('UTC', ts) AS ts, string_split(topic, '/') AS tp,
         decode(key) AS k, string_split(decode(value), '/') AS vp
  FROM sensor_messages
), readings AS (
  SELECT "partition", "offset", ts, tp[3] AS "user", tp[4] AS location, tp[5] AS device_id,
         TRY_CAST(regexp_extract(k, '^(.*)#([0-9]+)$', 2) AS BIGINT) AS seq,
         TRY_CAST(vp[1] AS DOUBLE) AS temperature, TRY_CAST(vp[2] AS DOUBLE) AS humidity
  FROM raw
  WHERE len(tp) = 5 AND tp[1] = '' AND tp[2] = 'users' AND regexp_full_match(k, '.*#[0-9]+')
    AND len(vp) = 2 AND regexp_full_match(vp[1], 'DEC') AND regexp_full_match(vp[2], 'DEC')
    AND TRY_CAST(regexp_extract(k, '^(.*)#([0-9]+)$', 2) AS BIGINT) IS NOT NULL
)""".replace("DEC", _DECIMAL)

SENSOR_DECODE_SQL = "WITH " + _READINGS_SQL.strip() + "\nSELECT * FROM readings"

SENSOR_ENCODE_SQL = "WITH " + _READINGS_SQL.strip() + r"""
SELECT "partition", "offset", '/users/' || "user" || '/' || location || '/' || device_id AS topic,
       encode(printf('%.1f/%.1f', temperature, humidity)) AS payload FROM readings
"""

SENSOR_EXTREMES_SQL = "WITH " + _READINGS_SQL.strip() + r""",
m AS (SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start, * FROM readings),
hi AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY minute_start ORDER BY temperature DESC, "partition", "offset") = 1),
lo AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY minute_start ORDER BY temperature, "partition", "offset") = 1)
SELECT minute_start, 'max' AS kind, "partition", "offset", device_id, temperature, humidity FROM hi
UNION ALL
SELECT minute_start, 'min' AS kind, "partition", "offset", device_id, temperature, humidity FROM lo
"""

SENSOR_JOIN_REJECTS_SQL = r"""
SELECT decode(key) AS key, count(*)::BIGINT AS deliveries,
       arg_min("partition", (ts, "partition", "offset")) AS first_partition,
       arg_min("offset", (ts, "partition", "offset")) AS first_offset, 'repeated' AS reason
FROM sensor_messages GROUP BY 1 HAVING count(*) >= 2
"""

SENSOR_SEQUENCE_CHECK_SQL = r"""
WITH RECURSIVE m AS (
  SELECT regexp_extract(decode(key), '^(.*)#([0-9]+)$', 1) AS device_id, "partition", "offset",
         TRY_CAST(regexp_extract(decode(key), '^(.*)#([0-9]+)$', 2) AS BIGINT) AS seq
  FROM sensor_messages WHERE regexp_full_match(decode(key), '.*#[0-9]+')
), n AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "partition", "offset") AS i FROM m WHERE seq IS NOT NULL
), r AS (
  SELECT device_id, i, seq, 0::BIGINT AS expected, "partition", "offset" FROM n WHERE i = 1
  UNION ALL
  SELECT n.device_id, n.i, n.seq, CASE WHEN r.seq = r.expected THEN r.expected + 1 ELSE r.expected END,
         n."partition", n."offset"
  FROM r JOIN n ON n.device_id = r.device_id AND n.i = r.i + 1
)
SELECT device_id, "partition", "offset", seq, expected FROM r WHERE seq <> expected
"""

SENSOR_SLIDING_SUM_SQL = "WITH " + _READINGS_SQL.strip() + r""",
w AS (SELECT time_bucket(INTERVAL 3 MINUTE, ts) - i * INTERVAL 3 MINUTE AS window_start, ts, temperature
      FROM readings, range(2) r(i))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*)::BIGINT AS n,
       sum(temperature) AS temperature_sum
FROM w WHERE ts < window_start + INTERVAL 5 MINUTE GROUP BY window_start
"""

SQL_STREAM_FILTER_SQL = ("WITH " + _READINGS_SQL.strip()
                         + "\nSELECT device_id, ts, temperature FROM readings WHERE temperature > 30.0")

_NUMBERED_SQL = _READINGS_SQL + r""",
r AS (SELECT "partition", "offset", temperature,
             row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS rn FROM readings),
mx AS (SELECT "partition", max(rn) AS last FROM r GROUP BY 1)"""

SLIDING_COUNT_WINDOW_SQL = "WITH " + _NUMBERED_SQL.strip() + r""",
w AS (SELECT "partition", unnest(range(ceil(rn / 10.0)::BIGINT, (rn + 29) // 10 + 1)) AS window_no, temperature FROM r),
s AS (SELECT w."partition", window_no, count(*)::BIGINT AS n, sum(temperature) AS total
      FROM w JOIN mx USING ("partition") WHERE window_no * 10 <= mx.last GROUP BY ALL)
SELECT "partition", window_no::BIGINT AS window_no, n, total FROM s
"""

SMOOTHED_AVERAGE_SQL = "WITH " + _NUMBERED_SQL.strip() + r""",
w AS (SELECT "partition", unnest(range(ceil(rn / 10.0)::BIGINT, (rn + 29) // 10 + 1)) AS window_no, temperature FROM r),
s AS (SELECT w."partition", window_no, sum(temperature) AS total
      FROM w JOIN mx USING ("partition") WHERE window_no * 10 <= mx.last GROUP BY ALL)
SELECT "partition", ((window_no - 1) // 3 + 1)::BIGINT AS group_no, avg(total) AS avg
FROM s GROUP BY ALL HAVING count(*) = 3
"""

TUMBLING_AVERAGE_SQL = "WITH " + _NUMBERED_SQL.strip() + r"""
SELECT "partition", ((rn - 1) // 3 + 1)::BIGINT AS window_no, avg(temperature) AS avg
FROM r GROUP BY ALL HAVING count(*) = 3
"""

CUMULATIVE_WINDOW_SQL = "WITH " + _NUMBERED_SQL.strip() + r""",
w AS (SELECT "partition", unnest(range(ceil(rn / 3.0)::BIGINT, (rn + 4) // 3 + 1)) AS window_no, temperature FROM r),
s AS (SELECT w."partition", window_no, sum(temperature) AS total
      FROM w JOIN mx USING ("partition") WHERE window_no * 3 <= mx.last GROUP BY ALL)
SELECT "partition", window_no::BIGINT AS window_no,
       sum(total) OVER (PARTITION BY "partition" ORDER BY window_no) AS total FROM s
"""

CHAINED_RUNNING_SUM_SQL = "WITH " + _READINGS_SQL.strip() + r""",
a AS (SELECT "partition", "offset",
             sum(temperature) OVER (PARTITION BY "partition" ORDER BY "offset") AS running_sum FROM readings)
SELECT "partition", "offset", running_sum,
       sum(running_sum) OVER (PARTITION BY "partition" ORDER BY "offset") AS sum_of_sums FROM a
"""

WINDOW_DELTA_SQL = "WITH " + _NUMBERED_SQL.strip() + r""",
t AS (
  SELECT "partition", ceil(rn / 10.0)::BIGINT AS window_no, true AS added, temperature FROM r
  UNION ALL
  SELECT "partition", ceil(rn / 10.0)::BIGINT + 3 AS window_no, false AS added, temperature FROM r
)
SELECT t."partition", window_no,
       count(*) FILTER (WHERE added)::BIGINT AS added_n, coalesce(sum(temperature) FILTER (WHERE added), 0.0) AS added_sum,
       count(*) FILTER (WHERE NOT added)::BIGINT AS expired_n, coalesce(sum(temperature) FILTER (WHERE NOT added), 0.0) AS expired_sum
FROM t JOIN mx USING ("partition") WHERE window_no * 10 <= mx.last GROUP BY ALL
"""

SENSOR_PAIR_JOIN_SQL = "WITH " + _READINGS_SQL.strip() + r""", once AS (
  SELECT * FROM readings QUALIFY count(*) OVER (PARTITION BY device_id, seq) = 1
)
SELECT a.device_id, a.seq, a.ts, a.temperature, b.ts AS next_ts, b.temperature AS next_temperature
FROM once a JOIN once b
  ON a.device_id = b.device_id AND b.seq - 1 = a.seq
 AND b.ts >= a.ts - INTERVAL 900 SECOND AND b.ts <= a.ts + INTERVAL 900 SECOND
"""

SENSOR_REJECTS_SQL = r"""
WITH raw AS (
  SELECT "partition", "offset", string_split(topic, '/') AS tp, decode(key) AS k, string_split(decode(value), '/') AS vp
  FROM sensor_messages
), checked AS (
  SELECT "partition", "offset",
         len(tp) = 5 AND tp[1] = '' AND tp[2] = 'users' AS topic_ok,
         regexp_full_match(k, '.*#[0-9]+') AND TRY_CAST(regexp_extract(k, '^(.*)#([0-9]+)$', 2) AS BIGINT) IS NOT NULL AS key_ok,
         len(vp) = 2 AND regexp_full_match(vp[1], 'DEC') AND regexp_full_match(vp[2], 'DEC')
           AND TRY_CAST(vp[1] AS DOUBLE) IS NOT NULL AND TRY_CAST(vp[2] AS DOUBLE) IS NOT NULL AS value_ok
  FROM raw
)
SELECT "partition", "offset",
       CASE WHEN NOT topic_ok THEN 'bad topic' WHEN NOT key_ok THEN 'bad key' ELSE 'bad value' END AS reason
FROM checked WHERE NOT (topic_ok AND key_ok AND value_ok)
""".replace("DEC", _DECIMAL)
