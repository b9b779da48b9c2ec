"""Operational jobs: host counter deltas and fleet totals, request latency and
throughput of the query service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.functions.time import floor_seconds, millis_between
from ripple.operators.aggregates import latency_summary, throughput_summary
from ripple.operators.joins import gather_streams, match_rejects, matched_once
from ripple.session import read_table, run_folder
from ripple.sources.hosts import counter_rows, parse_counter_lines


def counter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(host, device, metric, ts, value)`` readings in bytes."""
    return parse_counter_lines(read_table(spark, data_dir, "host_counters")).distinct()


def host_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, device and metric, the change since the previous snapshot.

    A value below its predecessor means the counter was reset (a reboot), and
    the delta is then the value itself; the first snapshot has no delta. The
    window is partitioned by series, whose length grows with time, not with
    the number of hosts.
    """
    r = counter_readings(spark, data_dir)
    w = Window.partitionBy("host", "device", "metric").orderBy("ts")
    prev = F.lag("value").over(w)
    delta = (F.when(prev.isNull(), F.lit(None).cast("bigint"))
             .when(F.col("value") < prev, F.col("value"))
             .otherwise(F.col("value") - prev))
    return r.select("host", "device", "metric", "ts", "value", delta.alias("delta"))


def fleet_latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric, the sum of every host and device's latest cumulative value."""
    r = counter_readings(spark, data_dir)
    latest = (r.groupBy("host", "device", "metric")
              .agg(F.max_by("value", "ts").alias("value")))
    return (latest.groupBy("metric")
            .agg(F.sum("value").cast("bigint").alias("total"), F.count(F.lit(1)).alias("series")))


#: What makes up a complete snapshot of a host: its disks and network devices with their counters.
SNAPSHOT_STREAMS = {
    "sda": ["read_bytes", "write_bytes"],
    "sdb": ["read_bytes", "write_bytes"],
    "nvme0n1": ["read_bytes", "write_bytes"],
    "eth0": ["rx_bytes", "tx_bytes"],
    "eth1": ["rx_bytes", "tx_bytes"],
}
SNAPSHOT_KEYS = ["host", "ts"]


def gather_snapshots(snapshots: DataFrame) -> DataFrame:
    """The counters of all streams of each host and time, from a table or a stream of raw lines."""
    return gather_streams(counter_rows(snapshots), SNAPSHOT_KEYS, "device", SNAPSHOT_STREAMS)


def host_snapshot_join(spark: SparkSession, data_dir: str, reject_path: str | None = None) -> DataFrame:
    """One record per host and time found exactly once in each of its disk and network streams.

    All others are written to ``reject_path`` (default: a new run folder) with the
    stream at fault. Both outputs read one grouped table, so the streams are shuffled once.
    """
    folder = run_folder(spark, "host_snapshots")
    gather_snapshots(read_table(spark, data_dir, "host_counters")).write.parquet(f"{folder}/gathered")
    gathered = spark.read.parquet(f"{folder}/gathered")
    match_rejects(gathered, SNAPSHOT_KEYS).write.parquet(reject_path or f"{folder}/rejects")
    return matched_once(gathered)


def host_snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streams that lack a host's snapshot or hold it more than once, with the reason."""
    return match_rejects(gather_snapshots(read_table(spark, data_dir, "host_counters")), SNAPSHOT_KEYS)


def _timed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "requests")
    return rows.select("function", "status", floor_seconds("ts", 3600).alias("window_start"),
                       millis_between("ts", "done_at").alias("latency_ms"))


def request_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and function: latency count, min, max, mean, stddev and exact p99 / p99.9."""
    rows = _timed_requests(spark, data_dir).where(F.col("latency_ms").isNotNull())
    out = latency_summary(rows, ["window_start", "function"], "latency_ms")
    return out.select("window_start", "function", "n", "min_ms", "max_ms", "mean_ms", "stddev_ms",
                      "p99_ms", "p999_ms")


def request_throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and function: acknowledged and failed requests, rate and mean latency."""
    out = throughput_summary(_timed_requests(spark, data_dir), ["window_start", "function"],
                             "status", "latency_ms", 3600)
    return out.select("window_start", "function", "acked", "failed", "acked_per_second", "mean_latency_ms")


# The same results in plain SQL (DuckDB dialect) ---------------------------------

_READINGS_SQL = r"""
d AS (SELECT DISTINCT host, ts, source, line FROM host_counters),
f AS (
  SELECT host, timezone('UTC', ts) AS ts, source,
         string_split_regex(trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[ \t\n\r\f\v]+') AS f
  FROM d
), m AS (
  SELECT host, f[3] AS device, 'read_bytes' AS metric, ts, TRY_CAST(f[6] AS BIGINT) * 512 AS value
  FROM f WHERE source = 'diskstats' AND len(f) >= 14
  UNION ALL
  SELECT host, f[3], 'write_bytes', ts, TRY_CAST(f[10] AS BIGINT) * 512 FROM f WHERE source = 'diskstats' AND len(f) >= 14
  UNION ALL
  SELECT host, substr(f[1], 1, length(f[1]) - 1), 'rx_bytes', ts, TRY_CAST(f[2] AS BIGINT)
  FROM f WHERE source = 'net_dev' AND ends_with(f[1], ':')
  UNION ALL
  SELECT host, substr(f[1], 1, length(f[1]) - 1), 'tx_bytes', ts, TRY_CAST(f[10] AS BIGINT)
  FROM f WHERE source = 'net_dev' AND ends_with(f[1], ':')
), v AS (SELECT DISTINCT * FROM m WHERE value IS NOT NULL)"""

HOST_COUNTER_DELTAS_SQL = "WITH " + _READINGS_SQL.strip() + r"""
SELECT host, device, metric, ts, value,
       CASE WHEN lag(value) OVER w IS NULL THEN NULL
            WHEN value < lag(value) OVER w THEN value
            ELSE value - lag(value) OVER w END AS delta
FROM v WINDOW w AS (PARTITION BY host, device, metric ORDER BY ts)
"""

FLEET_LATEST_TOTALS_SQL = "WITH " + _READINGS_SQL.strip() + r""",
l AS (SELECT host, device, metric, arg_max(value, ts) AS value FROM v GROUP BY ALL)
SELECT metric, sum(value)::BIGINT AS total, count(*)::BIGINT AS series FROM l GROUP BY metric
"""

_SNAPSHOT_SQL = r"""
f AS (
  SELECT host, timezone('UTC', ts) AS ts, source,
         string_split_regex(trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[ \t\n\r\f\v]+') AS f
  FROM host_counters
), v AS (
  SELECT host, ts, f[3] AS stream, TRY_CAST(f[6] AS BIGINT) * 512 AS a, TRY_CAST(f[10] AS BIGINT) * 512 AS b
  FROM f WHERE source = 'diskstats' AND len(f) >= 14 AND f[3] IN ('sda', 'sdb', 'nvme0n1')
  UNION ALL
  SELECT host, ts, substr(f[1], 1, length(f[1]) - 1), TRY_CAST(f[2] AS BIGINT), TRY_CAST(f[10] AS BIGINT)
  FROM f WHERE source = 'net_dev' AND f[1] IN ('eth0:', 'eth1:')
), n AS (SELECT host, ts, stream, count(*) AS n, max(a) AS a, max(b) AS b FROM v WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL)"""

HOST_SNAPSHOT_JOIN_SQL = "WITH " + _SNAPSHOT_SQL.strip() + r"""
SELECT s0.host, s0.ts, s0.a AS sda_read_bytes, s0.b AS sda_write_bytes, s1.a AS sdb_read_bytes, s1.b AS sdb_write_bytes,
       s2.a AS nvme0n1_read_bytes, s2.b AS nvme0n1_write_bytes, s3.a AS eth0_rx_bytes, s3.b AS eth0_tx_bytes,
       s4.a AS eth1_rx_bytes, s4.b AS eth1_tx_bytes
FROM n s0 JOIN n s1 USING (host, ts) JOIN n s2 USING (host, ts) JOIN n s3 USING (host, ts) JOIN n s4 USING (host, ts)
WHERE s0.stream = 'sda' AND s1.stream = 'sdb' AND s2.stream = 'nvme0n1' AND s3.stream = 'eth0' AND s4.stream = 'eth1'
  AND s0.n = 1 AND s1.n = 1 AND s2.n = 1 AND s3.n = 1 AND s4.n = 1
"""

HOST_SNAPSHOT_REJECTS_SQL = "WITH " + _SNAPSHOT_SQL.strip() + r""",
k AS (SELECT DISTINCT host, ts FROM n), s AS (SELECT unnest(['sda', 'sdb', 'nvme0n1', 'eth0', 'eth1']) AS stream)
SELECT k.host, k.ts, s.stream, CASE WHEN n.n IS NULL THEN 'missing' ELSE 'repeated' END AS reason
FROM k CROSS JOIN s LEFT JOIN n ON n.host = k.host AND n.ts = k.ts AND n.stream = s.stream WHERE n.n IS DISTINCT FROM 1
"""

REQUEST_LATENCY_SQL = r"""
WITH r AS (
  SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', ts)) AS window_start, function,
         (epoch_us(done_at) - epoch_us(ts)) / 1000.0 AS l
  FROM requests WHERE done_at IS NOT NULL
)
SELECT window_start, function, count(*)::BIGINT AS n, min(l) AS min_ms, max(l) AS max_ms, avg(l) AS mean_ms,
       stddev_pop(l) AS stddev_ms, quantile_cont(l, 0.99) AS p99_ms, quantile_cont(l, 0.999) AS p999_ms
FROM r GROUP BY ALL
"""

REQUEST_THROUGHPUT_SQL = r"""
WITH r AS (
  SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', ts)) AS window_start, function, status,
         (epoch_us(done_at) - epoch_us(ts)) / 1000.0 AS l
  FROM requests
)
SELECT window_start, function,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS acked,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'ok') / 3600.0 AS acked_per_second,
       avg(l) FILTER (WHERE status = 'ok') AS mean_latency_ms
FROM r GROUP BY ALL
HAVING count(*) FILTER (WHERE status = 'ok') + count(*) FILTER (WHERE status = 'failed') > 0
"""
