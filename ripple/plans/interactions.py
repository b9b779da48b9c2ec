"""Jobs over the interaction stream (``user_a`` mentioned, retweeted or replied to ``user_b``).

Each job is the same transform whether it runs on the whole table or, through
``ripple.streaming.interactions``, on the live CSV stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.time import floor_seconds, utc_date
from ripple.operators.aggregates import user_activity
from ripple.operators.ordered import running_max
from ripple.operators.ranking import top_n
from ripple.operators.time_windows import session_starts, sliding_counts
from ripple.session import read_in_file_order, read_table, run_folder
from ripple.sources.interactions import MENTION, REPLY, RETWEET, timed_interactions, with_event_time
from ripple.sources.lists import watch_list_users

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "30 minutes"


# Transforms (tables or streams) ---------------------------------------------

def window_counts(interactions: DataFrame) -> DataFrame:
    """Counts per interaction code in 60-minute windows sliding every 30 minutes.

    Rows whose ``ts`` does not parse are left out; codes are compared exactly
    (case and blanks matter, null is its own group); nothing is dropped for
    lateness, so the state keeps every window.
    """
    return sliding_counts(timed_interactions(interactions), "event_time", WINDOW_LENGTH, WINDOW_SLIDE,
                          ["interaction"])


def mentions(interactions: DataFrame) -> DataFrame:
    """Target of every row coded exactly ``MT`` (duplicates and null targets kept)."""
    return interactions.where(F.col("interaction") == MENTION).select("user_b")


def watched_counts(interactions: DataFrame, users: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """All-time rows per watched ``user_a`` (optionally only some codes).

    Spark broadcasts the watch list while it is small.
    """
    rows = interactions if codes is None else interactions.where(F.col("interaction").isin(codes))
    listed = rows.join(users.select(F.col("user").alias("user_a")), "user_a", "left_semi")
    return listed.groupBy("user_a").agg(F.count(F.lit(1)).alias("count"))


# Jobs ----------------------------------------------------------------------

def interaction_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions per code in one-hour windows sliding every 30 minutes.

    The stream form (``streaming.interactions.run_window_counts``) publishes the
    whole result ordered by window on every trigger; the table form leaves the
    order to the consumer and saves the global sort.
    """
    return window_counts(read_table(spark, data_dir, "interactions"))


def mentioned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mentioned user of every ``MT`` row."""
    return mentions(read_table(spark, data_dir, "interactions"))


def _watch_users(spark, data_dir):
    return watch_list_users(read_table(spark, data_dir, "watch_list", spread=False))


def watchlist_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time interaction count of every listed user with activity."""
    return watched_counts(read_table(spark, data_dir, "interactions"), _watch_users(spark, data_dir))


def watchlist_reply_retweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time retweets and replies by listed users."""
    return watched_counts(read_table(spark, data_dir, "interactions"), _watch_users(spark, data_dir),
                          [RETWEET, REPLY])


def late_interaction_counts(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Window counts under a lateness bound, with the late rows counted separately.

    Rows are taken in arrival (file) order. A row is late when its event time
    is more than ``lateness_seconds`` behind the latest event time that arrived
    before it -- the per-row form of a watermark. On-time rows are counted per
    window and code (``count``); late rows are dropped from the counts and
    reported per window and code (``dropped``).
    """
    timed = timed_interactions(read_in_file_order(spark, data_dir, "interactions")).withColumn("_k", F.lit(0))
    bucket = F.struct("_file", F.shiftright("_row", 20).alias("part"))
    seen = running_max(timed, ["_k"], ["_file", "_row"], bucket, F.col("event_time"), "_max_before",
                       include_current=False)
    late = F.col("event_time") < F.timestamp_add("SECOND", F.lit(-lateness_seconds), F.col("_max_before"))
    flagged = seen.withColumn("_late", F.coalesce(late, F.lit(False)))
    w = F.window("event_time", WINDOW_LENGTH, WINDOW_SLIDE)
    return (flagged.groupBy(w.alias("_w"), "interaction")
            .agg(F.count(F.when(~F.col("_late"), 1)).alias("count"),
                 F.count(F.when(F.col("_late"), 1)).alias("dropped"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "interaction", "count", "dropped"))


def parsed_interactions(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(table rows, quarantine)``: rows with a parseable ``ts`` typed, the rest unchanged."""
    timed = with_event_time(interactions)
    good = (timed.where(F.col("event_time").isNotNull())
            .select("user_a", "user_b", F.col("event_time").alias("ts"), "interaction",
                    utc_date("event_time").alias("event_date")))
    quarantine = timed.where(F.col("event_time").isNull()).drop("event_time")
    return good, quarantine


def archive_interactions(interactions: DataFrame, table: str, folder: str, buckets: int = 8,
                         file_format: str = "orc") -> DataFrame:
    """Add parsed interactions to ``table``, partitioned by event date and bucketed by actor.

    The first call creates the table under ``folder``; later ones add rows, and days
    that are new. Rows with a null or unparseable ``ts`` are added to the folder's
    ``quarantine`` instead. Returns the whole table.
    """
    good, quarantine = parsed_interactions(interactions)
    # Rows of one day and bucket meet in few files; adaptive execution splits large groups and joins small ones.
    laid_out = (good.withColumn("_bucket", F.pmod(F.hash("user_a"), F.lit(buckets)))
                .hint("rebalance", F.col("event_date"), F.col("_bucket")).drop("_bucket"))
    (laid_out.write.mode("append").partitionBy("event_date").bucketBy(buckets, "user_a")
     .sortBy("user_a").format(file_format).option("path", folder + "/table").saveAsTable(table))
    quarantine.write.mode("append").parquet(folder + "/quarantine")
    return interactions.sparkSession.table(table).select("user_a", "user_b", "ts", "interaction", "event_date")


def interaction_archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive table of all interactions, newly written, with unparseable rows in quarantine."""
    folder = run_folder(spark, "interaction_archive")
    name = "interaction_archive_" + folder.rsplit("/", 1)[-1]
    return archive_interactions(read_table(spark, data_dir, "interactions"), name, folder)


def route_of(code) -> F.Column:
    return F.when(code.isin(MENTION, RETWEET, REPLY), code).otherwise(F.lit("other"))


def interaction_route_by_type(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Route every row to ``MT``, ``RT``, ``RE`` or ``other`` and write one folder per route in one pass."""
    rows = read_table(spark, data_dir, "interactions")
    routed = rows.select(route_of(F.col("interaction")).alias("route"), "user_a", "user_b", "ts", "interaction")
    folder = folder or run_folder(spark, "interaction_routes")
    routed.write.mode("overwrite").partitionBy("route").parquet(folder)
    return routed


def top_mentioned_users_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most mentioned users per UTC day (ties by user id text ascending)."""
    rows = timed_interactions(read_table(spark, data_dir, "interactions"))
    mentioned = rows.where((F.col("interaction") == MENTION) & F.col("user_b").isNotNull())
    counts = (mentioned.groupBy(utc_date("event_time").alias("day"), "user_b")
              .agg(F.count(F.lit(1)).alias("count")))
    return (top_n(counts, ["day"], "count", "user_b", n)
            .select("day", F.col("rank").cast("int").alias("rank"), "user_b", "count"))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acting user: mentions, retweets, replies, all rows, first and last parseable time."""
    rows = with_event_time(read_table(spark, data_dir, "interactions")).where(F.col("user_a").isNotNull())
    prof = user_activity(rows, "user_a", "interaction", "event_time",
                         {"mentions": MENTION, "retweets": RETWEET, "replies": REPLY})
    return prof.select("user_a", "mentions", "retweets", "replies", "total", "first_ts", "last_ts")


#: An account that is silent for longer begins a new session.
SESSION_GAP_SECONDS = 30 * 60


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's sessions of continuous activity: when they began and ended, their interactions and distinct targets."""
    rows = timed_interactions(read_table(spark, data_dir, "interactions")).where(F.col("user_a").isNotNull())
    placed = session_starts(rows.select("user_a", "user_b", "event_time"), "user_a", "event_time", SESSION_GAP_SECONDS)
    # Counted by target first, so that a very busy session is spread over its targets.
    by_target = placed.groupBy("user_a", "session_start", "user_b").agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("last"))
    return by_target.groupBy("user_a", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("interactions"), F.count("user_b").alias("targets"))


def distinct_active_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct acting users per hour (HyperLogLog, about ``rsd`` relative error)."""
    rows = timed_interactions(read_table(spark, data_dir, "interactions")).where(F.col("user_a").isNotNull())
    return (rows.groupBy(floor_seconds("event_time", 3600).alias("window_start"))
            .agg(F.approx_count_distinct("user_a", rsd).cast("double").alias("active_users")))


# The same results in plain SQL (DuckDB dialect) ---------------------------------

_PARSED_SQL = r"""
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS t
  FROM interactions
)"""

INTERACTION_WINDOW_COUNTS_SQL = "WITH " + _PARSED_SQL.strip() + r"""
SELECT time_bucket(INTERVAL 30 MINUTE, t) - i * INTERVAL 30 MINUTE AS window_start,
       time_bucket(INTERVAL 30 MINUTE, t) - i * INTERVAL 30 MINUTE + INTERVAL 60 MINUTE AS window_end,
       interaction, count(*)::BIGINT AS count
FROM parsed, range(2) r(i) WHERE t IS NOT NULL GROUP BY ALL
"""

MENTIONED_USERS_SQL = "SELECT user_b FROM interactions WHERE interaction = 'MT'"

_WATCH_SQL = r"""
WITH l AS (SELECT DISTINCT unnest(string_split(line, ',')) AS u FROM watch_list WHERE line_no = 1)
SELECT user_a, count(*)::BIGINT AS count FROM interactions
WHERE user_a IN (SELECT u FROM l WHERE u <> '') {extra} GROUP BY user_a
"""
WATCHLIST_ACTIVITY_SQL = _WATCH_SQL.format(extra="")
WATCHLIST_REPLY_RETWEET_SQL = _WATCH_SQL.format(extra="AND interaction IN ('RT', 'RE')")

INTERACTION_ARCHIVE_SQL = "WITH " + _PARSED_SQL.strip() + r"""
SELECT user_a, user_b, t AS ts, interaction, t::DATE AS event_date FROM parsed WHERE t IS NOT NULL
"""

INTERACTION_ROUTE_SQL = r"""
SELECT CASE WHEN interaction IN ('MT', 'RT', 'RE') THEN interaction ELSE 'other' END AS route,
       user_a, user_b, ts, interaction FROM interactions
"""

TOP_MENTIONED_DAILY_SQL = "WITH " + _PARSED_SQL.strip() + r""",
c AS (SELECT t::DATE AS day, user_b, count(*) AS n FROM parsed
      WHERE interaction = 'MT' AND user_b IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, user_b) AS rk FROM c)
SELECT day, rk::INTEGER AS rank, user_b, n::BIGINT AS count FROM r WHERE rk <= 10
"""

USER_ACTIVITY_SQL = "WITH " + _PARSED_SQL.strip() + r"""
SELECT user_a,
       count(*) FILTER (WHERE interaction = 'MT')::BIGINT AS mentions,
       count(*) FILTER (WHERE interaction = 'RT')::BIGINT AS retweets,
       count(*) FILTER (WHERE interaction = 'RE')::BIGINT AS replies,
       count(*)::BIGINT AS total, min(t) AS first_ts, max(t) AS last_ts
FROM parsed WHERE user_a IS NOT NULL GROUP BY user_a
"""

ACTIVITY_SESSIONS_SQL = "WITH " + _PARSED_SQL.strip() + r""",
g AS (
  SELECT user_a, user_b, t, coalesce(t - lag(t) OVER (PARTITION BY user_a ORDER BY t) > INTERVAL 30 MINUTE, true) AS new
  FROM parsed WHERE t IS NOT NULL AND user_a IS NOT NULL
), s AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_a ORDER BY t RANGE UNBOUNDED PRECEDING) AS no FROM g)
SELECT user_a, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS interactions, count(DISTINCT user_b)::BIGINT AS targets
FROM s GROUP BY user_a, no
"""

DISTINCT_ACTIVE_USERS_EXACT_SQL = "WITH " + _PARSED_SQL.strip() + r"""
SELECT time_bucket(INTERVAL 1 HOUR, t) AS window_start, count(DISTINCT user_a)::DOUBLE AS active_users
FROM parsed WHERE t IS NOT NULL AND user_a IS NOT NULL GROUP BY 1
"""
