"""Hashtag trends and keyed tables kept from posts: trending top-n, rolling
counts with the final zero, queue-message encoding, counter / upsert /
expiring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.time import utc_format
from ripple.operators.ranking import top_n, top_n_over_time
from ripple.operators.tables import add_counters, expire, latest_per_key, upsert
from ripple.operators.time_windows import (covered_seconds, slot_counts, trailing_window_counts,
                                           with_final_zero)
from ripple.session import read_table

SLOT_SECONDS = 300
WINDOW_SLOTS = 3
TOP = 5
# Expiry of the active-user table: keys live six hours after their last write.
ACTIVE_TTL_SECONDS = 6 * 3600
ACTIVE_AS_OF = "2016-11-04 00:00:00"


def hashtag_objects(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per hashtag use, lower-cased; null and empty tags are ignored."""
    return (posts.select(*(keep or []), "created_at", F.explode("hashtags").alias("_h"))
            .select(*(keep or []), "created_at", F.lower("_h").alias("hashtag"))
            .where(F.col("hashtag").isNotNull() & (F.col("hashtag") != "")))


def trending(posts: DataFrame, slot_seconds: int = SLOT_SECONDS, window_slots: int = WINDOW_SLOTS,
             n: int = TOP) -> DataFrame:
    """``(window_end, rank, hashtag, count)``: top ``n`` hashtags of each trailing window.

    Counting happens per (slot, hashtag) first, so a hot hashtag is reduced
    map-side; the ranking keeps ``n`` rows per window before the final sort.
    """
    slots = slot_counts(hashtag_objects(posts), "hashtag", "created_at", slot_seconds)
    windows = trailing_window_counts(slots, "hashtag", slot_seconds, window_slots)
    ranked = top_n(windows, ["window_end"], "count", "hashtag", n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "hashtag",
                         F.col("count").cast("bigint").alias("count"))


def trending_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes, the five hashtags with the highest counts over the last fifteen."""
    return trending(read_table(spark, data_dir, "posts"))


def rolling_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding per-hashtag counts (15 min every 5 min) with one zero when a tag leaves."""
    objects = hashtag_objects(read_table(spark, data_dir, "posts"))
    slots = slot_counts(objects, "hashtag", "created_at", SLOT_SECONDS)
    first_slot = slots.agg(F.min("slot_start")).first()[0]
    positive = trailing_window_counts(slots, "hashtag", SLOT_SECONDS, WINDOW_SLOTS)
    rows = with_final_zero(positive, "hashtag", SLOT_SECONDS)
    return rows.select("window_end", "hashtag", F.col("count").cast("bigint").alias("count"),
                       covered_seconds(F.col("window_end"), F.lit(first_slot).cast("timestamp"),
                                       SLOT_SECONDS, WINDOW_SLOTS).alias("window_seconds"))


def related_hashtags(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every hashtag, the ``n`` others most typical of its posts: those they share, of all that hold either.

    Pairs are counted once for both directions and before any shuffle, so a hashtag in
    a third of all posts is one row for each partner and task.
    """
    posts = read_table(spark, data_dir, "posts").select("post_id", "hashtags").dropDuplicates(["post_id"])
    tags = F.array_sort(F.array_distinct(F.filter(F.transform("hashtags", F.lower), lambda t: t != "")))
    tagged = posts.select(tags.alias("tags"))
    sizes = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = (tagged.select("tags", F.posexplode("tags").alias("at", "tag"))
             .select("tag", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("related"))
             .groupBy("tag", "related").agg(F.count(F.lit(1)).alias("together")))
    sized = pairs.join(sizes, "tag").join(sizes.select(F.col("tag").alias("related"), F.col("n").alias("m")), "related")
    similar = sized.withColumn("similarity", F.col("together") / (F.col("n") + F.col("m") - F.col("together")))
    columns = ["together", "similarity"]
    both = similar.select("tag", "related", *columns).union(similar.select("related", "tag", *columns))
    return top_n(both, ["tag"], "similarity", "related", n).select("tag", "rank", "related", *columns)


def ranking_entries(reports: DataFrame) -> DataFrame:
    """``(hashtag, count, emitted_at, report_id, position)`` of every usable entry of the partial rankings."""
    entries = reports.select("emitted_at", "report_id", F.posexplode("rankings").alias("position", "entry"))
    return (entries.select("entry.hashtag", "entry.count", "emitted_at", "report_id", "position")
            .where(F.col("hashtag").isNotNull() & (F.col("count") >= 0)))


#: What tells which of two entries of a hashtag is the later one.
ENTRY_ORDER = ["emitted_at", "report_id", "position"]


def merged_trending_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hashtags with the highest counts at the end of each five-minute period with reports.

    Every ranker reports its own changes; a hashtag keeps its latest count until it is
    reported again, and leaves the ranking with a count of 0.
    """
    reports = read_table(spark, data_dir, "ranking_reports")
    period = F.floor(F.unix_micros("emitted_at") / (SLOT_SECONDS * 1_000_000))
    ranked = top_n_over_time(ranking_entries(reports).withColumn("period", period), reports.select(period.alias("period")),
                             "hashtag", "count", ENTRY_ORDER, TOP)
    return ranked.select(F.timestamp_seconds((F.col("period") + 1) * SLOT_SECONDS).alias("period_end"), "rank", "hashtag", "count")


def trending_messages(ranking: DataFrame) -> DataFrame:
    """Queue messages for a ranking: per-row topic by first letter, hashtag key, JSON value.

    Rows whose hashtag does not start with an ASCII letter get no topic and are dropped.
    """
    first = F.substring("hashtag", 1, 1)
    topic = F.when(first.rlike("^[a-z]$"), F.concat(F.lit("trending-"), first))
    value = F.to_json(F.struct(utc_format("window_end", "yyyy-MM-dd HH:mm:ss").alias("window_end"),
                               F.col("rank").alias("rank"), F.col("count").alias("count")))
    return (ranking.select(topic.alias("topic"), F.encode("hashtag", "UTF-8").alias("key"),
                           F.encode(value, "UTF-8").alias("value"))
            .where(F.col("topic").isNotNull()))


def topic_publish_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current trending ranking as ``(topic, key, value)`` queue messages."""
    return trending_messages(trending_top_n(spark, data_dir))


def hashtag_deltas(posts: DataFrame) -> DataFrame:
    """Per hashtag: uses in these posts and the latest use time (pre-aggregated deltas)."""
    return (hashtag_objects(posts).groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("uses"), F.max("created_at").alias("last_seen"))
            .withColumnRenamed("hashtag", "tag"))


def hashtag_counter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-hashtag counter table after applying every post: uses added, last use kept."""
    deltas = hashtag_deltas(read_table(spark, data_dir, "posts"))
    table = add_counters(None, deltas, "tag", ["uses"], {"last_seen": "last_seen"})
    return table.select("tag", F.col("uses").cast("bigint").alias("uses"), "last_seen")


PROFILE_FIELDS = ["screen_name", "friends_count", "followers_count", "updated_at"]
# What orders two profiles of a user; a table that takes further updates keeps both.
PROFILE_SEQUENCE = ["updated_at", "post_id"]


def profile_updates(posts: DataFrame) -> DataFrame:
    """Latest profile per user id with its ``post_id``, sequenced by ``created_at`` then ``post_id``."""
    rows = posts.select(F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name"),
                        F.col("user.friends_count").alias("friends_count"),
                        F.col("user.followers_count").alias("followers_count"),
                        F.col("created_at").alias("updated_at"), "post_id")
    return latest_per_key(rows.where(F.col("user_id").isNotNull()), "user_id",
                          PROFILE_SEQUENCE, [*PROFILE_FIELDS, "post_id"])


def user_profile_upsert(spark: SparkSession, data_dir: str, target: DataFrame | None = None) -> DataFrame:
    """The user table after upserting the latest profile of every posting user."""
    updates = profile_updates(read_table(spark, data_dir, "posts"))
    return upsert(target, updates, "user_id", PROFILE_FIELDS).select("user_id", *PROFILE_FIELDS)


def active_user_table(spark: SparkSession, data_dir: str, ttl_seconds: int = ACTIVE_TTL_SECONDS,
                      as_of: str = ACTIVE_AS_OF) -> DataFrame:
    """Users whose last post is less than ``ttl_seconds`` before ``as_of`` (UTC)."""
    posts = read_table(spark, data_dir, "posts")
    last = (posts.where(F.col("user.id").isNotNull())
            .groupBy(F.col("user.id").alias("user_id")).agg(F.max("created_at").alias("updated_at")))
    as_of_ts = F.to_timestamp(F.lit(as_of + " +0000"), "yyyy-MM-dd HH:mm:ss Z")
    return expire(last, "updated_at", ttl_seconds, as_of_ts)


# The same results in plain SQL (DuckDB dialect) ---------------------------------

_SLOTS_SQL = r"""
o AS (
  SELECT lower(h) AS hashtag, timezone('UTC', created_at) AS created_at
  FROM (SELECT unnest(hashtags) AS h, created_at FROM posts) WHERE h IS NOT NULL AND lower(h) <> ''
), s AS (SELECT time_bucket(INTERVAL 5 MINUTE, created_at) AS slot, hashtag, count(*) AS n FROM o GROUP BY ALL),
w AS (
  SELECT slot + k * INTERVAL 5 MINUTE AS window_end, hashtag, sum(n) AS count
  FROM s, range(1, 4) r(k) GROUP BY ALL HAVING sum(n) > 0
)"""

TRENDING_TOP_N_SQL = "WITH " + _SLOTS_SQL.strip() + r""",
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, hashtag) AS rk FROM w)
SELECT window_end, rk::INTEGER AS rank, hashtag, count::BIGINT AS count FROM r WHERE rk <= 5
"""

ROLLING_COUNTS_SQL = "WITH " + _SLOTS_SQL.strip() + r""",
z AS (
  SELECT w.window_end + INTERVAL 5 MINUTE AS window_end, w.hashtag, 0 AS count FROM w
  WHERE NOT EXISTS (SELECT 1 FROM w w2 WHERE w2.hashtag = w.hashtag AND w2.window_end = w.window_end + INTERVAL 5 MINUTE)
), a AS (SELECT window_end, hashtag, count FROM w UNION ALL SELECT * FROM z),
f AS (SELECT min(slot) AS first FROM s)
SELECT window_end, hashtag, count::BIGINT AS count,
       (least((epoch(window_end) - epoch(f.first)) // 300, 3) * 300)::BIGINT AS window_seconds
FROM a, f
"""

RELATED_HASHTAGS_SQL = r"""
WITH p AS (SELECT post_id, any_value(hashtags) AS h FROM posts GROUP BY post_id),
t AS (SELECT DISTINCT post_id, lower(x) AS tag FROM (SELECT post_id, unnest(h) AS x FROM p) WHERE x <> ''),
n AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
g AS (SELECT a.tag, b.tag AS related, count(*) AS together FROM t a JOIN t b ON a.post_id = b.post_id AND a.tag <> b.tag GROUP BY ALL),
s AS (SELECT g.*, g.together / (a.n + b.n - g.together) AS similarity FROM g JOIN n a ON a.tag = g.tag JOIN n b ON b.tag = g.related),
r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related) AS rk FROM s)
SELECT tag, rk::INTEGER AS rank, related, together::BIGINT AS together, similarity FROM r WHERE rk <= 10
"""

MERGED_RANKINGS_SQL = r"""
WITH r AS (SELECT DISTINCT report_id, emitted_at, rankings FROM ranking_reports),
e AS (
  SELECT report_id, emitted_at, unnest(rankings) AS x, generate_subscripts(rankings, 1) AS position FROM r
), v AS (
  SELECT x.hashtag AS hashtag, x.count AS count, timezone('UTC', emitted_at) AS at, report_id, position
  FROM e WHERE x.hashtag IS NOT NULL AND x.count >= 0
), p AS (SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', emitted_at)) + INTERVAL 5 MINUTE AS period_end FROM r),
l AS (
  SELECT p.period_end, v.hashtag, arg_max(v.count, (v.at, v.report_id, v.position)) AS count
  FROM p JOIN v ON v.at < p.period_end GROUP BY ALL
), k AS (SELECT *, row_number() OVER (PARTITION BY period_end ORDER BY count DESC, hashtag) AS rk FROM l WHERE count > 0)
SELECT period_end, rk::INTEGER AS rank, hashtag, count FROM k WHERE rk <= 5
"""

TOPIC_ENCODE_SQL = "WITH " + _SLOTS_SQL.strip() + r""",
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, hashtag) AS rk FROM w),
t AS (SELECT window_end, rk AS rank, hashtag, count FROM r WHERE rk <= 5)
SELECT 'trending-' || substr(hashtag, 1, 1) AS topic, encode(hashtag) AS key,
       encode(json_object('window_end', strftime(window_end, '%Y-%m-%d %H:%M:%S'), 'rank', rank, 'count', count)::VARCHAR) AS value
FROM t WHERE regexp_full_match(substr(hashtag, 1, 1), '[a-z]')
"""

HASHTAG_COUNTER_SQL = r"""
SELECT lower(h) AS tag, count(*)::BIGINT AS uses, timezone('UTC', max(created_at)) AS last_seen
FROM (SELECT unnest(hashtags) AS h, created_at FROM posts) WHERE h IS NOT NULL AND lower(h) <> '' GROUP BY 1
"""

USER_PROFILE_UPSERT_SQL = r"""
SELECT "user".id AS user_id,
       arg_max_null("user".screen_name, (created_at, post_id)) AS screen_name,
       arg_max_null("user".friends_count, (created_at, post_id)) AS friends_count,
       arg_max_null("user".followers_count, (created_at, post_id)) AS followers_count,
       timezone('UTC', max(created_at)) AS updated_at
FROM posts WHERE "user".id IS NOT NULL GROUP BY 1
"""

ACTIVE_USER_SQL = r"""
SELECT "user".id AS user_id, timezone('UTC', max(created_at)) AS updated_at FROM posts
WHERE "user".id IS NOT NULL GROUP BY 1
HAVING max(created_at) + INTERVAL 6 HOUR > TIMESTAMPTZ '2016-11-04 00:00:00+00'
"""
