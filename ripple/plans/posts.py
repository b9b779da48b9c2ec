"""Jobs over landed posts: changing-filter top words, control schedules, the
keyword collector, duplicate reports, index export and feed-log parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.functions.text import (collapse_whitespace, is_alphabetic, normalize_token,
                                   split_whitespace)
from ripple.functions.time import floor_seconds, periods_since, utc_format
from ripple.operators.joins import asof_attach, validity_intervals
from ripple.operators.ordered import number_rows
from ripple.operators.ranking import top_fraction, top_fraction_bucketed
from ripple.session import read_in_file_order, read_table, run_folder
from ripple.sources.lists import clean_word_list
from ripple.sources.post_logs import parse_post_log

INTERVAL_SECONDS = 30
# Start of the interval numbering and of the sampled control schedule (UTC).
SCHEDULE_START = "2016-11-02 00:00:00"
SCHEDULE_END = "2016-11-03 23:59:30"
SEED = 42
COLLECTOR_CAP = 500_000
DEFAULT_KEYWORDS = ["when", "what if"]


# Changing filters ---------------------------------------------------------------

def control_intervals(controls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validity intervals of the ``tags`` and of the ``limit`` control feeds.

    Repeated rows count once; at equal ``valid_from`` the larger ``control_id``
    wins; each value holds until the next row of its kind.
    """
    def of_kind(kind: str, cols: list[str]) -> DataFrame:
        rows = controls.where(F.col("kind") == kind)
        return validity_intervals(rows, "kind", ["valid_from", "control_id"], cols, "control_id")

    return of_kind("tags", ["tags"]), of_kind("limit", ["max_friends"])


def attach_controls(posts: DataFrame, controls: DataFrame, ts: str = "created_at") -> DataFrame:
    """Posts with the ``tags`` and ``max_friends`` in effect at ``ts``; posts before
    either feed's first value are dropped. A feed's last value holds for good."""
    tags, limits = control_intervals(controls)
    return asof_attach(asof_attach(posts, ts, tags, ["tags"]), ts, limits, ["max_friends"], times=posts)


def passes_filter(hashtags: Column, tags: Column, friends: Column, limit: Column) -> Column:
    """Some lower-cased hashtag equals a control tag, and the friend count is below the limit."""
    hit = F.exists(hashtags, lambda h: F.array_contains(tags, F.lower(h)))
    return F.coalesce(hit, F.lit(False)) & F.coalesce(friends < limit, F.lit(False))


def filtered_interval_texts(posts: DataFrame, controls: DataFrame) -> DataFrame:
    """Distinct ``(interval_start, text)`` of the posts that pass the filters in effect."""
    attached = attach_controls(posts, controls)
    ok = passes_filter(F.col("hashtags"), F.col("tags"), F.col("user.friends_count"), F.col("max_friends"))
    return (attached.where(ok)
            .select(floor_seconds("created_at", INTERVAL_SECONDS).alias("interval_start"), "text")
            .distinct())


def interval_word_counts(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(interval_start, word, count)`` of normalised alphabetic non-stop tokens."""
    words = (texts.select("interval_start", F.explode(split_whitespace("text")).alias("w"))
             .select("interval_start", normalize_token("w").alias("word"))
             .where(is_alphabetic("word")))
    stop = clean_word_list(stop_words)
    kept = words.join(stop, "word", "left_anti")
    return kept.groupBy("interval_start", "word").agg(F.count(F.lit(1)).alias("count"))


def _inputs(spark, data_dir):
    posts = read_table(spark, data_dir, "posts")
    controls = read_table(spark, data_dir, "filter_controls", spread=False)
    stop = read_table(spark, data_dir, "stop_words", spread=False)
    return posts, controls, stop


def interval_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 30-second interval, the most frequent half of the words of the passing posts."""
    posts, controls, stop = _inputs(spark, data_dir)
    counts = interval_word_counts(filtered_interval_texts(posts, controls), stop)
    ranked = top_fraction(counts, ["interval_start"], "count", "word", 0.5)
    return ranked.select("interval_start", F.col("rank").cast("int").alias("rank"), "word", "count")


def interval_top_words_bucketed(spark: SparkSession, data_dir: str, buckets: int = 5) -> DataFrame:
    """The top half of each of ``buckets`` MD5 word buckets per interval, ranked together."""
    posts, controls, stop = _inputs(spark, data_dir)
    counts = interval_word_counts(filtered_interval_texts(posts, controls), stop)
    ranked = top_fraction_bucketed(counts, ["interval_start"], "count", "word", buckets, 0.5)
    return ranked.select("interval_start", "bucket", F.col("rank").cast("int").alias("rank"), "word", "count")


def interval_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct texts of the passing posts per 30-second interval."""
    posts, controls, _ = _inputs(spark, data_dir)
    return filtered_interval_texts(posts, controls)


def interval_id(ts: Column | str) -> Column:
    """Interval number since ``SCHEDULE_START`` (used to name output folders)."""
    return periods_since(ts, SCHEDULE_START, INTERVAL_SECONDS)


def post_control_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post (repeats kept) with the hashtag set and friend limit in effect at its creation."""
    posts, controls, _ = _inputs(spark, data_dir)
    attached = attach_controls(posts, controls)
    return attached.select("post_id", "created_at", "tags", "max_friends")


# Control schedule ------------------------------------------------------------

def sample_schedule(controls: DataFrame, start: str, end: str, period_seconds: int, seed: int) -> DataFrame:
    """Reproducible per-interval control values by seeded hashing.

    For interval ``i`` the ``floor(n / 2)`` candidate tags with the smallest
    ``md5('seed|i|tag')`` are chosen (n = distinct tags of the feed), and the
    limit with the smallest ``md5('seed|i|limit')``. Each candidate row is
    fanned out over the intervals -- the work is intervals x candidates by
    definition -- and the choice is a grouped top-k per interval.
    """
    spark = controls.sparkSession
    fmt = "%Y-%m-%d %H:%M:%S"
    span = dt.datetime.strptime(end, fmt) - dt.datetime.strptime(start, fmt)
    count = int(span.total_seconds()) // period_seconds + 1
    ids = F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))

    def hashed(value: Column) -> Column:
        return F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("interval_id").cast("string"), value.cast("string")))

    tags = (controls.select(F.explode("tags").alias("tag")).where(F.col("tag").isNotNull()).distinct())
    n = tags.count()
    keep = n // 2
    intervals = spark.range(count).withColumnRenamed("id", "interval_id")
    if keep > 0:
        fanned = tags.select("tag", F.explode(ids).alias("interval_id")).withColumn("_h", hashed(F.col("tag")))
        w = Window.partitionBy("interval_id").orderBy("_h")
        chosen = (fanned.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep)
                  .groupBy("interval_id").agg(F.sort_array(F.collect_list("tag")).alias("tags")))
    else:
        chosen = intervals.select("interval_id", F.array().cast("array<string>").alias("tags"))
    limits = (controls.select("max_friends").where(F.col("max_friends").isNotNull()).distinct()
              .select("max_friends", F.explode(ids).alias("interval_id"))
              .withColumn("_h", hashed(F.col("max_friends")))
              .groupBy("interval_id").agg(F.min_by("max_friends", "_h").alias("max_friends")))
    start_ts = F.to_timestamp(F.lit(start + " +0000"), "yyyy-MM-dd HH:mm:ss Z")
    return (intervals.join(chosen, "interval_id", "left").join(limits, "interval_id", "left")
            .select("interval_id",
                    F.timestamp_add("SECOND", F.col("interval_id") * F.lit(period_seconds), start_ts)
                    .alias("interval_start"),
                    F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
                    F.col("max_friends").cast("int").alias("max_friends")))


def control_schedule_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """A seeded per-interval schedule of hashtag sets and friend limits for the posting days."""
    controls = read_table(spark, data_dir, "filter_controls")
    return sample_schedule(controls, SCHEDULE_START, SCHEDULE_END, INTERVAL_SECONDS, seed)


# Keyword collector ---------------------------------------------------------------

def keyword_match(text: Column, keywords: list[str]) -> Column:
    """True when every word of some keyword equals (ignoring case) a token of ``text``.

    Tokens are whitespace-separated and keep their punctuation. An empty
    keyword list matches everything.
    """
    if not keywords:
        return F.lit(True)
    tokens = F.transform(split_whitespace(text), lambda t: F.lower(t))
    clauses = []
    for kw in keywords:
        words = kw.split()
        if not words:
            continue
        wanted = F.array(*[F.lower(F.lit(w)) for w in words])
        clauses.append(F.forall(wanted, lambda w: F.array_contains(tokens, w)))
    if not clauses:
        return F.lit(True)
    out = clauses[0]
    for c in clauses[1:]:
        out = out | c
    return out


def first_rows(rows: DataFrame, cap: int) -> DataFrame:
    """The first ``cap`` rows in file order, by ``_file`` and ``_row``, without moving whole rows.

    Counts per file find the file in which the cap is reached, and row numbers
    there the last row to keep; both are filters on the scan that follows.
    """
    per_file = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.orderBy("_file"))
    cut = per_file.withColumn("total", so_far).where(F.col("total") >= cap).orderBy("_file").first()
    if cut is None:
        return rows
    place = rows.where(F.col("_file") == cut["_file"]).select("_file", "_row")
    numbered = number_rows(place, ["_file"], ["_row"], F.shiftright("_row", 20), "_n")
    last = numbered.where(F.col("_n") == cap - (cut["total"] - cut["n"])).first()
    end = last["_row"] if last else -1
    return rows.where((F.col("_file") < cut["_file"]) | ((F.col("_file") == cut["_file"]) & (F.col("_row") <= end)))


def is_wanted(keywords: list[str]) -> Column:
    """English posts that match a keyword; without keywords every post, in whatever language."""
    return (F.col("lang") == "en") & keyword_match(F.col("text"), keywords) if keywords else F.lit(True)


def collect_keyword_posts(posts: DataFrame, keywords: list[str], cap: int) -> DataFrame:
    """The first ``cap`` wanted posts in file order, whitespace collapsed."""
    matched = posts.where(is_wanted(keywords))
    return first_rows(matched, cap).select(collapse_whitespace("text").alias("text"))


def keyword_collector(spark: SparkSession, data_dir: str, keywords: list[str] = DEFAULT_KEYWORDS,
                      cap: int = COLLECTOR_CAP) -> DataFrame:
    """English posts matching any keyword (all posts for no keywords): the first ``cap`` in table order,
    whitespace collapsed."""
    return collect_keyword_posts(read_in_file_order(spark, data_dir, "posts"), keywords, cap)


# Reports and exports -----------------------------------------------------------

def duplicate_post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts posted under two or more post ids, with the first such post.

    Two aggregations: per (text, post_id) to fold redelivered rows, then per
    text; both aggregate map-side, so a text repeated very often never
    gathers its raw rows in one task.
    """
    posts = read_table(spark, data_dir, "posts")
    per_post = posts.groupBy("text", "post_id").agg(F.min("created_at").alias("created_at"))
    per_text = (per_post.groupBy("text")
                .agg(F.count(F.lit(1)).alias("n_posts"),
                     F.min(F.struct("created_at", "post_id")).alias("_first"))
                .where(F.col("n_posts") >= 2))
    return per_text.select("text", "n_posts", F.col("_first.post_id").alias("first_post_id"),
                           F.col("_first.created_at").alias("first_created_at"))


def index_documents(posts: DataFrame) -> DataFrame:
    """``(index, doc_id, body)`` search documents, one per distinct post id."""
    body = F.struct(
        F.col("post_id").alias("id"),
        utc_format("created_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("created_at"),
        F.col("user.id").alias("user_id"),
        F.col("lang").alias("lang"),
        F.col("text").alias("text"),
        F.transform(F.coalesce("hashtags", F.array().cast("array<string>")), lambda t: F.lower(t)).alias("tags"))
    return (posts.dropDuplicates(["post_id"])
            .select(F.concat(F.lit("posts-"), utc_format("created_at", "yyyy.MM.dd")).alias("index"),
                    F.col("post_id").cast("string").alias("doc_id"),
                    F.to_json(body, {"ignoreNullFields": "false"}).alias("body")))


def post_index_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Search-index documents for every post, written as JSON lines partitioned by index.

    Returns the written documents, read back from ``folder`` (default: a new
    run folder under the shared root).
    """
    folder = folder or run_folder(spark, "post_index")
    docs = index_documents(read_table(spark, data_dir, "posts"))
    docs.write.mode("overwrite").partitionBy("index").parquet(folder)
    return spark.read.schema(docs.schema).parquet(folder).select("index", "doc_id", "body")


def stopword_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw stop-word file as a clean distinct lower-case word list."""
    return clean_word_list(read_table(spark, data_dir, "stop_words", spread=False))


def post_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured feed files as one timestamped row per record."""
    return parse_post_log(read_table(spark, data_dir, "post_logs"))


# The same results in plain SQL (DuckDB dialect) ---------------------------------

_CONTROLS_SQL = r"""
ctl AS (SELECT DISTINCT control_id, valid_from, kind, tags, max_friends FROM filter_controls),
ctl1 AS (SELECT * FROM ctl QUALIFY row_number() OVER (PARTITION BY kind, valid_from ORDER BY control_id DESC) = 1),
tg AS (SELECT valid_from, tags FROM ctl1 WHERE kind = 'tags'),
lm AS (SELECT valid_from, max_friends FROM ctl1 WHERE kind = 'limit'),
att AS (
  SELECT p.*, tg.tags AS ctags, lm.max_friends AS climit
  FROM posts p ASOF JOIN tg ON p.created_at >= tg.valid_from ASOF JOIN lm ON p.created_at >= lm.valid_from
)"""

_PASSING_SQL = _CONTROLS_SQL + r""",
texts AS (
  SELECT DISTINCT timezone('UTC', time_bucket(INTERVAL 30 SECOND, created_at)) AS interval_start, text FROM att
  WHERE coalesce(list_bool_or(list_transform(hashtags, lambda h: list_contains(ctags, lower(h)))), false)
    AND coalesce(p_friends(att) < climit, false)
)""".replace("p_friends(att)", "att.\"user\".friends_count")

_WORDS_SQL = _PASSING_SQL + r""",
stop AS (
  SELECT DISTINCT lower(regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM stop_words
),
toks AS (
  SELECT interval_start, regexp_replace(lower(tok), '^#', '') AS word
  FROM (SELECT interval_start, unnest(string_split_regex(text, '[ \t\n\r\f\v]+')) AS tok FROM texts)
  WHERE tok <> ''
),
counts AS (
  SELECT interval_start, word, count(*)::BIGINT AS count FROM toks
  WHERE regexp_full_match(word, '\p{L}+') AND word NOT IN (SELECT word FROM stop WHERE word <> '')
  GROUP BY ALL
)"""

INTERVAL_TOP_WORDS_SQL = "WITH " + _WORDS_SQL.strip() + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY interval_start ORDER BY count DESC, word) AS rk,
         count(*) OVER (PARTITION BY interval_start) AS d FROM counts
)
SELECT interval_start, rk::INTEGER AS rank, word, count FROM ranked WHERE rk <= d // 2
"""

INTERVAL_TOP_WORDS_BUCKETED_SQL = "WITH " + _WORDS_SQL.strip() + r""",
b AS (SELECT *, (('0x' || substr(md5(word), 1, 8))::BIGINT % 5)::INTEGER AS bucket FROM counts),
kept AS (
  SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY interval_start, bucket ORDER BY count DESC, word)
                         <= count(*) OVER (PARTITION BY interval_start, bucket) // 2
)
SELECT interval_start, bucket,
       row_number() OVER (PARTITION BY interval_start ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM kept
"""

INTERVAL_POSTS_SQL = "WITH " + _PASSING_SQL.strip() + "\nSELECT interval_start, text FROM texts"

POST_CONTROL_ASOF_SQL = ("WITH " + _CONTROLS_SQL.strip()
                         + "\nSELECT post_id, timezone('UTC', created_at) AS created_at, ctags AS tags, "
                           "climit AS max_friends FROM att")

CONTROL_SCHEDULE_SQL = r"""
WITH t AS (SELECT DISTINCT tag FROM (SELECT unnest(tags) AS tag FROM filter_controls) WHERE tag IS NOT NULL),
n AS (SELECT count(*) AS n FROM t),
l AS (SELECT DISTINCT max_friends AS lim FROM filter_controls WHERE max_friends IS NOT NULL),
iv AS (SELECT range AS interval_id FROM range(5760)),
tr AS (SELECT interval_id, tag, row_number() OVER (PARTITION BY interval_id ORDER BY md5('42|' || interval_id || '|' || tag)) AS rk FROM iv, t),
tg AS (SELECT interval_id, list_sort(list(tag)) AS tags FROM tr, n WHERE rk <= n.n // 2 GROUP BY interval_id),
lm AS (SELECT interval_id, arg_min(lim, md5('42|' || interval_id || '|' || lim)) AS max_friends FROM iv, l GROUP BY interval_id)
SELECT iv.interval_id::BIGINT AS interval_id,
       TIMESTAMP '2016-11-02 00:00:00' + iv.interval_id * INTERVAL 30 SECOND AS interval_start,
       coalesce(tg.tags, []::VARCHAR[]) AS tags, lm.max_friends::INTEGER AS max_friends
FROM iv LEFT JOIN tg USING (interval_id) LEFT JOIN lm USING (interval_id)
"""

KEYWORD_COLLECTOR_SQL = r"""
WITH t AS (SELECT text, string_split_regex(lower(text), '[ \t\n\r\f\v]+') AS w FROM posts WHERE lang = 'en')
SELECT regexp_replace(text, '[ \t\n\r\f\v]+', ' ', 'g') AS text FROM t
WHERE list_contains(w, 'when') OR list_has_all(w, ['what', 'if'])
"""

DUPLICATE_POST_SQL = r"""
WITH p AS (SELECT text, post_id, min(created_at) AS c FROM posts GROUP BY ALL)
SELECT text, count(*)::BIGINT AS n_posts, arg_min(post_id, (c, post_id)) AS first_post_id,
       timezone('UTC', min(c)) AS first_created_at
FROM p GROUP BY text HAVING count(*) >= 2
"""

STOPWORD_CLEAN_SQL = r"""
SELECT DISTINCT lower(regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM stop_words
WHERE lower(regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> ''
"""

POST_LOG_PARSE_SQL = r"""
WITH lines AS (
  SELECT log_id, unnest(range(1, len(l) + 1)) AS i, unnest(l) AS line
  FROM (SELECT log_id, string_split(body, chr(10)) AS l FROM post_logs)
), marked AS (
  SELECT *, regexp_matches(line, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} (CDT|CST) [0-9]{4}\t') AS is_start
  FROM lines
), numbered AS (
  SELECT *, sum(is_start::INT) OVER (PARTITION BY log_id ORDER BY i) AS record_no FROM marked
), recs AS (
  SELECT log_id, record_no, string_agg(line, chr(10) ORDER BY i) AS rec FROM numbered WHERE record_no > 0 GROUP BY ALL
)
SELECT log_id, record_no::INTEGER AS record_no,
       strptime(substr(rec, 5, 15) || ' ' || substr(rec, 25, 4), '%b %d %H:%M:%S %Y')
         + CASE substr(rec, 21, 3) WHEN 'CDT' THEN INTERVAL 5 HOUR ELSE INTERVAL 6 HOUR END AS ts,
       regexp_replace(substr(rec, 30), '\n+$', '') AS text
FROM recs
"""

POST_INDEX_SQL = r"""
SELECT DISTINCT ON (post_id)
       'posts-' || strftime(timezone('UTC', created_at), '%Y.%m.%d') AS "index", post_id::VARCHAR AS doc_id,
       json_object('id', post_id,
                   'created_at', strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f'),
                   'user_id', "user".id, 'lang', lang, 'text', text,
                   'tags', coalesce(list_transform(hashtags, lambda t: lower(t)), []::VARCHAR[]))::VARCHAR AS body
FROM posts
"""
