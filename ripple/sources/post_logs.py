"""Captured feed files: records ``EEE MMM dd HH:mm:ss zzz yyyy<TAB>text``.

A record's text continues on the following lines until the next record start.
The parse works on each file's text in place (array and regex expressions), so
a file never leaves the task that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Start of a record: English day and month abbreviations, time, the US central
# zone as CDT or CST, year, then a tab.
RECORD_START = (
    "(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    "([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) (CDT|CST) ([0-9]{4})\\t"
)

# UTC offsets of the zone abbreviations a record can carry.
ZONE_OFFSETS = {"CDT": "-05:00", "CST": "-06:00"}


def parse_post_log(logs: DataFrame, id_col: str = "log_id", body_col: str = "body") -> DataFrame:
    """One row per record: ``log_id, record_no, ts, text``.

    ``record_no`` counts records from 1 within a body, lines before the first
    record are ignored, trailing empty lines of a record are removed, and ``ts``
    is the stated local time converted to UTC.
    """
    pieces = F.split(F.col(body_col), "\\n(?=" + RECORD_START + ")")
    head_is_record = F.when(F.col("_pieces")[0].rlike("^" + RECORD_START), 1).otherwise(0)
    exploded = (logs
                .select(F.col(id_col).alias("log_id"), pieces.alias("_pieces"))
                .withColumn("_shift", head_is_record)
                .select("log_id", "_shift", F.posexplode("_pieces").alias("_pos", "_rec"))
                .where(F.col("_rec").rlike("^" + RECORD_START)))
    rec = F.col("_rec")
    zone = F.regexp_extract(rec, "^" + RECORD_START, 5)
    offset = F.when(zone == "CDT", F.lit(ZONE_OFFSETS["CDT"])).otherwise(F.lit(ZONE_OFFSETS["CST"]))
    local = F.concat_ws(" ",
                        F.regexp_extract(rec, "^" + RECORD_START, 2),
                        F.regexp_extract(rec, "^" + RECORD_START, 3),
                        F.regexp_extract(rec, "^" + RECORD_START, 4),
                        F.regexp_extract(rec, "^" + RECORD_START, 6),
                        offset)
    ts = F.try_to_timestamp(local, F.lit("MMM dd HH:mm:ss yyyy XXX"))
    text = F.regexp_replace(F.regexp_replace(rec, "^" + RECORD_START, ""), "\\n+\\z", "")
    return exploded.select(
        "log_id",
        (F.col("_pos") + F.col("_shift")).cast("int").alias("record_no"),
        ts.alias("ts"),
        text.alias("text"),
    )
