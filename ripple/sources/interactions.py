"""The social interaction stream: ``user_a, user_b, ts, interaction`` as text.

``user_a`` mentioned (``MT``), retweeted (``RT``) or replied to (``RE``)
``user_b``. The stream arrives as headerless CSV files, so every column is text
and the event time is parsed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripple.functions.time import parse_utc_datetime

# Column layout of the headerless CSV files, in file order.
INTERACTION_SCHEMA = T.StructType([
    T.StructField("user_a", T.StringType()),
    T.StructField("user_b", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("interaction", T.StringType()),
])

# Interaction codes, as the stream writes them.
MENTION, RETWEET, REPLY = "MT", "RT", "RE"


def with_event_time(interactions: DataFrame, out: str = "event_time") -> DataFrame:
    """Add the parsed UTC event time; unparseable or null ``ts`` gives null."""
    return interactions.withColumn(out, parse_utc_datetime("ts"))


def timed_interactions(interactions: DataFrame) -> DataFrame:
    """Rows whose ``ts`` parses, with ``event_time`` added."""
    return with_event_time(interactions).where(F.col("event_time").isNotNull())


# CSV options of the interaction files: no header, blanks kept as written, and
# a quoted empty field is an empty string.
CSV_OPTIONS = {"header": "false", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def read_csv_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                    null_value: str | None = None) -> DataFrame:
    """Watch ``folder`` for headerless CSV files of interactions.

    ``null_value`` names the text that stands for a missing field, when the
    files mark one; codes such as ``''`` and null then remain different groups.
    """
    reader = spark.readStream.schema(INTERACTION_SCHEMA).options(**CSV_OPTIONS)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def read_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Batch read of the same CSV layout."""
    reader = spark.read.schema(INTERACTION_SCHEMA).options(**CSV_OPTIONS)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)
