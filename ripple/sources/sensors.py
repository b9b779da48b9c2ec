"""Home-sensor queue messages: decode to typed readings and encode back.

A message is ``topic = /users/<user>/<location>/<device>``, ``key =
<device>#<n>`` with a per-device counter, and ``value = <temperature>/<humidity>``
as UTF-8 bytes, identified by ``(partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction.
DECIMAL = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
# The message key: device id, '#', a non-negative decimal counter.
KEY_PATTERN = "^(.*)#([0-9]+)\\z"


def key_text(c="key"):
    """The key bytes as text (a plain cast never fails on malformed UTF-8)."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def key_sequence(c="key"):
    """The counter ``n`` of a ``device#n`` key, or null when the key is malformed."""
    text = key_text(c)
    digits = F.regexp_extract(text, KEY_PATTERN, 2)
    return F.when(text.rlike(KEY_PATTERN), digits.try_cast("bigint"))


def key_device(c="key"):
    text = key_text(c)
    return F.when(text.rlike(KEY_PATTERN), F.regexp_extract(text, KEY_PATTERN, 1))


def _decoded_columns(messages: DataFrame) -> DataFrame:
    topic_parts = F.split(F.col("topic"), "/")
    value_text = F.col("value").cast("string")
    value_parts = F.split(value_text, "/")
    topic_ok = ((F.size(topic_parts) == 5) & (F.get(topic_parts, 0) == "") & (F.get(topic_parts, 1) == "users"))
    seq = key_sequence("key")
    value_ok = ((F.size(value_parts) == 2)
                & F.get(value_parts, 0).rlike("^" + DECIMAL + "\\z")
                & F.get(value_parts, 1).rlike("^" + DECIMAL + "\\z"))
    temperature = F.get(value_parts, 0).try_cast("double")
    humidity = F.get(value_parts, 1).try_cast("double")
    reason = (F.when(~topic_ok, F.lit("bad topic"))
              .when(seq.isNull(), F.lit("bad key"))
              .when(~value_ok | temperature.isNull() | humidity.isNull(), F.lit("bad value")))
    return messages.select(
        "partition", "offset", "ts",
        F.get(topic_parts, 2).alias("user"), F.get(topic_parts, 3).alias("location"),
        F.get(topic_parts, 4).alias("device_id"),
        seq.alias("seq"), temperature.alias("temperature"), humidity.alias("humidity"),
        reason.alias("_reason"),
    )


def decode_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into readings and rejects.

    Readings: ``partition, offset, ts, user, location, device_id, seq,
    temperature, humidity`` for every valid message (redeliveries kept).
    Rejects: ``partition, offset, reason`` for every invalid one.
    """
    decoded = _decoded_columns(messages)
    readings = decoded.where(F.col("_reason").isNull()).drop("_reason")
    rejects = decoded.where(F.col("_reason").isNotNull()).select(
        "partition", "offset", F.col("_reason").alias("reason"))
    return readings, rejects


def encode_readings(readings: DataFrame) -> DataFrame:
    """Build outgoing messages: topic from the path parts, payload ``t/h`` with one decimal each."""
    topic = F.concat(F.lit("/users/"), F.col("user"), F.lit("/"), F.col("location"),
                     F.lit("/"), F.col("device_id"))
    payload = F.format_string("%.1f/%.1f", F.col("temperature"), F.col("humidity"))
    return readings.select("partition", "offset", topic.alias("topic"),
                           F.encode(payload, "UTF-8").alias("payload"))
