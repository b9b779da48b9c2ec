"""Column expressions for event time.

Results do not depend on the session time zone: text is parsed with an
explicit UTC offset, and instants are rendered or floored in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of the 'yyyy-MM-dd HH:mm:ss' event-time text.
DATETIME_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_datetime(c) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a UTC instant; anything else is null.

    A value parses only when it has exactly that shape and names a real
    instant (no 31 November, no hour 25); ANSI mode never fails on bad input.
    """
    text = _col(c)
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                                F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(text.rlike(DATETIME_SHAPE), parsed)


def floor_seconds(c, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` from the epoch."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def periods_since(c, origin: str, seconds: int) -> Column:
    """Whole ``seconds``-long periods between the UTC ``origin`` text and ``c``."""
    origin_micros = F.unix_micros(F.to_timestamp(F.lit(origin + " +0000"), "yyyy-MM-dd HH:mm:ss Z"))
    return F.floor((F.unix_micros(_col(c)) - origin_micros) / F.lit(seconds * 1_000_000)).cast("bigint")


def utc_wallclock(c) -> Column:
    """Shift an instant so that session-zone rendering shows its UTC wall clock."""
    return F.from_utc_timestamp(_col(c), F.current_timezone())


def utc_format(c, pattern: str) -> Column:
    """Render an instant in UTC with a datetime pattern."""
    return F.date_format(utc_wallclock(c), pattern)


def utc_date(c) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wallclock(c))


def millis_between(start, end) -> Column:
    """``end - start`` in milliseconds as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1000.0)
