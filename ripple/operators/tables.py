"""Keyed table upkeep as DataFrame functions: upserts, counters and expiry.

Each function takes the current table (or None) and a batch of updates and
returns the next version; ``sinks.snapshots.SnapshotTable`` stores versions so
that a replayed batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(updates: DataFrame, key: str, seq: list[str], fields: list[str]) -> DataFrame:
    """The fields of each key's latest update, ordered by ``seq`` (ties: last ``seq`` column)."""
    order = F.struct(*[F.col(c) for c in seq])
    row = F.struct(*[F.col(c) for c in fields])
    return (updates.groupBy(key).agg(F.max_by(row, order).alias("_r"))
            .select(key, *[F.col("_r." + c).alias(c) for c in fields]))


def upsert(target: DataFrame | None, updates: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Rows of ``updates`` replace the target rows with the same key; the rest stay.

    ``updates`` holds at most one row per key (see ``latest_per_key``).
    """
    cols = [key, *fields]
    if target is None:
        return updates.select(*cols)
    kept = target.select(*cols).join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*cols))


def add_counters(target: DataFrame | None, deltas: DataFrame, key: str, counters: list[str],
                 latest: dict[str, str]) -> DataFrame:
    """Add ``counters`` of the deltas to the table and overwrite the ``latest`` columns.

    ``latest`` maps a plain column to the column that orders its writes (the
    greatest wins, e.g. ``{'last_seen': 'last_seen'}``).
    """
    cols = [key, *counters, *latest.keys()]
    both = deltas.select(*cols) if target is None else target.select(*cols).unionByName(deltas.select(*cols))
    aggs = [F.sum(c).alias(c) for c in counters]
    aggs += [F.max_by(F.col(c), F.col(order)).alias(c) for c, order in latest.items()]
    return both.groupBy(key).agg(*aggs)


def expire(table: DataFrame, updated_at: str, ttl_seconds: int, as_of: Column) -> DataFrame:
    """Keep keys whose last write plus ``ttl_seconds`` is after the instant ``as_of``."""
    deadline = F.timestamp_add("SECOND", F.lit(ttl_seconds), F.col(updated_at))
    return table.where(deadline > as_of)
