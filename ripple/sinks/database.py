"""Inserting rows into a relational database table through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def insert_rows(df: DataFrame, url: str, table: str, columns: list[str] | None = None,
                properties: dict | None = None) -> None:
    """Append all columns, or only ``columns``, of ``df`` to ``table``.

    Every task opens its own connection, so inserts run in parallel; the
    database must be reachable from the executors.
    """
    rows = df.select(*columns) if columns else df
    rows.write.mode("append").jdbc(url, table, properties=properties or {})
