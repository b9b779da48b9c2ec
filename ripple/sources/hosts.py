"""Host counter snapshots: raw ``/proc/diskstats`` and ``/proc/net/dev`` lines.

Each line becomes rows ``(host, device, metric, ts, value)`` with the value in
bytes: disk sectors (zero-based fields 5 and 9) are multiplied by 512, network
counters (fields 1 and 9 after ``iface:``) are already bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.functions.text import WHITESPACE_RUN, strip_whitespace

SECTOR_BYTES = 512


def counter_rows(snapshots: DataFrame) -> DataFrame:
    """``(host, ts, device, read_bytes, write_bytes, rx_bytes, tx_bytes)`` of every usable line, copies included.

    A disk has no network counters and the other way round. Headers, and lines
    whose two counters are not both integers, are ignored.
    """
    rows = snapshots.select("host", "ts", "source", F.split(strip_whitespace("line"), WHITESPACE_RUN).alias("f"))
    first, number = F.get("f", 0), lambda i: F.when(F.get("f", i).rlike("^[+-]?[0-9]+$"), F.get("f", i).try_cast("bigint"))
    disk = (F.col("source") == "diskstats") & (F.size("f") >= 14)
    net = (F.col("source") == "net_dev") & first.endswith(":")
    counters = {"read_bytes": F.when(disk, number(5) * SECTOR_BYTES), "write_bytes": F.when(disk, number(9) * SECTOR_BYTES),
                "rx_bytes": F.when(net, number(1)), "tx_bytes": F.when(net, number(9))}
    device = F.when(disk, F.get("f", 2)).when(net, F.regexp_replace(first, ":$", ""))
    both = [F.col(a).isNotNull() & F.col(b).isNotNull() for a, b in (("read_bytes", "write_bytes"), ("rx_bytes", "tx_bytes"))]
    return rows.select("host", "ts", device.alias("device"), *(c.alias(n) for n, c in counters.items())).where(both[0] | both[1])


def parse_counter_lines(snapshots: DataFrame) -> DataFrame:
    """Typed counter readings; header and malformed lines are ignored, identical rows count once."""
    fields = F.split(strip_whitespace("line"), WHITESPACE_RUN)
    base = (snapshots.select("host", "ts", "source", "line").distinct()
            .withColumn("_f", fields))
    f = F.col("_f")

    def num(i):
        return F.get(f, i).try_cast("bigint")

    disk = (base.where((F.col("source") == "diskstats") & (F.size(f) >= 14))
            .select("host", "ts", F.get(f, 2).alias("device"),
                    F.array(F.struct(F.lit("read_bytes").alias("metric"), (num(5) * SECTOR_BYTES).alias("value")),
                            F.struct(F.lit("write_bytes").alias("metric"), (num(9) * SECTOR_BYTES).alias("value")))
                    .alias("_m")))
    net = (base.where((F.col("source") == "net_dev") & F.get(f, 0).endswith(":"))
           .select("host", "ts", F.regexp_replace(F.get(f, 0), ":$", "").alias("device"),
                   F.array(F.struct(F.lit("rx_bytes").alias("metric"), num(1).alias("value")),
                           F.struct(F.lit("tx_bytes").alias("metric"), num(9).alias("value")))
                   .alias("_m")))
    return (disk.unionByName(net)
            .select("host", "device", "ts", F.explode("_m").alias("_x"))
            .select("host", "device", F.col("_x.metric").alias("metric"), "ts",
                    F.col("_x.value").alias("value"))
            .where(F.col("value").isNotNull()))
