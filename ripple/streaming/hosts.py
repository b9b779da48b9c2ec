"""Host snapshots joined one-to-one while their streams arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ripple.operators.joins import match_rejects, matched_once
from ripple.plans.ops import SNAPSHOT_KEYS, gather_snapshots


def run_host_snapshot_join(spark: SparkSession, snapshots: DataFrame, out: str, reject_path: str, checkpoint: str,
                           lateness: str = "10 minutes", available_now: bool = False, period: str = "1 minute") -> StreamingQuery:
    """Write complete host snapshots to ``out``, and streams that fail to deliver theirs to ``reject_path``.

    A host's snapshot is decided once the newest time seen is ``lateness`` past it: until
    then its streams may still come, afterwards what lacks a partner is reported. The
    checkpoint keeps undecided snapshots across restarts. Each micro-batch has its own
    folder, which a replay writes again.
    """
    def write(gathered: DataFrame, batch_id: int) -> None:
        gathered.persist()
        matched_once(gathered).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        match_rejects(gathered, SNAPSHOT_KEYS).write.mode("overwrite").parquet(f"{reject_path}/batch={batch_id}")
        gathered.unpersist()

    writer = (gather_snapshots(snapshots.withWatermark("ts", lateness)).writeStream.outputMode("append")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)).start()
