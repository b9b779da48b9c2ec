"""Publishing rows to a message queue.

Rows carry ``topic``, ``key`` and ``value`` columns, so every row picks its own
topic; a Kafka writer delivers each row at least once. The Kafka connector
package must be on the classpath of the cluster that runs this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, bootstrap_servers: str, options: dict | None = None) -> None:
    """Write ``(topic, key, value)`` rows to Kafka, one message per row."""
    writer = (messages.select("topic", "key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_stream(messages: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Continuously publish a stream of ``(topic, key, value)`` rows (at-least-once)."""
    return (messages.select("topic", "key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint).start())
