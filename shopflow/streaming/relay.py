"""Relay: forward each raw sale message once to the staged topic as a JSON array.

The stream reads the intake topic in offset order per partition and writes one output
record per source message that holds at least one event. The file sink commits each
micro-batch exactly once against the query checkpoint, so a restart neither skips nor
repeats a message; the Kafka sink is at-least-once, as Kafka sinks are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.messages import relay_messages
from shopflow.schemas import RELAYED_TOPIC


def start_relay(
    messages: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Relay ``messages`` (a streaming DataFrame of bus records) to ``target``.

    ``target`` is ``kafka://servers`` or a folder; a folder receives records with the
    source ``partition`` and ``offset`` so each relayed message names its origin.
    """
    relayed = relay_messages(messages)
    trig = trigger or {"processingTime": "5 seconds"}
    if target.startswith("kafka://"):
        out = relayed.select(F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit(RELAYED_TOPIC).alias("topic"))
        return (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", target[len("kafka://"):])
            .option("checkpointLocation", checkpoint)
            .trigger(**trig)
            .start()
        )
    out = relayed.withColumn("topic", F.lit(RELAYED_TOPIC))
    return (
        out.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**trig)
        .start()
    )
