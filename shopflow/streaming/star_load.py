"""Continuous star-schema load from the sale event stream.

Each micro-batch decodes events that carry a sale id and keeps the earliest copy of each
(lowest partition, offset, array position). The fact table remembers which message each fact
came from, so an earlier message that turns up later still decides: restarts, replayed
batches and the order of arrival leave the same facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.messages import decode_sale_events
from shopflow.plans.warehouse_reports import run_event_load
from shopflow.schemas import EVENT_FIELDS


def first_copy_per_id(events: DataFrame) -> DataFrame:
    """The event from the earliest message for each sale id, with that place as ``source``."""
    order = F.struct("partition", "offset", "position")
    best = events.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min_by(F.struct(*EVENT_FIELDS), order).alias("e"), F.min(order).alias("source")
    )
    return best.select("id", "e.*", "source")


def start_star_load(messages: DataFrame, warehouse: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start loading ``messages`` (streaming bus records) into the warehouse."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        run_event_load(batch.sparkSession, first_copy_per_id(batch), warehouse)

    return (
        decode_sale_events(messages).writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
