"""Live sales analysis: six running aggregates over the sale event stream.

Each analysis is its own stateful streaming query in complete mode over events decoded
once, with its own checkpoint, so totals survive restarts and every result row is
re-published on each trigger keyed by the analysis name. The aggregation functions are
the same ones the batch reports use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import sales as ops
from shopflow.operators.messages import decode_sale_events
from shopflow.schemas import ANALYSIS_TOPIC, EVENT_FIELDS, EVENT_SCHEMA
from shopflow.sources.tables import make_folder
from shopflow.sources.topics import publish

WATERMARK_DELAY = "1 minute"

# Each analysis: the aggregation it runs and the order its rows are read in
# (a leading '-' sorts that column descending).
ANALYSES: dict[str, tuple[Callable[[DataFrame], DataFrame], tuple]] = {
    "total_sales_per_location": (ops.location_totals, ()),
    "top_products_by_revenue": (lambda ev: ops.product_revenue(ev, ordered=False),
                                ("-total_revenue", "product_name")),
    "customer_purchase_trends": (ops.hourly_trends, ()),
    "payment_method_distribution": (ops.payment_revenue, ()),
    "avg_customer_spending": (ops.spend_per_unit, ()),
    "top_selling_products": (lambda ev: ops.location_product_units(ev, ordered=False),
                             ("-total_sold", "state", "city", "branch", "product_name")),
}


def live_events(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Complete sale events from the raw stream, with the event-time watermark declared.

    In complete mode the watermark drops nothing; it bounds state in append and update
    modes.
    """
    return ops.complete_events(decode_sale_events(messages)).withWatermark("timestamp", delay)


def result_path(work_dir: str, name: str) -> str:
    return f"{work_dir.rstrip('/')}/results/{name}"


def start_analysis(
    events: DataFrame,
    name: str,
    work_dir: str,
    topic_target: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start one analysis in complete mode.

    Every trigger overwrites the analysis' current result table under ``work_dir`` and,
    when ``topic_target`` is given, publishes every row as JSON keyed by the analysis
    name (the value also holds ``key``). Both writes are idempotent per micro-batch, so a
    replayed batch after a failure leaves the same output.
    """
    aggregate, _ = ANALYSES[name]
    result = aggregate(events)
    out = result_path(work_dir, name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
        if topic_target:
            snapshot = batch.sparkSession.read.parquet(out)
            msgs = snapshot.select(
                F.lit(name).alias("key"),
                F.to_json(F.struct(*snapshot.columns, F.lit(name).alias("key"))).alias("value"),
            )
            publish(msgs, ANALYSIS_TOPIC, topic_target, batch_id=batch_id, writer=name)

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoints/{name}")
    )
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start()


def start_live_analysis(
    messages: DataFrame, work_dir: str, topic_target: str | None = None, trigger: dict | None = None, names=None
) -> list[StreamingQuery]:
    """Start the six analyses (or ``names``) over one raw message stream.

    Several analyses share one decoding: a first stream writes the complete events under
    ``work_dir``, each once, and the analyses read them there.
    """
    names = list(names or ANALYSES)
    if len(names) == 1:
        return [start_analysis(live_events(messages), names[0], work_dir, topic_target, trigger)]
    spark, staged = messages.sparkSession, f"{work_dir.rstrip('/')}/events"
    decoding = (
        ops.complete_events(decode_sale_events(messages)).select(*EVENT_FIELDS)
        .writeStream.format("parquet")
        .option("path", staged)
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoints/events")
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
    if trigger and "processingTime" not in trigger:
        run_to_end([decoding])  # A run that ends by itself reads only what is there when it starts.
    make_folder(spark, staged)
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(staged).withWatermark("timestamp", WATERMARK_DELAY)
    return [decoding, *[start_analysis(events, n, work_dir, topic_target, trigger) for n in names]]


def read_result(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    """The latest complete result of one analysis, in its published order."""
    _, order = ANALYSES[name]
    df = spark.read.parquet(result_path(work_dir, name))
    cols = [F.desc(c[1:]) if c.startswith("-") else F.asc_nulls_last(c) for c in order]
    return df.orderBy(*cols) if cols else df


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for run-once (``availableNow``) queries and surface any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))


def start_hourly_append(
    messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, delay: str = WATERMARK_DELAY
) -> StreamingQuery:
    """Hourly totals emitted once each, after the watermark passes the hour's end.

    Events older than the watermark when they arrive are dropped; the output is an
    append-only Parquet table with exactly-once file commits.
    """
    hourly = ops.hourly_trends(live_events(messages, delay))
    writer = (
        hourly.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_hourly_updates(
    messages: DataFrame,
    topic_target: str,
    checkpoint: str,
    trigger: dict | None = None,
    delay: str = WATERMARK_DELAY,
    trigger_start: dt.datetime | None = None,
) -> StreamingQuery:
    """Publish, on each trigger, only the hourly totals that it changed.

    An hour closes once the watermark passes its end: later events of it are dropped and its
    state is removed, so state stays as small as the hours still open. ``trigger_start``, by
    default the time of the trigger, is written into each row.
    """
    hourly = ops.hourly_trends(live_events(messages, delay))
    name = "customer_purchase_trends"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        started = F.lit(trigger_start).cast("timestamp") if trigger_start else F.current_timestamp()
        row = F.struct(started.alias("trigger_start"), *batch.columns, F.lit(name).alias("key"))
        messages = batch.select(F.lit(name).alias("key"), F.to_json(row).alias("value"))
        publish(messages, ANALYSIS_TOPIC, topic_target, batch_id=batch_id, writer="hourly-updates")

    return (
        hourly.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
