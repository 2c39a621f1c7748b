"""Streaming jobs run over the bus dump (``topic_messages``) until it is consumed.

Each function starts the job's Structured Streaming query on the dump with an
``availableNow`` trigger, so it processes everything present and stops, with its
checkpoint and outputs in a new folder under the session's checkpoint root. The
returned DataFrame reads the job's final output. The same ``start_*`` functions run
continuously over Kafka or a growing folder with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.parsing import parse_utc_timestamp
from shopflow.operators.messages import on_topic
from shopflow.operators.sentiment import fit_sentiment_model
from shopflow.operators.warehouse import MEMBER_VALUES, with_member_values
from shopflow.schemas import ANALYSIS_SCHEMAS, ANALYSIS_TOPIC, SALES_TOPIC
from shopflow.plans.warehouse_reports import create_tables, read_dimensions, read_facts, read_warehouse
from shopflow.session import scratch_path
from shopflow.sources.tables import read_table, table_path
from shopflow.sources.topics import read_published, stream_records
from shopflow.streaming import live
from shopflow.streaming.relay import start_relay
from shopflow.streaming.reviews import read_labelled, start_review_labels
from shopflow.streaming.star_load import start_star_load

RUN_ONCE = {"availableNow": True}


def _messages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_records(spark, table_path(tables_dir, "topic_messages"), max_files_per_trigger)


def run_analysis(spark: SparkSession, messages: DataFrame, name: str, work_dir: str | None = None) -> DataFrame:
    """Run one live analysis to the end of its input and return its final result."""
    work_dir = work_dir or scratch_path(spark, f"live-{name}")
    live.run_to_end(live.start_live_analysis(messages, work_dir, f"{work_dir}/topics", RUN_ONCE, names=[name]))
    return live.read_result(spark, work_dir, name)


def stream_location_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analysis(spark, _messages(spark, tables_dir), "total_sales_per_location")


def stream_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analysis(spark, _messages(spark, tables_dir), "top_products_by_revenue")


def stream_hourly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analysis(spark, _messages(spark, tables_dir), "customer_purchase_trends")


def stream_payment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analysis(spark, _messages(spark, tables_dir), "payment_method_distribution")


def stream_spend_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analysis(spark, _messages(spark, tables_dir), "avg_customer_spending")


def stream_location_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analysis(spark, _messages(spark, tables_dir), "top_selling_products")


def live_sales_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six analyses over one source; returns the messages published to the result topic."""
    work_dir = scratch_path(spark, "live-all")
    topics = f"{work_dir}/topics"
    live.run_to_end(live.start_live_analysis(_messages(spark, tables_dir), work_dir, topics, RUN_ONCE))
    return read_published(spark, topics, ANALYSIS_TOPIC).select("key", "value", "batch")


def hourly_trends_append_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours the append-mode stream has finalised: emitted once the watermark passed."""
    work_dir = scratch_path(spark, "hourly-append")
    q = live.start_hourly_append(_messages(spark, tables_dir), f"{work_dir}/out", f"{work_dir}/checkpoint", RUN_ONCE)
    live.run_to_end([q])
    return spark.read.parquet(f"{work_dir}/out")


def relay_sale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the relay over the dump and return what it wrote to the staged topic."""
    work_dir = scratch_path(spark, "relay")
    q = start_relay(_messages(spark, tables_dir), f"{work_dir}/out", f"{work_dir}/checkpoint", RUN_ONCE)
    live.run_to_end([q])
    return spark.read.parquet(f"{work_dir}/out").select("partition", "offset", "key", "value")


def stream_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dump's sale events with ids into a warehouse seeded from ``tables_dir``."""
    work_dir = scratch_path(spark, "stream-star")
    warehouse = f"{work_dir}/warehouse"
    create_tables(spark, warehouse, seed=read_dimensions(spark, tables_dir))
    q = start_star_load(_messages(spark, tables_dir), warehouse, f"{work_dir}/checkpoint", RUN_ONCE)
    live.run_to_end([q])
    return read_facts(spark, warehouse)


def stream_star_load_restarts(spark: SparkSession, tables_dir: str, stop_at: str = "2025-03-07T00:00:00") -> DataFrame:
    """Load re-sent and corrected sale events, stopping after those sent before ``stop_at`` and resuming.

    Returns one row per sale with the values of the members that its fact names.
    """
    work_dir = scratch_path(spark, "stream-star-restarts")
    warehouse, inbox = f"{work_dir}/warehouse", f"{work_dir}/inbox"
    create_tables(spark, warehouse, seed=read_dimensions(spark, tables_dir))
    messages = read_table(spark, tables_dir, "resent_sale_events")
    early = F.col("timestamp") < parse_utc_timestamp(F.lit(stop_at))
    for arrived in (messages.where(early), messages.where(~early)):
        arrived.write.mode("append").parquet(inbox)
        live.run_to_end([start_star_load(stream_records(spark, inbox), warehouse, f"{work_dir}/checkpoint", RUN_ONCE)])
    facts = with_member_values(read_facts(spark, warehouse), read_warehouse(spark, warehouse))
    return facts.select("id", *MEMBER_VALUES, "quantity", "total_amount", "timestamp")


def hourly_trend_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals changed by each week's messages, as published, one trigger a week.

    A week runs from Monday 12:30 UTC; the stream stops and resumes between weeks.
    """
    work_dir = scratch_path(spark, "hourly-updates")
    inbox, topics = f"{work_dir}/inbox", f"{work_dir}/topics"
    shift = F.expr("INTERVAL '12:30' HOUR TO MINUTE")
    messages = on_topic(read_table(spark, tables_dir, "topic_messages"), SALES_TOPIC).withColumn(
        "week", F.date_trunc("week", F.col("timestamp") - shift) + shift
    )
    for (week,) in messages.select("week").distinct().orderBy("week").collect():
        messages.where(F.col("week") == F.lit(week)).drop("week").write.mode("append").parquet(inbox)
        live.run_to_end([live.start_hourly_updates(
            stream_records(spark, inbox), topics, f"{work_dir}/checkpoint", RUN_ONCE, trigger_start=week)])
    row = T.StructType([T.StructField("trigger_start", T.TimestampType()), *ANALYSIS_SCHEMAS["customer_purchase_trends"]])
    return read_published(spark, topics, ANALYSIS_TOPIC).select(F.from_json("value", row).alias("row")).select("row.*")


def live_review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a model on the stored labels, then label the reviews of the event stream with it."""
    work_dir = scratch_path(spark, "live-reviews")
    fit_sentiment_model(read_table(spark, tables_dir, "sentiment_labels")).write().save(f"{work_dir}/model")
    stream = start_review_labels(_messages(spark, tables_dir), f"{work_dir}/model", f"{work_dir}/topics", f"{work_dir}/checkpoint", RUN_ONCE)
    live.run_to_end([stream])
    return read_labelled(spark, f"{work_dir}/topics")
