"""Reports over the message-bus dump (``topic_messages``) and event publishing views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import messages as ops
from shopflow.schemas import ANALYSIS_TOPIC, SALES_TOPIC, SENTIMENT_TOPIC
from shopflow.session import scratch_path
from shopflow.sources.tables import read_table
from shopflow.sources.topics import publish, read_published


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def decode_sale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decode_sale_events(_messages(spark, tables_dir))


def explode_relayed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.explode_relayed_events(_messages(spark, tables_dir))


def complete_sale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.complete_sale_events(_messages(spark, tables_dir))


def combined_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.combined_sales_history(
        read_table(spark, tables_dir, "purchases"), _messages(spark, tables_dir)
    )


def publish_sale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored sale to a new folder topic and read the events back."""
    topics = scratch_path(spark, "sale-events")
    publish_sales(read_table(spark, tables_dir, "purchases"), topics)
    sent = read_published(spark, topics, SALES_TOPIC)
    return sent.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), "key", "value")


def publish_sentiment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored label to a new folder topic; returns the events with their sale ids.

    The events themselves carry no sale id, so the rows are those that were sent, not read back.
    """
    labels = read_table(spark, tables_dir, "sentiment_labels")
    publish_sentiment(labels, scratch_path(spark, "sentiment-events"))
    return ops.encode_sentiment_events(labels)


def topic_partition_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.partition_messages(_messages(spark, tables_dir), ANALYSIS_TOPIC, 0)


def split_analysis_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_analysis(_messages(spark, tables_dir), "total_sales_per_location")


def current_location_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.current_location_totals(_messages(spark, tables_dir))


def current_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.current_results(_messages(spark, tables_dir))


def first_message_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.first_message_per_key(_messages(spark, tables_dir))


def redelivered_sale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.redelivered_messages(_messages(spark, tables_dir))


def late_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_event_counts(_messages(spark, tables_dir))


def relay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.relay_differences(_messages(spark, tables_dir))


def relay_sale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay's output for the whole topic, computed as one batch."""
    return ops.relay_messages(_messages(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

TOPIC_PARTITION_READ_SQL = """
SELECT "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       decode(key) AS key, decode(value) AS value
FROM topic_messages
WHERE topic = 'aggregated_analysis_data' AND partition = 0
ORDER BY "offset"
"""

FIRST_MESSAGE_PER_KEY_SQL = """
SELECT topic, decode(key) AS key, partition, "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       decode(value) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp", partition, "offset") AS rn
      FROM topic_messages WHERE key IS NOT NULL) t
WHERE rn = 1
"""

REDELIVERED_SALE_EVENTS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, COUNT(*) AS copies,
       MIN("timestamp" AT TIME ZONE 'UTC') AS first_timestamp
FROM topic_messages
WHERE topic = 'sales_info' AND value IS NOT NULL
GROUP BY key, value
HAVING COUNT(*) >= 2
"""


# ---------------------------------------------------------------------------------------
# Publishing jobs


def publish_sales(sales: DataFrame, target: str) -> None:
    """Write every sale as a keyed JSON event to topic ``sales_info`` at ``target``."""
    publish(ops.encode_sale_events(sales), SALES_TOPIC, target)


def publish_sentiment(labels: DataFrame, target: str) -> None:
    """Write every stored label as an unkeyed JSON event to topic ``sentiment_data``."""
    publish(ops.encode_sentiment_events(labels), SENTIMENT_TOPIC, target, key=None)
