"""Shared column lists and schemas for sales, events, results and the message bus."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen fields of a sale event; the live analyses need all of them present.
EVENT_FIELDS = (
    "customer_id",
    "product_name",
    "quantity",
    "state",
    "city",
    "branch",
    "timestamp",
    "date",
    "time",
    "month",
    "year",
    "shopping_experience",
    "payment_method",
    "total_amount",
)

# The eight text fields of a sale form post.
FORM_FIELDS = (
    "product_name",
    "quantity",
    "state",
    "city",
    "branch",
    "shopping_experience",
    "payment_method",
    "total_amount",
)

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
MONEY_RATIO = T.DecimalType(21, 2)

# Typed sale event, as decoded from a message.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("shopping_experience", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("total_amount", MONEY),
    ]
)

# The stored sales table.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        *[f for f in EVENT_SCHEMA.fields if f.name != "customer_id"],
    ]
)
SALES_COLUMNS = tuple(f.name for f in SALES_SCHEMA.fields)

# Message-bus records, in the column layout of Spark's Kafka source.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Stored review labels.
LABELS_SCHEMA = T.StructType(
    [
        T.StructField("sales_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("sentiment_result", T.StringType()),
    ]
)

SENTIMENT_LABELS = ("positive", "negative", "na")

# Topic names used by the intake, relay, live analysis and sentiment jobs.
SALES_TOPIC = "sales_info"
RELAYED_TOPIC = "processed_sales_info"
ANALYSIS_TOPIC = "aggregated_analysis_data"
SENTIMENT_TOPIC = "sentiment_data"

_WINDOW = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

# Row shape of each live analysis, keyed by the analysis name on the result topic.
ANALYSIS_SCHEMAS = {
    "total_sales_per_location": T.StructType(
        [
            T.StructField("state", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("branch", T.StringType()),
            T.StructField("total_quantity", T.LongType()),
            T.StructField("total_sales", MONEY_SUM),
        ]
    ),
    "top_products_by_revenue": T.StructType(
        [T.StructField("product_name", T.StringType()), T.StructField("total_revenue", MONEY_SUM)]
    ),
    "customer_purchase_trends": T.StructType(
        [
            T.StructField("window", _WINDOW),
            T.StructField("total_revenue", MONEY_SUM),
            T.StructField("total_quantity", T.LongType()),
        ]
    ),
    "payment_method_distribution": T.StructType(
        [T.StructField("payment_method", T.StringType()), T.StructField("total_revenue", MONEY_SUM)]
    ),
    "avg_customer_spending": T.StructType(
        [
            T.StructField("state", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("branch", T.StringType()),
            T.StructField("avg_spending_per_item", MONEY_RATIO),
        ]
    ),
    "top_selling_products": T.StructType(
        [
            T.StructField("state", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("branch", T.StringType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("total_sold", T.LongType()),
        ]
    ),
}

# Grouping keys of each analysis: a result row is identified by these within its analysis.
ANALYSIS_KEYS = {
    "total_sales_per_location": ("state", "city", "branch"),
    "top_products_by_revenue": ("product_name",),
    "customer_purchase_trends": ("window",),
    "payment_method_distribution": ("payment_method",),
    "avg_customer_spending": ("state", "city", "branch"),
    "top_selling_products": ("state", "city", "branch", "product_name"),
}
