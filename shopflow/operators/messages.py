"""Message-bus operators over records in the Kafka column layout.

Records have ``key, value`` (binary), ``topic, partition, offset, timestamp``. Topic and
key filters run on the raw columns before any JSON parsing, so only the messages a
query needs are decoded. "Newest row per group" and "first message per key" use
``max_by``/``min_by``, which aggregate partially on each task: a hot key never gathers
its messages into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.events import event_customer, event_json, explode_events, json_elements, parse_event, utf8, whole_json
from shopflow.functions.calendar import hour_start
from shopflow.functions.parsing import parse_utc_timestamp, strip_spaces
from shopflow.operators.sales import complete_events
from shopflow.schemas import (
    ANALYSIS_KEYS,
    ANALYSIS_SCHEMAS,
    ANALYSIS_TOPIC,
    EVENT_FIELDS,
    RELAYED_TOPIC,
    SALES_COLUMNS,
    SALES_TOPIC,
)


def on_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == topic)


def decode_sale_events(messages: DataFrame, topic: str = SALES_TOPIC) -> DataFrame:
    """One typed row per sale event in each message; objects and arrays both accepted."""
    src = on_topic(messages, topic).select(
        "partition", "offset", utf8(F.col("key")).alias("key"), "value"
    )
    return explode_events(src, keep=("partition", "offset", "key")).select(
        "partition", "offset", "position", "key", "id", *EVENT_FIELDS
    )


def decode_with_message_time(messages: DataFrame, topic: str = SALES_TOPIC) -> DataFrame:
    """Decoded events plus the broker time of their message, as ``message_time``."""
    src = on_topic(messages, topic).select(
        "partition", "offset", F.col("timestamp").alias("message_time"), "value"
    )
    return explode_events(src, keep=("partition", "offset", "message_time"))


def explode_relayed_events(messages: DataFrame) -> DataFrame:
    """One typed row per event inside the relayed JSON arrays."""
    src = on_topic(messages, RELAYED_TOPIC).select("partition", "offset", "value")
    return explode_events(src, keep=("partition", "offset")).select(
        "partition", "offset", "position", *EVENT_FIELDS
    )


def complete_sale_events(messages: DataFrame) -> DataFrame:
    """Decoded sale events whose fourteen fields are all present."""
    return complete_events(decode_sale_events(messages)).select(
        "partition", "offset", "position", *EVENT_FIELDS
    )


def combined_sales_history(sales: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored sales (source 'table') followed by decoded events (source 'event'), by name."""
    table = sales.select(F.lit("table").alias("source"), *SALES_COLUMNS)
    events = decode_sale_events(messages).select(
        F.lit("event").alias("source"), "id", *EVENT_FIELDS
    )
    return table.unionByName(events, allowMissingColumns=True).select("source", *SALES_COLUMNS)


# Fields of a sale event as the intake publishes it: the sale id, then the event fields.
PUBLISHED_FIELDS = ("id", *EVENT_FIELDS)


def encode_sale_events(sales: DataFrame) -> DataFrame:
    """Keyed JSON events: key is the customer id as text, amounts are two-decimal strings."""
    return sales.select(
        "id",
        F.col("customer_id").cast("string").alias("key"),
        event_json(sales, PUBLISHED_FIELDS).alias("value"),
    )


# Fields of a published sentiment event.
SENTIMENT_EVENT_FIELDS = ("state", "branch", "product_name", "text", "sentiment_result")


def encode_sentiment_events(labels: DataFrame) -> DataFrame:
    """Unkeyed JSON events of the five label fields; ``sales_id`` is carried alongside."""
    return labels.select(
        "sales_id", event_json(labels, SENTIMENT_EVENT_FIELDS, money_as_text=()).alias("value")
    )


def _typed_field(raw, field: T.StructField):
    dtype = field.dataType
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.StructType):
        parts = F.from_json(raw, T.StructType([T.StructField(f.name, T.StringType()) for f in dtype.fields]))
        return F.struct(*[parse_utc_timestamp(parts[f.name]).alias(f.name) for f in dtype.fields])
    return strip_spaces(raw).try_cast(dtype)


def parse_analysis(messages: DataFrame, analysis: str, keep=("partition", "offset")) -> DataFrame:
    """Rows of one analysis from the result topic, typed by that analysis' schema.

    Only messages keyed by the analysis name are parsed; values that are not JSON
    objects are skipped, and unreadable fields become null.
    """
    schema = ANALYSIS_SCHEMAS[analysis]
    raw_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in schema.fields]
        + [T.StructField("_malformed", T.StringType())]
    )
    text = utf8(F.col("value"))
    picked = on_topic(messages, ANALYSIS_TOPIC).where(
        (utf8(F.col("key")) == analysis) & strip_spaces(text).startswith("{") & whole_json(text).isNotNull()
    )
    parsed = picked.select(
        *keep, F.from_json(text, raw_schema, {"columnNameOfCorruptRecord": "_malformed"}).alias("r")
    ).where(F.col("r").isNotNull() & F.col("r._malformed").isNull())
    return parsed.select(
        *keep, *[_typed_field(F.col(f"r.{f.name}"), f).alias(f.name) for f in schema.fields]
    )


def newest_rows(parsed: DataFrame, keys, values) -> DataFrame:
    """Per group of ``keys`` (nulls equal), the row of the latest message.

    Messages order by broker timestamp, then partition, then offset.
    """
    order = F.struct("timestamp", "partition", "offset")
    latest = parsed.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def current_location_totals(messages: DataFrame) -> DataFrame:
    name = "total_sales_per_location"
    parsed = parse_analysis(messages, name, keep=("partition", "offset", "timestamp"))
    return newest_rows(parsed, ANALYSIS_KEYS[name], ("total_quantity", "total_sales"))


def current_results(messages: DataFrame) -> DataFrame:
    """Present value of every analysis: the newest row per group, as JSON per analysis.

    One scan of the result topic: each message is parsed once, typed by its analysis' schema and
    given a group identity (analysis name + JSON of its keys); one aggregation then keeps
    the newest row per group. Columns: analysis, group_key (JSON of the keys), row (JSON
    of the whole row), and the timestamp, partition and offset of its message.
    """
    name = utf8(F.col("key"))
    text = utf8(F.col("value"))
    fields = sorted({f.name for schema in ANALYSIS_SCHEMAS.values() for f in schema.fields})
    raw_schema = T.StructType([T.StructField(f, T.StringType()) for f in (*fields, "_malformed")])
    r = F.col("r")
    picked = (
        on_topic(messages, ANALYSIS_TOPIC)
        .where(name.isin(*ANALYSIS_SCHEMAS) & strip_spaces(text).startswith("{") & whole_json(text).isNotNull())
        .select(
            name.alias("analysis"), "timestamp", "partition", "offset",
            F.from_json(text, raw_schema, {"columnNameOfCorruptRecord": "_malformed"}).alias("r"),
        )
        .where(r.isNotNull() & r["_malformed"].isNull())
    )
    group_key = F.lit(None).cast("string")
    row = F.lit(None).cast("string")
    for analysis, schema in ANALYSIS_SCHEMAS.items():
        ok = F.col("analysis") == analysis
        typed = {f.name: _typed_field(r[f.name], f).alias(f.name) for f in schema.fields}
        keys = F.to_json(F.struct(*[typed[k] for k in ANALYSIS_KEYS[analysis]]))
        whole = F.to_json(F.struct(*typed.values()), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss", "timeZone": "UTC"})
        group_key = F.when(ok, keys).otherwise(group_key)
        row = F.when(ok, whole).otherwise(row)
    parsed = picked.select(
        "analysis", group_key.alias("group_key"), row.alias("row"), "timestamp", "partition", "offset"
    )
    order = F.struct("timestamp", "partition", "offset")
    latest = parsed.groupBy("analysis", "group_key").agg(
        F.max_by(F.struct("row", "timestamp", "partition", "offset"), order).alias("m")
    )
    return latest.select("analysis", "group_key", "m.row", "m.timestamp", "m.partition", "m.offset")


def first_message_per_key(messages: DataFrame) -> DataFrame:
    """Per (topic, key bytes): the earliest message, ties to lowest partition then offset."""
    order = F.struct("timestamp", "partition", "offset")
    first = (
        messages.where(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.min_by(F.struct("partition", "offset", "timestamp", "value"), order).alias("m"))
    )
    return first.select(
        "topic",
        utf8(F.col("key")).alias("key"),
        "m.partition",
        "m.offset",
        "m.timestamp",
        utf8(F.col("m.value")).alias("value"),
    )


def redelivered_messages(messages: DataFrame, topic: str = SALES_TOPIC) -> DataFrame:
    """Messages repeated byte for byte (key and value), with copy count and first time."""
    groups = (
        on_topic(messages, topic)
        .where(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp"))
        .where(F.col("copies") >= 2)
    )
    return groups.select(
        utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value"), "copies", "first_timestamp"
    )


def relay_differences(messages: DataFrame) -> DataFrame:
    """Sale events that the staged topic holds more or less often than the intake topic.

    Events are equal if all fourteen fields are; redelivered copies count. ``excess_sales`` is the
    revenue that readers of the staged topic count too much, negative where events were lost.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    sent = decode_sale_events(messages).select(*EVENT_FIELDS, one.alias("sent"), none.alias("relayed"))
    relayed = explode_relayed_events(messages).select(*EVENT_FIELDS, none.alias("sent"), one.alias("relayed"))
    counts = sent.unionByName(relayed).groupBy(*EVENT_FIELDS).agg(F.sum("sent").alias("sent"), F.sum("relayed").alias("relayed"))
    excess = (F.col("relayed") - F.col("sent")).cast("decimal(18,0)") * F.col("total_amount")
    return counts.where("sent != relayed").withColumn("excess_sales", excess.cast("decimal(20,2)"))


def without_customer(messages: DataFrame, customer_id: int) -> DataFrame:
    """All messages, with the events of one customer taken out and the rows marked that this affects.

    An event is the customer's by its ``customer_id`` or, without one, by the message key. ``gone``
    marks messages that hold nothing else, also those without events under the customer's key. Other
    messages that name the customer are ``changed``: the other events stay as they are, in order, and
    the key becomes null. Array elements that are no objects are left out of an array written anew.
    """
    text, customer = utf8(F.col("value")), str(customer_id)
    keyed = F.coalesce(utf8(F.col("key")) == customer, F.lit(False))
    # Only values that can name the customer are parsed: where the id's digits follow the field's name
    # before the next field, or where ASCII characters, which both consist of, are escaped.
    digits = str(abs(customer_id))
    named = text.contains(digits) & text.rlike(rf'customer_id"[^,_]*{digits}')
    suspect = keyed | named | text.rlike(r"\\u00[2-7]")
    marked = messages.withColumn("_elements", F.when(suspect, json_elements(text)))
    marked = marked.withColumn("_elements", F.coalesce("_elements", F.array().cast("array<string>")))
    owned = F.transform("_elements", lambda e: F.when(
        parse_event(e).isNotNull(), F.coalesce(event_customer(e) == customer_id, keyed)))
    marked = marked.withColumn("_owned", owned)
    events = F.exists("_owned", lambda o: o.isNotNull())
    theirs = F.exists("_owned", lambda o: F.coalesce(o, F.lit(False)))
    others = F.filter("_elements", lambda e, i: e.isNotNull() & ~F.coalesce(F.get("_owned", i), F.lit(False)))
    gone = F.when(events, F.forall("_owned", lambda o: F.coalesce(o, F.lit(True)))).otherwise(keyed)
    left = F.concat(F.lit("["), F.array_join(others, ","), F.lit("]")).cast("binary")
    return marked.select(
        *[c for c in messages.columns if c not in ("key", "value")],
        F.when(~keyed, F.col("key")).alias("key"),
        F.when(theirs, left).otherwise(F.col("value")).alias("value"),
        gone.alias("gone"),
        (~gone & (keyed | theirs)).alias("changed"),
    )


def late_event_counts(messages: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Per event-time hour: events, and those whose message came more than ``delay`` later."""
    events = decode_with_message_time(messages).where(F.col("timestamp").isNotNull())
    late = F.col("message_time") > F.col("timestamp") + F.expr(f"INTERVAL {delay}")
    return events.groupBy(hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events")
    )


def partition_messages(messages: DataFrame, topic: str, partition: int) -> DataFrame:
    """Every message of one topic partition as text, in offset order."""
    return (
        messages.where((F.col("topic") == topic) & (F.col("partition") == partition))
        .select("offset", "timestamp", utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value"))
        .orderBy("offset")
    )


def relay_messages(messages: DataFrame, topic: str = SALES_TOPIC) -> DataFrame:
    """Each source message with at least one event, re-encoded as a JSON array of its events.

    Events keep their original field names and values: each array element is the raw
    JSON text of the source object, so nothing is re-typed on the way through.
    """
    text = utf8(F.col("value"))
    src = on_topic(messages, topic).select(
        "partition", "offset", utf8(F.col("key")).alias("key"), json_elements(text).alias("elements")
    )
    objects = F.filter(
        "elements",
        lambda e: strip_spaces(e).startswith("{")
        & F.from_json(e, T.MapType(T.StringType(), T.StringType())).isNotNull(),
    )
    relayed = src.select(
        "partition", "offset", "key", F.concat(F.lit("["), F.array_join(objects, ","), F.lit("]")).alias("value"),
        F.size(objects).alias("_n"),
    )
    return relayed.where(F.col("_n") > 0).drop("_n")
