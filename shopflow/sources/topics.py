"""Message topics as batch or streaming DataFrames in the Kafka column layout.

Two transports share one layout (``key, value, topic, partition, offset, timestamp,
timestampType``): a Kafka cluster through Spark's Kafka connector, or a folder of
Parquet files holding records in that layout (a bus dump, or a topic written by
:func:`publish`). Everything downstream sees the same columns either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import TOPIC_SCHEMA


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_records(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream bus records from Parquet: a folder of record files, or one record file.

    New files in the folder become new micro-batches; the checkpoint of the query that
    consumes the stream remembers which files it has processed.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_kafka(
    spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest", options: dict | None = None
) -> DataFrame:
    """Subscribe to Kafka topics; lost offsets are tolerated rather than failing the query."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_kafka(
    spark: SparkSession,
    servers: str,
    topics: str | None = None,
    assign: str | None = None,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """Read a topic (``topics``) or explicit partitions (``assign`` JSON) from start to end."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("assign", assign) if assign else reader.option("subscribe", topics)
    return reader.option("startingOffsets", starting_offsets).option("endingOffsets", ending_offsets).load()


def to_records(df: DataFrame, topic: str, key: str | None = "key", value: str = "value") -> DataFrame:
    """Shape ``key``/``value`` text columns into bus records for ``topic`` (key may be None)."""
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(
        key_col.alias("key"), F.col(value).cast("binary").alias("value"), F.lit(topic).alias("topic")
    )


def publish(df: DataFrame, topic: str, target: str, key: str | None = "key", value: str = "value",
            batch_id: int | None = None, writer: str = "default") -> None:
    """Write messages to ``topic`` at ``target``: ``kafka://host:port,...`` or a folder.

    In a folder, records are stored under ``topic=<name>``; with ``batch_id`` also under
    ``writer=<writer>/batch=<id>``, which makes a replayed micro-batch of one streaming
    query overwrite its own output instead of adding to it.
    """
    records = to_records(df, topic, key, value)
    if target.startswith("kafka://"):
        records.select("key", "value", "topic").write.format("kafka").option(
            "kafka.bootstrap.servers", target[len("kafka://"):]
        ).save()
        return
    out = records.withColumn("timestamp", F.current_timestamp())
    if batch_id is not None:
        out = out.withColumn("writer", F.lit(writer)).withColumn("batch", F.lit(batch_id).cast("bigint"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "topic", "writer", "batch"
        ).parquet(target)
    else:
        out.write.mode("append").partitionBy("topic").parquet(target)


def read_published(spark: SparkSession, target: str, topic: str) -> DataFrame:
    """Read back a folder topic written by :func:`publish`, as text key and value."""
    df = spark.read.parquet(target).where(F.col("topic") == topic)
    return df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), *[c for c in ("writer", "batch", "timestamp") if c in df.columns])
