"""Labels for reviews as they arrive on the sale event stream, by a model fitted and saved before."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.events import event_json
from shopflow.operators.messages import decode_sale_events
from shopflow.operators.sentiment import predict_labels
from shopflow.schemas import SENTIMENT_TOPIC
from shopflow.sources.topics import publish, read_published

#: A labelled review as published: where its event came from, then the fields of a stored label.
LABELLED_REVIEW = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("position", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in ("state", "branch", "product_name", "text", "sentiment_result")]
)


def start_review_labels(
    messages: DataFrame, model_path: str, topic_target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Label each event that has a review and publish it, unkeyed, to topic ``sentiment_data``.

    The model is loaded from ``model_path`` at each start. A folder topic holds each review once
    over any restarts; Kafka may get a batch again, and readers can tell its reviews by partition,
    offset and position.
    """
    model = PipelineModel.load(model_path)
    reviews = decode_sale_events(messages).where("shopping_experience IS NOT NULL").select(
        "partition", "offset", "position", "state", "branch", "product_name", F.col("shopping_experience").alias("text")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        labelled = predict_labels(model, batch).withColumnRenamed("predicted", "sentiment_result").select(*LABELLED_REVIEW.names)
        values = labelled.select(event_json(labelled, LABELLED_REVIEW.names, money_as_text=()).alias("value"))
        publish(values, SENTIMENT_TOPIC, topic_target, key=None, batch_id=batch_id, writer="live-reviews")

    return (
        reviews.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def read_labelled(spark: SparkSession, topic_target: str) -> DataFrame:
    """The labelled reviews published to a folder topic."""
    published = read_published(spark, topic_target, SENTIMENT_TOPIC)
    return published.select(F.from_json("value", LABELLED_REVIEW).alias("r")).select("r.*")
