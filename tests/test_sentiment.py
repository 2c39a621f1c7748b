"""Sentiment scoring, label reports, and the labelling jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopflow.operators import sentiment as ops
from shopflow.plans import sentiment_reports as sr

from .conftest import assert_same_rows, duck_rows, spark_rows

SQL_CASES = [
    ("reviews_by_label", sr.REVIEWS_BY_LABEL_SQL, False),
    ("positive_products", sr.POSITIVE_PRODUCTS_SQL, True),
    ("negative_products", sr.NEGATIVE_PRODUCTS_SQL, True),
    ("branch_sentiment", sr.BRANCH_SENTIMENT_SQL, False),
    ("state_sentiment", sr.STATE_SENTIMENT_SQL, False),
    ("product_trends", sr.PRODUCT_TRENDS_SQL, True),
    ("revenue_by_sentiment", sr.REVENUE_BY_SENTIMENT_SQL, False),
    ("review_extract", sr.REVIEW_EXTRACT_SQL, False),
    ("unlabelled_sales", sr.UNLABELLED_SALES_SQL, False),
    ("purchases_since_bookmark", sr.PURCHASES_SINCE_BOOKMARK_SQL, False),
    ("sentiment_label_audit", sr.SENTIMENT_LABEL_AUDIT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, sql, ordered):
    assert_same_rows(spark_rows(getattr(sr, name)(spark, sf001)), duck_rows(sql, sf001), ordered)


@pytest.mark.parametrize("name,sql,ordered", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql, ordered):
    assert_same_rows(spark_rows(getattr(sr, name)(spark, odd_dir)), duck_rows(sql, odd_dir), ordered)


def _label(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, text string")
    return [r.sentiment_result for r in ops.score_reviews(df).orderBy("id").collect()]


def test_scorer_rules(spark):
    # Made-up reviews for the test.
    assert _label(spark, [
        "An excellent pen.", "We loved this shop!", "A terrible pen.", "Delivery was not satisfactory.",
        "Picked it up on Monday.", "Outstanding help. Poor packaging. Hated the queue.",
        "Enjoyed the visit. Poor parking.", None, "   ", "Was it great? Not great!",
    ]) == ["positive", "positive", "negative", "negative", "na", "negative", "na", "na", "na", "na"]


def test_scorer_agrees_with_consistent_stored_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/sentiment_labels.parquet")
    one = labels.groupBy("text").agg(F.countDistinct("sentiment_result").alias("k"), F.first("sentiment_result").alias("y")).where("k = 1")
    scored = ops.score_reviews(one).agg(F.avg((F.col("y") == F.col("sentiment_result")).cast("double"))).first()[0]
    assert scored > 0.8


def test_sentences(spark, sf001):
    rows = sr.sentence_sentiment(spark, sf001)
    assert rows.where("length(sentence) = 0 OR sentence RLIKE '[.!?]'").count() == 0
    per = rows.groupBy("sales_id").agg(F.max("sentence_index").alias("m"), F.count("*").alias("n"))
    assert per.where("m + 1 != n").count() == 0
    df = spark.createDataFrame([(1, "One. Two!  ?Three?..", "S", "B", "P")], "id bigint, shopping_experience string, state string, branch string, product_name string")
    assert [r.sentence for r in ops.sentence_rows(df).orderBy("sentence_index").collect()] == ["One", "Two", "Three"]


def test_score_and_incremental_reports(spark, sf001):
    scored = sr.score_reviews(spark, sf001)
    assert scored.where(~F.col("sentiment_result").isin("positive", "negative", "na")).count() == 0
    assert scored.count() == spark.read.parquet(f"{sf001}/purchases.parquet").count()
    inc = sr.incremental_sentiment(spark, sf001)
    since = sr.purchases_since_bookmark(spark, sf001)
    assert inc.count() == since.count() > 0


def test_upsert_report_keeps_other_rows(spark, sf001):
    out = sr.upsert_sentiment_labels(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/sentiment_labels.parquet")
    sales = spark.read.parquet(f"{sf001}/purchases.parquet")
    window = sales.where("timestamp >= '2025-03-01' AND timestamp < '2025-03-08'").select(F.col("id").alias("sales_id"))
    kept = labels.join(window, "sales_id", "left_anti")
    assert out.join(window, "sales_id", "left_anti").exceptAll(kept).count() == 0
    assert out.join(window, "sales_id").groupBy("sales_id").count().where("count != 1").count() == 0
    assert out.join(window, "sales_id").count() == window.count()


def test_incremental_job(spark, sf001):
    root = tempfile.mkdtemp(prefix="labels-")
    labels_path, bm = os.path.join(root, "labels"), os.path.join(root, "bookmark")
    sales = spark.read.parquet(f"{sf001}/purchases.parquet")
    stored = spark.read.parquet(f"{sf001}/sentiment_labels.parquet")
    sr.create_labels_table(spark, stored, labels_path)
    sr.write_bookmark(spark, bm, dt.datetime(2025, 4, 15))
    hi = sr.run_incremental_sentiment(spark, sales, labels_path, bm)
    assert hi == sales.agg(F.max("timestamp")).first()[0]
    table = sr.read_labels_table(spark, labels_path)
    new_ids = sales.where(F.col("timestamp") > F.lit(dt.datetime(2025, 4, 15))).select(F.col("id").alias("sales_id"))
    assert table.join(new_ids, "sales_id").groupBy("sales_id").count().where("count != 1").count() == 0
    assert table.join(new_ids, "sales_id").count() == new_ids.count()
    assert table.join(new_ids, "sales_id", "left_anti").exceptAll(stored.join(new_ids, "sales_id", "left_anti")).count() == 0
    before = table.count()
    assert sr.run_incremental_sentiment(spark, sales, labels_path, bm) is None
    assert sr.read_labels_table(spark, labels_path).count() == before
    sr.run_upsert_window(spark, sales, labels_path, "2025-03-01T00:00:00", "2025-03-08T00:00:00")
    sr.run_upsert_window(spark, sales, labels_path, "2025-03-01T00:00:00", "2025-03-08T00:00:00")
    week = sales.where("timestamp >= '2025-03-01' AND timestamp < '2025-03-08'")
    expected = ops.upsert_labels(stored, ops.label_sales(week))
    got = sr.read_labels_table(spark, labels_path).join(new_ids, "sales_id", "left_anti")
    assert got.exceptAll(expected.join(new_ids, "sales_id", "left_anti")).count() == 0


def test_predict_review_sentiment(spark, sf001):
    model_dir = tempfile.mkdtemp(prefix="model-")
    pred = sr.predict_review_sentiment(spark, sf001, model_path=os.path.join(model_dir, "m"))
    labels = spark.read.parquet(f"{sf001}/sentiment_labels.parquet")
    single = labels.groupBy("sales_id").agg(F.countDistinct("sentiment_result").alias("k"), F.count("*").alias("n"),
                                            F.count("sentiment_result").alias("nn"), F.first("sentiment_result", True).alias("y"))
    single = single.where("k = 1 AND n = nn")
    acc = pred.join(single, "sales_id").agg(F.avg((F.col("y") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.7, acc
    assert pred.count() == spark.read.parquet(f"{sf001}/purchases.parquet").count()
    assert os.path.isdir(os.path.join(model_dir, "m"))


def test_scorer_agreement(spark, sf001):
    rows = {r.sentiment_result: r for r in sr.scorer_agreement(spark, sf001).collect()}
    labels = spark.read.parquet(f"{sf001}/sentiment_labels.parquet").where("sentiment_result IS NOT NULL")
    assert sum(r.rows for r in rows.values()) == labels.count()
    assert all(0 <= r.agreement <= 1 and r.agreeing <= r.rows for r in rows.values())


def test_sentiment_timer_labels_new_sales(spark, sf001):
    import time

    root = tempfile.mkdtemp(prefix="timer-")
    labels_path, bm = os.path.join(root, "labels"), os.path.join(root, "bookmark")
    sr.write_bookmark(spark, bm, dt.datetime(2025, 4, 15))
    q = sr.start_sentiment_timer(spark, f"{sf001}/purchases.parquet", labels_path, bm, interval="1 second",
                                 checkpoint=os.path.join(root, "ck"))
    top = spark.read.parquet(f"{sf001}/purchases.parquet").agg(F.max("timestamp")).first()[0]
    try:
        # The timer's source never runs dry, so wait for the bookmark to reach the newest sale.
        deadline = time.time() + 180
        while time.time() < deadline and sr.read_bookmark(spark, bm) != top:
            time.sleep(2)
    finally:
        q.stop()
    sales = spark.read.parquet(f"{sf001}/purchases.parquet")
    new = sales.where(F.col("timestamp") > F.lit(dt.datetime(2025, 4, 15))).count()
    assert sr.read_labels_table(spark, labels_path).count() == new
    assert sr.read_bookmark(spark, bm) == sales.agg(F.max("timestamp")).first()[0]
