"""Sentiment reports over stored labels, scoring of sales reviews, and labelling jobs.

Reports read the labels table (``sentiment_labels``). Scoring reads the sales table
(``purchases``). The two jobs at the bottom write: one labels new sales after a stored
bookmark, the other re-scores a time window; both replace a sale's labels by
``sales_id`` and commit the touched partitions of the labels table together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.parsing import parse_utc_timestamp
from shopflow.functions.text import review_label
from shopflow.operators import sentiment as ops
from shopflow.session import ensure_checkpoint_dir, scratch_path
from shopflow.sources.committed import PARTITIONS, commit, current_version, read_committed
from shopflow.sources.tables import path_exists, read_table

# Bookmark and window used by the registered incremental and upsert reports.
DEFAULT_BOOKMARK = "2025-04-15T00:00:00"
DEFAULT_WINDOW = ("2025-03-01T00:00:00", "2025-03-08T00:00:00")


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_labels")


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def reviews_by_label(spark: SparkSession, tables_dir: str, label: str = "positive") -> DataFrame:
    return ops.with_label(_labels(spark, tables_dir), label)


def positive_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.products_with_label(_labels(spark, tables_dir), "positive", "positive_count")


def negative_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.products_with_label(_labels(spark, tables_dir), "negative", "negative_count")


def branch_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.branch_sentiment(_labels(spark, tables_dir))


def state_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.state_sentiment(_labels(spark, tables_dir))


def product_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_trends(_labels(spark, tables_dir))


def revenue_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.revenue_by_label(_labels(spark, tables_dir), _sales(spark, tables_dir))


def review_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.review_extract(_sales(spark, tables_dir))


def score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.label_sales(_sales(spark, tables_dir)).select("sales_id", "sentiment_result")


def sentence_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sentence_rows(_sales(spark, tables_dir))


def sentiment_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.label_audit(_labels(spark, tables_dir), _sales(spark, tables_dir))


def unlabelled_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unlabelled_sales(_sales(spark, tables_dir), _labels(spark, tables_dir))


def purchases_since_bookmark(spark: SparkSession, tables_dir: str, bookmark: str = DEFAULT_BOOKMARK) -> DataFrame:
    return ops.since_bookmark(_sales(spark, tables_dir), bookmark)


def incremental_sentiment(spark: SparkSession, tables_dir: str, bookmark: str = DEFAULT_BOOKMARK) -> DataFrame:
    """Run the incremental job from the bookmark on a copy of the labels; returns the rows it stored."""
    root = scratch_path(spark, "incremental-sentiment")
    labels, bookmarks = f"{root}/labels", f"{root}/bookmark"
    create_labels_table(spark, _labels(spark, tables_dir), labels)
    since = parse_utc_timestamp(F.lit(bookmark))
    spark.range(1).select(since.alias("bookmark")).write.parquet(bookmarks)
    sales = _sales(spark, tables_dir)
    run_incremental_sentiment(spark, sales, labels, bookmarks)
    scored = ops.rows_after(sales, since).select(F.col("id").alias("sales_id"))
    return read_labels_table(spark, labels).join(scored, "sales_id", "left_semi")


def _in_window(sales: DataFrame, start: str, end: str) -> DataFrame:
    ts = F.col("timestamp")
    return sales.where(
        (ts >= parse_utc_timestamp(F.lit(start))) & (ts < parse_utc_timestamp(F.lit(end)))
    )


def upsert_sentiment_labels(spark: SparkSession, tables_dir: str, window=DEFAULT_WINDOW) -> DataFrame:
    """Re-score one window of sales in a copy of the labels table; returns the whole table."""
    path = scratch_path(spark, "upsert-labels")
    create_labels_table(spark, _labels(spark, tables_dir), path)
    run_upsert_window(spark, _sales(spark, tables_dir), path, *window)
    return read_labels_table(spark, path)


def predict_review_sentiment(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit a text classifier on the stored labels, save it, and predict every sale's label.

    The model is saved to ``model_path`` (which must not exist yet) or to a new folder
    under the checkpoint root; load it later with ``PipelineModel.load``.
    """
    model = ops.fit_sentiment_model(_labels(spark, tables_dir))
    model.write().save(model_path or scratch_path(spark, "models/review-sentiment"))
    reviews = ops.review_extract(_sales(spark, tables_dir))
    return ops.predict_labels(model, reviews).select("sales_id", "predicted")


# ---------------------------------------------------------------------------------------
# Jobs that maintain a labels table.

# Sales ids per partition of a maintained labels table.
LABEL_BUCKET_WIDTH = 1_000_000


def with_bucket(labels: DataFrame, width: int = LABEL_BUCKET_WIDTH) -> DataFrame:
    return labels.withColumn("sales_bucket", F.floor(F.col("sales_id") / F.lit(width)).cast("bigint"))


def create_labels_table(spark: SparkSession, labels: DataFrame, labels_path: str) -> None:
    """Write labels as a committed table divided by ``sales_bucket`` (ranges of sales ids)."""
    if current_version(spark, labels_path).number:
        raise FileExistsError(f"{labels_path} already holds labels")
    commit(with_bucket(labels.select(*ops.LABEL_COLUMNS)), labels_path, partition_by=["sales_bucket"])


def read_labels_table(spark: SparkSession, labels_path: str) -> DataFrame:
    return read_committed(spark, labels_path).select(*ops.LABEL_COLUMNS)


def commit_labels(spark: SparkSession, labels_path: str, fresh: DataFrame) -> None:
    """Replace all stored rows of the fresh sales ids in one commit, or leave the table as it is.

    Only the divisions that hold such ids are read and written.
    """
    fresh = with_bucket(fresh.select(*ops.LABEL_COLUMNS))
    touched = fresh.select("sales_bucket").distinct()
    in_touched = read_committed(spark, labels_path).join(touched, "sales_bucket", "left_semi")
    kept = in_touched.join(fresh.select("sales_id"), "sales_id", "left_anti")
    commit(kept.unionByName(fresh), labels_path, PARTITIONS)


def read_bookmark(spark: SparkSession, bookmark_path: str) -> dt.datetime | None:
    if not path_exists(spark, bookmark_path):
        return None
    row = spark.read.parquet(bookmark_path).agg(F.max("bookmark")).first()
    return row[0] if row else None


def write_bookmark(spark: SparkSession, bookmark_path: str, value: dt.datetime) -> None:
    """Record a new bookmark. The log is append-only; the bookmark is its greatest value."""
    spark.createDataFrame([(value,)], "bookmark timestamp").write.mode("append").parquet(bookmark_path)


def run_incremental_sentiment(
    spark: SparkSession,
    sales: DataFrame,
    labels_path: str,
    bookmark_path: str,
    lookback: str | None = None,
    model=None,
) -> dt.datetime | None:
    """Label sales newer than the bookmark, upsert their labels, then advance the bookmark.

    The batch is bounded by its own maximum timestamp, read first, so rows arriving
    during the run wait for the next one. The bookmark moves only after the labels
    commit; an empty batch leaves it alone. ``lookback`` (e.g. ``"2 hours"``) re-reads
    a margin before the bookmark to catch late rows; the upsert makes that harmless.
    ``model`` is a fitted scorer, such as ``PipelineModel.load`` gives; the default is the lexicon.
    Returns the new bookmark, or None when there was nothing to label.
    """
    bookmark = read_bookmark(spark, bookmark_path)
    lo = F.lit(bookmark) if bookmark else F.lit("1970-01-01T00:00:00Z").cast("timestamp")
    if lookback:
        lo = lo - F.expr(f"INTERVAL {lookback}")
    candidates = ops.rows_after(sales, lo)
    hi = candidates.agg(F.max("timestamp")).first()[0]
    if hi is None:
        return None
    batch = candidates.where(F.col("timestamp") <= F.lit(hi))
    fresh = ops.label_sales(batch, model)
    if not current_version(spark, labels_path).number:
        create_labels_table(spark, fresh, labels_path)
    else:
        commit_labels(spark, labels_path, fresh)
    write_bookmark(spark, bookmark_path, hi)
    return hi


def run_upsert_window(spark: SparkSession, sales: DataFrame, labels_path: str, start: str, end: str, model=None) -> None:
    """Re-score the sales in ``[start, end)`` and replace their stored labels in one commit."""
    commit_labels(spark, labels_path, ops.label_sales(_in_window(sales, start, end), model))


def run_label_sync(spark: SparkSession, sales: DataFrame, labels_path: str, model=None) -> DataFrame:
    """Bring the labels in line with the sales table; returns each changed ``sales_id`` with its ``change``.

    Only reviews without a sound label are scored, and only divisions with a change are written,
    all in one commit. A second run finds nothing to do.
    """
    ensure_checkpoint_dir(spark)
    stored = read_committed(spark, labels_path)
    changes = ops.label_changes(stored, sales).checkpoint()
    if not changes.isEmpty():
        unscored = changes.where("change IN ('added', 'rescored')").select(F.col("sales_id").alias("id"))
        fresh = with_bucket(ops.label_sales(sales.join(unscored, "id", "left_semi"), model))
        touched = with_bucket(changes).select("sales_bucket").distinct()
        kept = stored.join(touched, "sales_bucket", "left_semi").join(changes.select("sales_id"), "sales_id", "left_anti")
        merged = stored.join(changes.where("change = 'merged'").select("sales_id"), "sales_id", "left_semi").distinct()
        commit(kept.unionByName(merged).unionByName(fresh), labels_path, PARTITIONS,
               replaced=[f"sales_bucket={r.sales_bucket}" for r in touched.collect()])
    return changes


def sync_review_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the labels table after bringing it in line with the sales, with what happened to each label."""
    path = scratch_path(spark, "label-sync")
    create_labels_table(spark, _labels(spark, tables_dir), path)
    changes = run_label_sync(spark, _sales(spark, tables_dir), path).where("change IN ('added', 'rescored')")
    synced = read_labels_table(spark, path).join(changes, "sales_id", "left")
    return synced.select("sales_id", F.coalesce("change", F.lit("kept")).alias("change"), *ops.LABEL_COLUMNS[1:])


def start_sentiment_timer(
    spark: SparkSession,
    sales_path: str,
    labels_path: str,
    bookmark_path: str,
    interval: str = "60 seconds",
    checkpoint: str | None = None,
):
    """Run :func:`run_incremental_sentiment` on every trigger of a timer stream.

    A ``rate`` source paced at one row per trigger drives ``foreachBatch``; the stream's
    checkpoint records completed runs. Returns the running ``StreamingQuery``.
    """
    def run(_batch: DataFrame, _batch_id: int) -> None:
        run_incremental_sentiment(spark, spark.read.parquet(sales_path), labels_path, bookmark_path)

    return (
        spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        .writeStream.foreachBatch(run)
        .trigger(processingTime=interval)
        .option("checkpointLocation", checkpoint or scratch_path(spark, "sentiment-timer"))
        .start()
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a ``sentiment_labels`` view (and ``purchases``).

REVIEWS_BY_LABEL_SQL = "SELECT * FROM sentiment_labels WHERE sentiment_result = 'positive'"

POSITIVE_PRODUCTS_SQL = """
SELECT product_name, COUNT(*) AS positive_count FROM sentiment_labels
WHERE sentiment_result = 'positive' GROUP BY product_name
ORDER BY positive_count DESC, product_name ASC NULLS LAST
"""

NEGATIVE_PRODUCTS_SQL = """
SELECT product_name, COUNT(*) AS negative_count FROM sentiment_labels
WHERE sentiment_result = 'negative' GROUP BY product_name
ORDER BY negative_count DESC, product_name ASC NULLS LAST
"""

BRANCH_SENTIMENT_SQL = """
SELECT branch, COUNT(*) FILTER (WHERE sentiment_result = 'positive') AS positive_count,
       COUNT(*) FILTER (WHERE sentiment_result = 'negative') AS negative_count
FROM sentiment_labels GROUP BY branch
"""

STATE_SENTIMENT_SQL = """
SELECT state, COUNT(*) FILTER (WHERE sentiment_result = 'positive') AS positive_count,
       COUNT(*) FILTER (WHERE sentiment_result = 'negative') AS negative_count,
       COUNT(*) FILTER (WHERE sentiment_result = 'na') AS neutral_count
FROM sentiment_labels GROUP BY state
"""

PRODUCT_TRENDS_SQL = """
SELECT product_name, sentiment_result, COUNT(*) AS count FROM sentiment_labels
GROUP BY product_name, sentiment_result
ORDER BY product_name ASC NULLS LAST, sentiment_result ASC NULLS LAST
"""

REVENUE_BY_SENTIMENT_SQL = """
SELECT l.sentiment_result, COUNT(*) AS sales, CAST(SUM(p.total_amount) AS DECIMAL(20,2)) AS total_sales
FROM (SELECT DISTINCT sales_id, sentiment_result FROM sentiment_labels
      WHERE sentiment_result IS NOT NULL) l
JOIN purchases p ON p.id = l.sales_id
GROUP BY l.sentiment_result
"""

REVIEW_EXTRACT_SQL = """
SELECT id AS sales_id, state, branch, product_name, shopping_experience AS text,
       "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM purchases
"""

UNLABELLED_SALES_SQL = """
SELECT id, "timestamp" AT TIME ZONE 'UTC' AS "timestamp" FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM sentiment_labels l WHERE l.sales_id = p.id)
"""

PURCHASES_SINCE_BOOKMARK_SQL = """
WITH r AS (SELECT id, "timestamp" AT TIME ZONE 'UTC' AS ts, shopping_experience FROM purchases
           WHERE "timestamp" AT TIME ZONE 'UTC' > TIMESTAMP '2025-04-15 00:00:00')
SELECT id, ts AS "timestamp", shopping_experience, (SELECT MAX(ts) FROM r) AS new_bookmark FROM r
"""

SENTIMENT_LABEL_AUDIT_SQL = """
WITH j AS (
  SELECT l.sales_id, p.id IS NOT NULL AS has_sale,
         p.id IS NOT NULL AND (l.state IS DISTINCT FROM p.state OR l.branch IS DISTINCT FROM p.branch
           OR l.product_name IS DISTINCT FROM p.product_name
           OR l.text IS DISTINCT FROM p.shopping_experience) AS differs
  FROM sentiment_labels l LEFT JOIN purchases p ON p.id = l.sales_id),
g AS (SELECT sales_id, COUNT(*) AS rows, bool_or(has_sale) AS has_sale, bool_or(differs) AS any_differs
      FROM j GROUP BY sales_id)
SELECT sales_id, 'no_sale' AS problem, rows FROM g WHERE NOT has_sale
UNION ALL SELECT sales_id, 'fields_differ', rows FROM g WHERE any_differs
UNION ALL SELECT sales_id, 'repeated', rows FROM g WHERE rows > 1
"""


def scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored label: rows, rows the current scorer labels the same, and the share.

    Shows how far re-scoring would move the stored labels before an upsert rewrites them.
    """
    labels = _labels(spark, tables_dir).where(F.col("sentiment_result").isNotNull())
    scored = labels.select("sentiment_result", review_label(F.col("text")).alias("rescored"))
    return scored.groupBy("sentiment_result").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rescored") == F.col("sentiment_result")).alias("agreeing"),
    ).withColumn("agreement", F.col("agreeing") / F.col("rows"))
