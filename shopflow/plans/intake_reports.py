"""Intake reports over raw form posts (``submissions``) and the sales table."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.calendar import sale_date
from shopflow.operators import intake as ops
from shopflow.operators.messages import encode_sale_events
from shopflow.schemas import SALES_TOPIC
from shopflow.session import ensure_checkpoint_dir, scratch_path
from shopflow.sources.committed import commit, current_version, read_committed, set_bookmark
from shopflow.sources.tables import read_table
from shopflow.sources.topics import publish


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_posts(read_table(spark, tables_dir, "submissions"))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


def validate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = ops.validate(_posts(spark, tables_dir), _catalog(spark, tables_dir))
    return checked.select(
        "submission_id", F.col("reject_reason").isNull().alias("accepted"), "reject_reason"
    )


def rejected_submission_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = ops.validate(_posts(spark, tables_dir), _catalog(spark, tables_dir))
    return (
        checked.where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def cast_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cast_posts(_posts(spark, tables_dir))


def product_id_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _posts(spark, tables_dir).select("submission_id", "product_name")
    return ops.lookup_product(posts, _catalog(spark, tables_dir)).select(
        "submission_id", "product_name", "product_id"
    )


def unknown_product_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unknown_products(_posts(spark, tables_dir), _catalog(spark, tables_dir))


def assign_sale_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    new_sales = ops.intake(
        read_table(spark, tables_dir, "submissions"),
        _catalog(spark, tables_dir),
        read_table(spark, tables_dir, "purchases"),
    )
    return new_sales.select("submission_id", "id")


def sale_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in all form posts beside a copy of the stored sales; returns the accepted posts as sales."""
    root = scratch_path(spark, "sale-intake")
    sales, ledger = f"{root}/sales", f"{root}/ledger"
    store_sales(spark, read_table(spark, tables_dir, "purchases"), sales)
    posts = read_table(spark, tables_dir, "submissions")
    run_sale_intake(spark, posts, _catalog(spark, tables_dir), sales, ledger, f"{root}/quarantine", f"{root}/topics")
    accepted = read_committed(spark, ledger)
    return accepted.join(read_committed(spark, sales).select("id"), "id", "left_semi").select(*accepted.columns)


def calendar_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.calendar_mismatches(read_table(spark, tables_dir, "purchases"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

PRODUCT_ID_LOOKUP_SQL = """
SELECT s.submission_id, s.product_name, c.product_id
FROM (SELECT DISTINCT submission_id, product_name FROM submissions) s
LEFT JOIN (SELECT product_name, MIN(product_id) AS product_id
           FROM product_catalog GROUP BY product_name) c
  ON s.product_name = c.product_name
"""

UNKNOWN_PRODUCT_SUBMISSIONS_SQL = """
SELECT DISTINCT submission_id, product_name
FROM submissions s
WHERE product_name IS NOT NULL AND length(product_name) > 0
  AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_name = s.product_name)
"""

_BLANK = "regexp_matches(coalesce({c}, ''), '^[\\s\\p{{Z}}]*$')"
_TRIM = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

VALIDATE_SUBMISSIONS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM submissions),
c AS (SELECT DISTINCT product_name FROM product_catalog),
v AS (
  SELECT p.submission_id,
    CASE
      WHEN {" OR ".join(_BLANK.format(c=c) for c in ("p.product_name", "quantity", "state", "city", "branch", "shopping_experience", "payment_method", "total_amount"))}
        THEN 'missing_field'
      WHEN NOT regexp_matches({_TRIM.format(c="quantity")}, '^[+-]?[0-9]+$')
        OR TRY_CAST({_TRIM.format(c="quantity")} AS INTEGER) IS NULL
        OR TRY_CAST({_TRIM.format(c="quantity")} AS INTEGER) = 0 THEN 'bad_quantity'
      WHEN NOT regexp_matches({_TRIM.format(c="total_amount")}, '^[+-]?[0-9]+(\\.[0-9]+)?$')
        OR abs(TRY_CAST({_TRIM.format(c="total_amount")} AS DECIMAL(38,10))) >= 99999999.995
        THEN 'bad_amount'
      WHEN c.product_name IS NULL THEN 'unknown_product'
    END AS reject_reason
  FROM p LEFT JOIN c ON p.product_name = c.product_name)
SELECT submission_id, reject_reason IS NULL AS accepted, reject_reason FROM v
"""

CALENDAR_MISMATCHES_SQL = """
WITH e AS (
  SELECT id, "timestamp" AT TIME ZONE 'UTC' AS ts, date, time, month, year FROM purchases
  WHERE "timestamp" IS NOT NULL),
x AS (
  SELECT id, ts, CAST(ts AS DATE) AS expected_date,
         CASE WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%H:%M:%S')
              ELSE strftime(ts, '%H:%M:%S.%f') END AS expected_time,
         CAST(month(ts) AS INTEGER) AS expected_month, CAST(year(ts) AS INTEGER) AS expected_year,
         date, time, month, year
  FROM e)
SELECT id, ts AS "timestamp", expected_date, expected_time, expected_month, expected_year
FROM x
WHERE date IS DISTINCT FROM expected_date OR time IS DISTINCT FROM expected_time
   OR month IS DISTINCT FROM expected_month OR year IS DISTINCT FROM expected_year
"""


# ---------------------------------------------------------------------------------------
# Intake job


def store_sales(spark: SparkSession, sales: DataFrame, path: str) -> None:
    """Append sales to the table in ``path``, divided by the UTC date of the sale; create it if absent.

    The date comes from ``timestamp`` alone and is null without one. Sales already stored are
    left out; to find them, only the days that ``sales`` touch are read.
    """
    dated = ops.sales_columns(sales).withColumn("sale_date", sale_date(F.col("timestamp")))
    if current_version(spark, path).number:
        stored = read_committed(spark, path)
        same_days = stored.join(dated.select("sale_date").distinct(), "sale_date", "left_semi")
        known = same_days.select("id").unionByName(stored.where("sale_date IS NULL").select("id"))
        dated = dated.join(known, "id", "left_anti")
    commit(dated, path, partition_by=["sale_date"])


def sales_table_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table stored by sale date, twice over to show that nothing repeats, and read back."""
    path = scratch_path(spark, "sales-by-date")
    for _ in range(2):
        store_sales(spark, read_table(spark, tables_dir, "purchases"), path)
    return read_committed(spark, path)


def run_sale_intake(
    spark: SparkSession,
    submissions: DataFrame,
    catalog: DataFrame,
    sales_path: str,
    ledger_path: str,
    quarantine_path: str,
    topic_target: str | None = None,
) -> None:
    """Validate posts, store accepted sales, quarantine rejects and publish sale events.

    The ledger (accepted posts with their new sale ids) is committed first and is the
    source for everything after it, so ids are fixed once. Each later step notes how much of
    the ledger it has handled and goes on from there: a rerun over the same posts adds
    nothing, and one after a failure does what is missing. A folder topic gets each event
    once; Kafka may get a batch again if the run fails right after sending it.
    """
    accept_posts(spark, submissions, catalog, sales_path, ledger_path, quarantine_path)
    deliver(spark, ledger_path, "sales", lambda batch, _: store_sales(spark, batch, sales_path))
    if topic_target:
        deliver(spark, ledger_path, "events", lambda batch, number: publish(
            encode_sale_events(batch), SALES_TOPIC, topic_target, batch_id=number, writer="intake"))


def accept_posts(
    spark: SparkSession, submissions: DataFrame, catalog: DataFrame, sales_path: str, ledger_path: str, quarantine_path: str
) -> None:
    """Validate the posts not seen before: rejected ones go to the quarantine, others to the ledger."""
    posts = ops.distinct_posts(submissions)
    taken = [spark.createDataFrame([], "id bigint")]
    for path in (ledger_path, quarantine_path):
        if current_version(spark, path).number:
            posts = posts.join(read_committed(spark, path).select("submission_id"), "submission_id", "left_anti")
    for path in (ledger_path, sales_path):
        if current_version(spark, path).number:
            taken.append(read_committed(spark, path).select("id"))
    ensure_checkpoint_dir(spark)
    checked = ops.validate(posts, catalog).checkpoint()
    if checked.isEmpty():
        return
    commit(checked.where("reject_reason IS NOT NULL").select(*submissions.columns, "reject_reason"), quarantine_path)
    accepted = ops.assign_sale_ids(checked.where("reject_reason IS NULL"), reduce(DataFrame.unionByName, taken))
    commit(ops.enrich(accepted), ledger_path)


def deliver(spark: SparkSession, ledger_path: str, step: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand each batch of the ledger that ``step`` has not finished to ``write``, oldest first.

    ``write`` gets the sales and the batch's number. It runs again for a batch whose earlier
    run failed, so it must not add the same sales twice.
    """
    version = current_version(spark, ledger_path)
    done = version.bookmarks.get(step, 0)
    for number in sorted({added for added in version.folders.values() if added > done}):
        write(read_committed(spark, ledger_path, number - 1, number), number)
        set_bookmark(spark, ledger_path, step, number)


def rejections_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rejected posts per UTC day of receipt and reason, to watch intake quality."""
    checked = ops.validate(_posts(spark, tables_dir), _catalog(spark, tables_dir))
    return (
        checked.where(F.col("reject_reason").isNotNull())
        .groupBy(sale_date(F.col("received_at")).alias("received_date"), "reject_reason")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


REJECTIONS_BY_DAY_SQL = f"""
WITH v AS ({VALIDATE_SUBMISSIONS_SQL}),
p AS (SELECT DISTINCT submission_id, received_at FROM submissions)
SELECT CAST(p.received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, v.reject_reason, COUNT(*) AS posts
FROM v JOIN p USING (submission_id)
WHERE v.reject_reason IS NOT NULL
GROUP BY ALL
"""

REJECTED_SUBMISSION_SUMMARY_SQL = f"""
SELECT reject_reason, COUNT(*) AS posts
FROM ({VALIDATE_SUBMISSIONS_SQL}) v
WHERE reject_reason IS NOT NULL
GROUP BY reject_reason
"""
