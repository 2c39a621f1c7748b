"""One run from raw form posts to every store: sales table, events, review labels and star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import sentiment
from shopflow.operators import warehouse as ops
from shopflow.plans.intake_reports import deliver, run_sale_intake, store_sales
from shopflow.plans.sentiment_reports import commit_labels, create_labels_table, read_labels_table
from shopflow.plans.warehouse_reports import create_tables, read_dimensions, read_facts, read_warehouse, run_star_load
from shopflow.session import scratch_path
from shopflow.sources.committed import read_committed
from shopflow.sources.tables import read_table


def create_stores(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Fill new stores under ``root`` with the sales, labels and dimensions of ``tables_dir``."""
    store_sales(spark, read_table(spark, tables_dir, "purchases"), f"{root}/sales")
    create_labels_table(spark, read_table(spark, tables_dir, "sentiment_labels"), f"{root}/labels")
    create_tables(spark, f"{root}/warehouse", seed=read_dimensions(spark, tables_dir))


def run_posts(spark: SparkSession, submissions: DataFrame, catalog: DataFrame, root: str) -> None:
    """Carry new posts through all stores under ``root``.

    The intake fixes which posts become sales and under which id. Every store then takes the
    batches it has not finished, so a run after a failure between two stores resumes there,
    and a second run over the same posts adds nothing anywhere.
    """
    ledger = f"{root}/ledger"
    run_sale_intake(spark, submissions, catalog, f"{root}/sales", ledger, f"{root}/quarantine", f"{root}/topics")
    deliver(spark, ledger, "labels", lambda sales, _: commit_labels(spark, f"{root}/labels", sentiment.label_sales(sales)))
    deliver(spark, ledger, "facts", lambda sales, _: run_star_load(spark, sales, f"{root}/warehouse"))


def posted_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted post as the stores hold it: the fact with its members' values, and its label."""
    posts = read_committed(spark, f"{root}/ledger").select("submission_id", "id")
    stored = posts.join(read_committed(spark, f"{root}/sales").select("id"), "id", "left_semi")
    facts = ops.with_member_values(read_facts(spark, f"{root}/warehouse"), read_warehouse(spark, f"{root}/warehouse"))
    labels = read_labels_table(spark, f"{root}/labels").select(F.col("sales_id").alias("id"), "sentiment_result")
    return stored.join(facts, "id").join(labels, "id").select(
        "submission_id", "id", *ops.MEMBER_VALUES, "quantity", "total_amount", "timestamp", "sentiment_result"
    )


def post_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry all form posts through new stores, once and once again, and read the result back."""
    root = scratch_path(spark, "posts")
    create_stores(spark, tables_dir, root)
    for _ in range(2):
        run_posts(spark, read_table(spark, tables_dir, "submissions"), read_table(spark, tables_dir, "product_catalog"), root)
    return posted_sales(spark, root)
