"""Erasing one customer from every store that holds their sales."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.calendar import sale_date
from shopflow.operators.messages import without_customer
from shopflow.operators.star_spec import FACT_TABLE
from shopflow.plans.intake_reports import store_sales
from shopflow.plans.sentiment_reports import create_labels_table
from shopflow.plans.warehouse_reports import create_tables, read_dimensions
from shopflow.session import ensure_checkpoint_dir, scratch_path
from shopflow.sources.committed import commit, current_version, find_changes, read_committed, rewrite
from shopflow.sources.tables import read_table, table_path

TOPICS = ("topic_messages", "resent_sale_events")


def store_paths(root: str) -> dict[str, str]:
    """The six stores under ``root``, in the order in which a customer leaves them.

    The sales table comes last: labels and facts are found by the ids of the customer's sales, which
    a run after a failure must still find.
    """
    return {
        "sentiment_labels": f"{root}/labels",
        FACT_TABLE: table_path(f"{root}/warehouse", FACT_TABLE),
        "submissions": f"{root}/submissions",
        **{topic: f"{root}/{topic}" for topic in TOPICS},
        "purchases": f"{root}/sales",
    }


def create_stores(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Fill new stores under ``root`` with the tables in ``tables_dir``."""
    paths = store_paths(root)
    store_sales(spark, read_table(spark, tables_dir, "purchases"), paths["purchases"])
    create_labels_table(spark, read_table(spark, tables_dir, "sentiment_labels"), paths["sentiment_labels"])
    facts = {FACT_TABLE: read_table(spark, tables_dir, FACT_TABLE)}
    create_tables(spark, f"{root}/warehouse", seed=read_dimensions(spark, tables_dir) | facts)
    for name, time in (("submissions", "received_at"), *[(topic, "timestamp") for topic in TOPICS]):
        dated = read_table(spark, tables_dir, name).withColumn("day", sale_date(F.col(time)))
        commit(dated, paths[name], partition_by=["day"])


def run_erasure(spark: SparkSession, customer_id: int, root: str) -> DataFrame:
    """Take one customer out of all stores under ``root``; returns the rows removed, rewritten and left in each.

    Each store changes in one commit, and only divisions that held the customer are written. A run
    after a failure between two stores goes on with those that still name the customer. Old versions
    of the stores keep their files until the operator of the storage removes them.
    """
    ensure_checkpoint_dir(spark)
    paths = store_paths(root)
    own = {"gone": F.coalesce(F.col("customer_id") == customer_id, F.lit(False)), "changed": F.lit(False)}
    sold = find_changes(read_committed(spark, paths["purchases"]).withColumns(own), paths["purchases"], key="id")
    sales = sold.removed_keys()
    counts = []
    for name, path in paths.items():
        stored = read_committed(spark, path)
        if name in TOPICS:
            marked = without_customer(stored, customer_id)
        elif "customer_id" in stored.columns:
            marked = stored.withColumns(own)
        else:
            key = "sales_id" if name == "sentiment_labels" else "id"
            found = sales.select(F.col("key").alias(key), F.lit(True).alias("_found"))
            marked = stored.join(found, key, "left").withColumns({"gone": F.col("_found").isNotNull(), "changed": F.lit(False)})
        # Sales that arrived since they were first read are counted too.
        known = name == "purchases" and current_version(spark, path).number == sold.version
        changes = sold if known else find_changes(marked, path)
        counts.append(changes.totals().select(F.lit(name).alias("store"), "*"))
        rewrite(marked, changes)
    return reduce(DataFrame.unionByName, counts)


def erase_customer(spark: SparkSession, tables_dir: str, customer_id: int = 100) -> DataFrame:
    """Erase one customer from new stores filled from the given tables."""
    root = scratch_path(spark, "erasure")
    create_stores(spark, tables_dir, root)
    return run_erasure(spark, customer_id, root)
