"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that its predecessor kept:
documents rejected by the quality model go, then copies of a text, then near copies; the rest
is tokenised and packed. All stages but the last return the columns of ``documents``. They
number the rows they get and choose by that number, as ids can be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import exact_dedup, packing, quality, simhash
from shopflow.llm.queries import fit_on_labels, tokenizer_path
from shopflow.session import ensure_checkpoint_dir, scratch_path
from shopflow.sources.tables import read_table

ROW = "__row"


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labels, accepts."""
    rows = _numbered(docs)
    return _only(rows, quality.score_quality(rows, fit_on_labels(spark, docs, tables_dir), ROW).where("accepted"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    rows = _numbered(docs)
    return _only(rows, _first_of_each(rows, exact_dedup.exact_duplicates(rows, ROW), "keep_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by near fingerprints, the one with the smallest id."""
    rows = _numbered(docs)
    return _only(rows, _first_of_each(rows, simhash.simhash_groups(rows, ROW), "component_id"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the remaining documents, in pieces placed in sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique number for each row, stored so that it stays the same."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.withColumn(ROW, F.monotonically_increasing_id()).checkpoint()


def _first_of_each(rows: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """The row with the smallest id of each group; null ids rank last."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    return (
        groups.select(ROW, group).join(rows.select(ROW, "doc_id"), ROW)
        .groupBy(group).agg(F.min(place).alias("first")).select(f"first.{ROW}")
    )


def _only(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen ones of the numbered rows, without their numbers."""
    return rows.join(chosen.select(ROW), ROW, "left_semi").drop(ROW)
