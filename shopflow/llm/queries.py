"""Reports of the training-data operators over a folder of tables, as ``(spark, tables_dir) -> DataFrame``.

They read ``documents`` (``doc_id, text``), ``labels`` (``doc_id, quality, toxic``) and
``embeddings`` (``vec_id, embedding, label``) from ``<tables_dir>/<name>.parquet``. The
tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    filter_audit,
    hidden_markov,
    license_scan,
    line_dedup,
    packing,
    quality,
    simhash,
    toxicity,
)
from shopflow.sources.tables import read_table


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within labels."""
    return embedding_dedup.similar_vectors(read_table(spark, tables_dir, "embeddings"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices that documents carry."""
    return license_scan.find_licenses(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document or line already has."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    return bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_path()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under the hidden Markov model and the word-frequency base."""
    return hidden_markov.score_texts(read_table(spark, tables_dir, "documents"))


def simhash_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.simhash_groups(read_table(spark, tables_dir, "documents"))


def grade() -> Column:
    """Grade of a label: 0 for toxic text, 1 for other poor text, 2 for sound clean text; else null.

    Toxic text ranks lowest: its words then may weigh as much as it takes.
    """
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)


def fit_on_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.OrdinalModel:
    """The quality model fitted on the labelled ones of ``docs``."""
    ratings = read_table(spark, tables_dir, "labels").select("doc_id", grade().alias("grade"))
    return quality.fit_quality(docs, ratings)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, its chance of the top grade, and whether it is accepted."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.score_quality(docs, fit_on_labels(spark, docs, tables_dir))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in every order, for each source."""
    labels = read_table(spark, tables_dir, "labels")
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), marks)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")
