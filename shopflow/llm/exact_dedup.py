"""Exact duplicates found by sorting texts, so that equal ones become neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.session import ensure_checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"

_RUN_FIELDS = pa.schema([
    ("id", pa.int64()),
    ("digest", pa.binary()),
    ("run", pa.int64()),
    ("place", pa.int64()),
    ("run_size", pa.int64()),
    ("run_id", pa.int64()),
    ("edge_text", pa.string()),
])
_RUN_SCHEMA = (
    "id bigint, digest binary, run bigint, place bigint, run_size bigint, run_id bigint, edge_text string"
)


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their normalised forms are. Of equal texts the row with the
    smallest id stays (``kept``); where that id itself repeats, one of its rows does. A null
    id ranks last. Null texts equal empty ones.

    Rows are range-partitioned by sampled splitters over the text's first characters, its
    digest and the id, then sorted. The id in the key splits a text with very many copies
    over several partitions; the splitters stay short however long the texts are. Within a
    partition each text is compared in full with its neighbour. A run of copies that touches a
    partition's edge may go on in the next one: those texts, two per partition at most, are
    compared once more among themselves.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = docs.select(F.col(id_col).cast("bigint").alias("id"), normalised(F.col(text_col)).alias("text"))
    keys = [F.col("head"), F.col("digest"), F.col("id").asc_nulls_last()]
    runs = (
        text.select("*", F.substring("text", 1, 24).alias("head"), F.unhex(F.sha2("text", 256)).alias("digest"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("id", "text", "digest")
        .mapInArrow(_mark_runs, _RUN_SCHEMA)
        .checkpoint()
    )
    edges = runs.where("edge_text is not null")
    whole = edges.groupBy("edge_text").agg(
        F.min_by(F.struct("run", "run_id"), "run").alias("first"), F.sum("run_size").alias("size")
    )
    # Two runs per partition at most, without their texts.
    joined = F.broadcast(edges.join(whole, "edge_text").select("run", "first", "size"))
    return runs.join(joined, "run", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("first").isNull(), F.col("run_id")).otherwise(F.col("first.run_id")).alias("keep_id"),
        F.coalesce("size", "run_size").alias("group_size"),
        ((F.col("place") == 0) & (F.coalesce("first.run", "run") == F.col("run"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose row stays, with all their columns. Ids must be unique."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("__kept"))
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("__kept")), "left_semi")


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in one sorted partition.

    The last run of a batch stays open until a different text follows. Run numbers rise
    across partitions, in the order of the sort.
    """
    number = TaskContext.get().partitionId() << 32
    first = True
    text, digest, ids = None, None, []

    def closed(edge: bool) -> pa.RecordBatch:
        members = pa.chunked_array(ids, pa.int64())
        n = len(members)
        return _rows(members, [digest] * n, np.full(n, number), np.arange(n), np.full(n, n),
                     pa.array([members[0].as_py()] * n, pa.int64()), [text if edge else None] + [None] * (n - 1))

    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        same = pc.equal(batch["text"].slice(1), batch["text"].slice(0, n - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate(([True], ~same.astype(bool))))
        if ids and batch["text"][0].as_py() == text:
            ids.append(batch["id"].slice(0, starts[1] if len(starts) > 1 else n))
            starts = starts[1:]
        if not len(starts):
            continue
        if ids:
            yield closed(edge=first)
            first = False
            number += 1
        elif len(starts) > 1:  # the partition's first run ends in this batch
            text, digest, ids = batch["text"][0].as_py(), batch["digest"][0].as_py(), [batch["id"].slice(0, starts[1])]
            yield closed(edge=True)
            first = False
            number += 1
            starts = starts[1:]
        begin, last = starts[0], starts[-1]
        if last > begin:
            sizes = np.diff(starts)
            run = np.repeat(np.arange(len(sizes)), sizes)
            yield _rows(batch["id"].slice(begin, last - begin), batch["digest"].slice(begin, last - begin),
                        number + run, np.arange(begin, last) - starts[:-1][run], sizes[run],
                        batch["id"].take(pa.array(starts[:-1][run])), pa.nulls(last - begin, pa.string()))
            number += len(sizes)
        text, digest, ids = batch["text"][int(last)].as_py(), batch["digest"][int(last)].as_py(), [batch["id"].slice(last)]
    if ids:
        yield closed(edge=True)


def _rows(ids, *columns) -> pa.RecordBatch:
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    arrays = [ids, *columns]
    return pa.RecordBatch.from_arrays(
        [a if isinstance(a, pa.Array) else pa.array(a, f.type) for a, f in zip(arrays, _RUN_FIELDS)], schema=_RUN_FIELDS
    )
