"""Packing of documents' tokens into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bpe import codec, load_vocabulary, text_rows, text_slices

ID_BYTES = 4
#: A sequence is closed with at most this part of it empty.
SLACK = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_length: int = 1024,
    open_windows: int = 64,
    end_id: int = 0,
) -> DataFrame:
    """Token ids of every document, cut into pieces and placed in sequences without overlap.

    One row per piece: ``id_col``; ``start``, the document's ids before it; ``length``;
    ``doc_tokens``, the document's ids with ``end_id`` that closes it; ``sequence_id`` and
    ``offset``, its place; ``ids``, little-endian unsigned 32-bit integers. A null or empty
    text is its end id alone. A document whose row repeats is packed as often.

    Each partition packs its own documents and keeps ``open_windows`` sequences open. A
    document first fills whole sequences; its rest goes, uncut, where it leaves the least
    room. When it fits nowhere, the fullest sequence is closed; only if more than a
    ``1/SLACK`` of that one is empty does the document's head fill it first. At the end the
    open sequences are poured together, cut where one is full, so each partition leaves one
    short sequence at most.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(docs.sparkSession, tokenizer_path))
    schema = pa.schema([
        (id_col, pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary.value)
        windows = _Windows(sequence_length, open_windows, first_id=TaskContext.get().partitionId() << 32)
        end = np.array([end_id], "<u4").tobytes()
        for ids, texts in text_slices(batches):
            for doc, encoded in zip(ids.to_pylist(), bpe.encode(texts)):
                windows.add(doc, encoded + end)
            yield windows.placed(schema)
        windows.merge_open()
        yield windows.placed(schema)

    columns = f"`{id_col}` bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return text_rows(docs, id_col, text_col).mapInArrow(pack, f"{columns}, ids binary")


def padded_sequences(pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0) -> DataFrame:
    """``sequence_id, n_tokens, ids``: each sequence's ids in order, padded to the full length.

    A sequence whose own length is a power of two keeps it, as such lengths need no padding.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    n = F.col("n_tokens")
    full = F.when(F.bit_count(n) == 1, n).otherwise(F.lit(sequence_length)) * ID_BYTES
    padding = F.lit(np.array([pad_id], "<u4").tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
        .select("sequence_id", "n_tokens", F.rpad("ids", full.cast("int"), padding).alias("ids"))
    )


class _Windows:
    """Open sequences of one partition, and the pieces of closed ones not yet handed on."""

    def __init__(self, length: int, count: int, first_id: int):
        self.length, self.count, self.next_id = length, count, first_id
        self.open: list[list] = []  # tokens so far, pieces
        self.done: list[tuple] = []

    def add(self, doc: int, ids: bytes) -> None:
        total = len(ids) // ID_BYTES
        whole = total - total % self.length
        for start in range(0, whole, self.length):
            self._close([(doc, start, total, ids[start * ID_BYTES : (start + self.length) * ID_BYTES])])
        if total > whole:
            self._place((doc, whole, total, ids[whole * ID_BYTES :]))

    def _place(self, piece: tuple) -> None:
        size = len(piece[3]) // ID_BYTES
        best = max((w for w in self.open if w[0] + size <= self.length), key=lambda w: w[0], default=None)
        if best is None:
            if len(self.open) == self.count:
                fullest = max(range(self.count), key=lambda i: self.open[i][0])
                filled, pieces = self.open.pop(fullest)
                if (room := self.length - filled) * SLACK > self.length:
                    doc, start, total, ids = piece
                    pieces.append((doc, start, total, ids[: room * ID_BYTES]))
                    piece, size = (doc, start + room, total, ids[room * ID_BYTES :]), size - room
                self._close(pieces)
            self.open.append(best := [0, []])
        best[0] += size
        best[1].append(piece)
        if best[0] == self.length:
            self.open.remove(best)
            self._close(best[1])

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            size = len(ids) // ID_BYTES
            self.done.append((doc, start, size, total, self.next_id, offset, ids))
            offset += size
        self.next_id += 1

    def merge_open(self) -> None:
        filled, pieces = 0, []
        for doc, start, total, ids in (p for _, window in self.open for p in window):
            while ids:
                part = ids[: (self.length - filled) * ID_BYTES]
                pieces.append((doc, start, total, part))
                ids = ids[len(part) :]
                start += len(part) // ID_BYTES
                filled += len(part) // ID_BYTES
                if filled == self.length:
                    self._close(pieces)
                    filled, pieces = 0, []
        if pieces:
            self._close(pieces)
        self.open = []

    def placed(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.done) if self.done else [[] for _ in schema]
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        self.done = []
        return batch
