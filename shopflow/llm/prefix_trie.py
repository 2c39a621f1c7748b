"""The trie of conversations that begin with the same turns, with figures for every node.

Conversations are sorted by their turns and dealt to shards at sampled splitters. A node whose
conversations lie in more than one shard is a beginning of a splitter's turns, so all such
nodes are known beforehand: they form the skeleton, a small trie that every shard gets. Shards
finish all other nodes alone, and the skeleton's figures are summed from parts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import ensure_checkpoint_dir

#: Bytes of a turn's digest.
WIDTH = 32
#: Conversations a shard should hold at most, as long as the skeleton's bound allows.
SHARD_ROWS = 100_000
#: Bytes that all splitters may take: this bounds what the driver gets and sends.
SKELETON_BYTES = 8 * 2**20
#: Sampled conversations for each splitter.
SAMPLES = 32
#: Ids in one part of a skeleton node's list.
ENDS = 8192

NODE, PART, IDS = 0, 1, 2
#: A finished node (with its parent if that is in the skeleton), a part of a skeleton node, or ids ending there.
_WALKED = (
    "kind int, skeleton bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends string, chars bigint, place array<bigint>"
)


def turn_paths(
    conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conv_id, turns``: each conversation's turns as an array of ``digest, chars``.

    Turns stand in order of ``turn_col``, null first, equal ones by role and text. Null roles and
    texts count as empty, repeated rows are repeated turns, and rows without an id are left out.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    ordered = F.array_sort(F.collect_list(F.struct(F.col(turn_col).alias("at"), role.alias("role"), text.alias("text"))))
    # The role's length keeps role and text apart.
    digest = lambda t: F.unhex(F.sha2(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256))
    return (
        conversations.where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).cast("bigint").alias("conv_id"))
        .agg(F.transform(ordered, lambda t: F.struct(digest(t).alias("digest"), F.length(t["text"]).cast("bigint").alias("chars"))).alias("turns"))
    )


def prefix_trie(paths: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``paths`` (:func:`turn_paths`).

    Returns ``conv_id`` (smallest conversation with this beginning), ``depth`` (its turns, 0 for the
    root), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    below it, itself included, that have no children), ``saved_tokens`` (characters not stored again
    below the parent, when each node keeps its last turn once) and ``ends_sha256`` (digest of the
    ids of conversations that end here, ascending, joined by commas). Conversations without turns
    end at the root; null turns count as none; without conversations there are no nodes. Ids must
    be unique. A conversation is held as one row of 40 bytes a turn.
    """
    spark = paths.sparkSession
    ensure_checkpoint_dir(spark)
    turns = F.coalesce("turns", F.array().cast("array<struct<digest:binary,chars:bigint>>"))
    keyed = paths.select(
        "conv_id",
        F.array_join(F.transform(turns, lambda t: F.hex(t["digest"])), "").alias("path"),
        F.transform(turns, lambda t: t["chars"]).alias("chars"),
    ).select("conv_id", F.unhex("path").alias("path"), "chars").checkpoint()
    splitters = _splitters(keyed, shard_rows)
    skeleton = Skeleton.of(splitters)
    shared = spark.sparkContext.broadcast((splitters, skeleton))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, _ = shared.value
        for batch in batches:
            places = [bisect_right(cuts, key) for key in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), *batch.columns], ["shard", *batch.schema.names])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        yield from _batches(_walk(rows, shared.value[1].index))

    walked = (
        keyed.mapInArrow(deal, "shard int, conv_id bigint, path binary, chars array<bigint>")
        .repartitionById(len(splitters) + 1, F.col("shard"))
        .sortWithinPartitions("shard", "path", "conv_id")
        .mapInArrow(walk, _WALKED)
        .checkpoint()
    )
    top = _finish_skeleton(walked, skeleton)
    parents = top.select(F.col("skeleton"), F.col("conv_id").alias("least"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rest = (
        walked.where(F.col("kind") == NODE)
        .join(F.broadcast(parents), "skeleton", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "least"))
        .withColumnRenamed("ends", "ends_sha256")
    )
    return rest.select(*columns).unionByName(top.select(*columns))


def _splitters(keyed: DataFrame, shard_rows: int) -> list[tuple[bytes, int]]:
    """Sorted ``(path, conv_id)`` at which shards begin; ids divide conversations that are all alike."""
    total, longest = keyed.agg(F.count("*"), F.max(F.octet_length("path"))).first()
    if not total:
        return []
    wanted = max(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_rows))
    count = min(wanted, max(1, SKELETON_BYTES // (SAMPLES * max(longest, WIDTH))))
    # Any sample gives the same result; this one does not depend on how the rows are stored.
    order = F.xxhash64("conv_id")
    share = min(1.0, 2 * count * SAMPLES / total)
    sampled = keyed.where(F.pmod(order, F.lit(2**40)) < int(share * 2**40)).select("path", "conv_id")
    rows = sorted((bytes(r.path), r.conv_id) for r in sampled.orderBy(order).limit(count * SAMPLES).collect())
    return [rows[i * len(rows) // count] for i in range(1, count) if rows] if len(rows) >= count else rows


@dataclass(frozen=True)
class Skeleton:
    """All beginnings of the splitters' turns, in sorted order: a node's descendants follow it."""

    index: dict[bytes, int]
    depth: np.ndarray
    parent: np.ndarray
    last: np.ndarray  # number of the last descendant

    @classmethod
    def of(cls, splitters: list[tuple[bytes, int]]) -> Skeleton:
        starts = {path[:end] for path, _ in splitters for end in range(0, len(path) + 1, WIDTH)} | {b""}
        index = {path: i for i, path in enumerate(sorted(starts))}
        parent = np.array([index[p[:-WIDTH]] if p else -1 for p in index])
        last = np.arange(len(index))
        for i in range(len(index) - 1, 0, -1):
            last[parent[i]] = max(last[parent[i]], last[i])
        return cls(index, np.array([len(p) // WIDTH for p in index]), parent, last)


@dataclass(slots=True)
class _Node:
    """A node that the walk is in, with what its closed children add up to."""

    skeleton: int | None
    depth: int
    chars: int
    ended: object = field(default_factory=sha256)
    ids: list[int] = field(default_factory=list)
    any_ended: bool = False
    least: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    waiting: list[list] = field(default_factory=list)


def _walk(rows: Iterator[tuple], index: dict[bytes, int]) -> Iterator[list]:
    """Visit sorted conversations; give a row for each node once all below it is known."""
    stack: list[_Node] = []
    current, before, part = None, b"", 0

    def close() -> Iterator[list]:
        node = stack.pop()
        if node.skeleton is not None:
            if node.ids:
                yield _ids(node, current, part)
            yield [PART, node.skeleton, node.least, node.depth, None, node.convs, node.children, node.leaves, node.saved, None, node.chars, None]
        else:
            node.leaves += not node.children
            node.saved += (node.convs - 1) * node.chars
            for child in node.waiting:
                child[4] = node.least
                yield child
            row = [NODE, None, node.least, node.depth, None, node.convs, node.children, node.leaves, node.saved, node.ended.hexdigest(), None, None]
        if stack:
            above = stack[-1]
            above.convs += node.convs
            above.leaves += node.leaves
            above.saved += node.saved
            above.least = node.least if above.least is None else min(above.least, node.least)
            above.children += node.skeleton is None
            if node.skeleton is None and above.skeleton is None:
                above.waiting.append(row)
            elif node.skeleton is None:
                row[1] = above.skeleton
                yield row

    for shard, conv_id, path, chars in rows:
        if shard != current:
            while stack:
                yield from close()
            current, before, part = shard, b"", 0
            stack.append(_Node(index[b""], 0, 0))
        shared = 0
        while shared < min(len(path), len(before)) and path[shared : shared + WIDTH] == before[shared : shared + WIDTH]:
            shared += WIDTH
        while len(stack) > shared // WIDTH + 1:
            yield from close()
        for depth in range(len(stack), len(chars) + 1):
            # Below a node outside the skeleton there is none of it.
            known = index.get(path[: depth * WIDTH]) if stack[-1].skeleton is not None else None
            stack.append(_Node(known, depth, chars[depth - 1]))
        node, before = stack[-1], path
        node.convs += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        if node.skeleton is None:
            node.ended.update(b",%d" % conv_id if node.any_ended else b"%d" % conv_id)
            node.any_ended = True
        else:
            node.ids.append(conv_id)
            if len(node.ids) == ENDS:
                yield _ids(node, current, part)
                node.ids, part = [], part + 1
    while stack:
        yield from close()


def _ids(node: _Node, shard: int, part: int) -> list:
    return [IDS, node.skeleton, *[None] * 7, ",".join(map(str, node.ids)), None, [shard, part]]


def _batches(rows: Iterator[list], size: int = 8192) -> Iterator[pa.RecordBatch]:
    types = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64())}
    schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in _WALKED.split(", ")])
    held: list[list] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _finish_skeleton(walked: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Sum the parts of each skeleton node; their number is bounded with the skeleton."""
    spark = walked.sparkSession
    sums = walked.where(F.col("kind") == PART).groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("chars").alias("chars"),
    ).toArrow().sort_by("skeleton")
    schema = (
        "skeleton bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_tokens bigint"
    )
    if not sums.num_rows:
        top = spark.createDataFrame([], schema)
    else:
        part = {name: sums[name].to_numpy() for name in sums.column_names}
        inner = np.bincount(skeleton.parent[1:], minlength=len(skeleton.parent))
        children = part["n_children"] + inner

        def below(own: np.ndarray) -> np.ndarray:
            running = np.concatenate([[0], np.cumsum(own)])
            return running[skeleton.last + 1] - running[:-1]

        leaves = part["n_leaves"] + below(children == 0)
        saved = part["saved_tokens"] + below((part["n_convs"] - 1) * part["chars"])
        parents = [None, *part["conv_id"][skeleton.parent[1:]].tolist()]
        columns = [part["skeleton"], part["conv_id"], skeleton.depth, parents, part["n_convs"], children, leaves, saved]
        names = [c.split()[0] for c in schema.split(", ")]
        top = spark.createDataFrame(pa.table([pa.array(c, pa.int64()) for c in columns], names=names))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ended = None, None
        for batch in batches:
            for number, ids in zip(batch["skeleton"].to_pylist(), batch["ends"].to_pylist()):
                if number != node:
                    if ended:
                        yield pa.RecordBatch.from_pydict({"skeleton": [node], "ends_sha256": [ended.hexdigest()]})
                    node, ended = number, sha256(ids.encode())
                else:
                    ended.update(b"," + ids.encode())
        if ended:
            yield pa.RecordBatch.from_pydict({"skeleton": [node], "ends_sha256": [ended.hexdigest()]})

    # A digest is taken in order, so one task passes over the ids of a node, part by part.
    ends = (
        walked.where(F.col("kind") == IDS).select("skeleton", "place", "ends").repartition("skeleton")
        .sortWithinPartitions("skeleton", "place").mapInArrow(digest, "skeleton bigint, ends_sha256 string")
    )
    return top.join(ends, "skeleton", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())))
