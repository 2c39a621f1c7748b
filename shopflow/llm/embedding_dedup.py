"""Near-duplicate embeddings, found by searching a pruned neighbour graph built in shards."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components, join_groups
from shopflow.session import ensure_checkpoint_dir

#: Rows from which cluster centres are fitted, and the most centres overall. Every row is indexed.
FIT_ROWS, MAX_CENTRES = 50_000, 4096
#: Vectors compared with all others to judge the search, how many times, and linked ones wanted among them.
AUDIT_ROWS, AUDIT_TIMES, AUDIT_LINKED = 512, 4, 40
#: Members of a group that are compared with one another in a task.
BLOCK_ROWS = 4096
SHARD = ["label", "size", "cell", "part"]


@dataclass(frozen=True)
class GraphSettings:
    """How the graph is built and searched.

    ``shard_rows`` vectors at most go to one building task, ``query_rows`` to one search.
    Each vector belongs to its ``overlap`` nearest clusters and searches ``probes`` of them.
    A node keeps up to ``degree`` neighbours; one is pruned when a kept one is nearer to it by
    the factor ``slack``. A search gives up after ``patience`` steps without a nearer node;
    without patience it compares all.
    """

    shard_rows: int = 1024
    query_rows: int = 16_384
    overlap: int = 2
    probes: int = 4
    degree: int = 24
    slack: float = 1.2
    patience: int | None = 12
    recall: float = 0.98


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.93,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every vector.

    Two vectors are linked when their labels and lengths are equal and their cosine, in
    double precision, is at least ``threshold``. ``n_links`` counts the linked rows,
    ``component_id`` is the smallest id that links lead to, and the row of that id is kept.
    Vectors that are null, zero or hold null or non-finite numbers, and those with a null
    label, have no links. Null ids are never smallest.

    Equal vectors are searched once and counted as often as they occur. The search over the graph
    finds which vectors belong together; within a group all members are then compared, so a
    link counts at both ends. The search is repeated more widely until audited vectors, which
    are compared with all others, have on average ``settings.recall`` of their links; the third
    attempt compares everything. Where too few have links to tell, the second one stands.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    usable = F.coalesce(F.col("label").isNotNull() & _usable(F.col("vector")), F.lit(False))
    kinds = (
        rows.where(usable)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .select(F.xxhash64("label", "vector").alias("node"), "label", F.size("vector").alias("size"), "vector", "first", "copies")
        .checkpoint()
    )
    audited = _audit(kinds, threshold)
    centres, probes = _centres(kinds, settings), settings.probes
    while True:
        roots = connected_components(_search_all(kinds, centres, threshold, settings))
        members = kinds.join(roots.withColumnRenamed("node", "of"), F.col("node") == F.col("of")).drop("of").checkpoint()
        counts = _count_links(members, threshold).checkpoint()
        widest = settings.probes > probes
        if settings.patience is None or _recall(counts, audited, unknown=float(widest)) >= settings.recall:
            break
        settings = replace(settings, probes=MAX_CENTRES if widest else 4 * probes, patience=None if widest else 4 * settings.patience)
    grouped = (
        kinds.join(members.select(F.col("node"), "root"), "node", "left")
        .join(counts, "node", "left")
        .select("label", "vector", "first", F.coalesce("root", "node").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        .checkpoint()
    )
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n")).checkpoint()
    named = join_groups(grouped, firsts, "root", grouped.count())
    component = F.coalesce("component_id", "id")
    return rows.withColumn("usable", usable).join(
        named.select(F.col("label").alias("of"), F.col("vector").alias("like"), "n_links", "component_id"),
        F.col("usable") & (F.col("label") == F.col("of")) & (F.col("vector") == F.col("like")), "left",
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision, scaled first so that squares neither overflow nor vanish."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = np.asarray(column.flatten()).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _audit(kinds: DataFrame, threshold: float) -> dict[int, int]:
    """Links of a bounded number of vectors, each compared with all of its label, where there are any."""
    linked: dict[int, int] = {}
    for time in range(AUDIT_TIMES):
        chosen = kinds.where(F.pmod(F.xxhash64("node", F.lit(2)), F.lit(AUDIT_TIMES)) == time).orderBy(F.xxhash64("node")).limit(AUDIT_ROWS)
        found = _compare_with_all(kinds, chosen.select("node", "label", "size", "vector").toArrow(), threshold)
        linked |= {r.node: r.links for r in found.where("links > 0").collect()}
        if len(linked) >= AUDIT_LINKED:
            break
    return linked


def _compare_with_all(kinds: DataFrame, chosen: pa.Table, threshold: float) -> DataFrame:
    nodes, sizes = chosen["node"].to_numpy(), chosen["size"].to_numpy()
    labels, queries = np.array(chosen["label"].to_pylist()), chosen["vector"]
    sets = [(label, size, np.flatnonzero((labels == label) & (sizes == size))) for label, size in {*zip(labels.tolist(), sizes.tolist())}]
    plan = [(label, size, nodes[at], _matrix(queries.take(pa.array(at)))) for label, size, at in sets]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, size = np.array(batch["label"].to_pylist()), batch["size"].to_numpy()
            for label, width, who, wanted in plan:
                at = np.flatnonzero((own == label) & (size == width))
                if len(at):
                    near = _matrix(batch["vector"].take(pa.array(at))) @ wanted.T >= threshold
                    near &= batch["node"].to_numpy()[at][:, None] != who
                    links = batch["copies"].to_numpy()[at] @ near
                    yield pa.RecordBatch.from_arrays([pa.array(who), pa.array(links.astype(np.int64))], ["node", "links"])

    return kinds.mapInArrow(compare, "node bigint, links bigint").groupBy("node").agg(F.sum("links").alias("links"))


def _recall(counts: DataFrame, audited: dict[int, int], unknown: float) -> float:
    """Share of its links that an audited vector has on average; ``unknown`` where too few have any to tell."""
    if len(audited) < AUDIT_LINKED // 4:
        return unknown
    found = {r.node: r.links for r in counts.where(F.col("node").isin(list(audited))).collect()}
    return float(np.mean([min(found.get(node, 0) / links, 1.0) for node, links in audited.items()]))


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``node, links``: rows linked to each member of a group, all members being compared.

    Small groups share a task; a large one is cut into blocks, and each pair of blocks has its own.
    """
    sizes = members.groupBy("root").agg(F.count("*").alias("n")).withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")).checkpoint()
    tasks = max(1, members.count() // BLOCK_ROWS)
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.col("root"))
    own = F.pmod(F.xxhash64("node", F.lit(4)), "blocks").cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    asks = F.transform(every, lambda b: F.struct(F.col("own").alias("i"), b.alias("j"), F.lit(True).alias("asks")))
    answers = F.transform(every, lambda b: F.struct(b.alias("i"), F.col("own").alias("j"), F.lit(False).alias("asks")))

    def compare(group: pa.Table) -> pa.Table:
        asking = group["asks"].to_numpy()
        roots, nodes, copies, points = group["root"].to_numpy(), group["node"].to_numpy(), group["copies"].to_numpy(), _matrix(group["vector"])
        order = np.lexsort((asking, roots))
        cuts = np.flatnonzero(np.diff(roots[order])) + 1
        found, links = [], []
        for at in np.split(order, cuts):
            there, here = at[~asking[at]], at[asking[at]]
            for part in np.split(here, range(1024, len(here), 1024)):
                near = points[part] @ points[there].T >= threshold
                near &= nodes[part][:, None] != nodes[there]
                found.append(nodes[part])
                links.append(near @ copies[there])
        return pa.table({"node": np.concatenate(found), "links": np.concatenate(links).astype(np.int64)})

    return (
        join_groups(members, sizes, "root", members.count())
        .withColumns({"own": own, "task": task})
        .select("root", "task", "blocks", "node", "vector", "copies", F.inline(F.concat(asks, answers)))
        .groupBy("task", "blocks", "i", "j")
        .applyInArrow(compare, "node bigint, links bigint")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _centres(kinds: DataFrame, settings: GraphSettings) -> dict[tuple, np.ndarray]:
    """Cluster centres of each label too large for one shard, fitted on a bounded sample."""
    large = (
        kinds.groupBy("label", "size").agg(F.count("*").alias("n")).where(F.col("n") * 2 > settings.shard_rows)
        .orderBy(F.desc("n"), "label", "size").limit(MAX_CENTRES)
    ).collect()
    if not large:
        return {}
    total = sum(r.n for r in large)
    sample = kinds.select("label", "size", "vector", "node").orderBy(F.xxhash64("node", F.lit(1))).limit(FIT_ROWS).toArrow()
    own, sizes = np.array(sample["label"].to_pylist()), sample["size"].to_numpy()
    centres = {}
    for label, size, n in large:
        at = np.flatnonzero((own == label) & (sizes == size))
        wanted = -(-n * settings.overlap // settings.shard_rows)
        wanted = int(min(wanted, max(1, MAX_CENTRES * n // total), len(at)))
        if wanted > 1:
            centres[label, size] = _cluster(_matrix(sample["vector"].take(pa.array(at))), wanted)
    return centres


def _cluster(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit centres by spherical k-means."""
    centres = points[np.random.default_rng(0).choice(len(points), count, replace=False)]
    for _ in range(rounds):
        own = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _search_all(kinds: DataFrame, centres: dict, threshold: float, settings: GraphSettings) -> DataFrame:
    """``node, root``: nodes and others that links lead to, as found in each shard."""
    shared = kinds.sparkSession.sparkContext.broadcast(centres)
    probes, overlap = settings.probes, settings.overlap

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [[0]] * batch.num_rows
            own, size = np.array(batch["label"].to_pylist()), batch["size"].to_numpy()
            for (label, width), middle in shared.value.items():
                at = np.flatnonzero((own == label) & (size == width))
                if len(at):
                    order = np.argsort(-(_matrix(batch["vector"].take(pa.array(at))) @ middle.T), axis=1)[:, :probes]
                    for i, row in zip(at, order.tolist()):
                        cells[i] = row
            columns = [*(batch[c] for c in ("node", "label", "size", "vector")), pa.array(cells, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "label", "size", "vector", "cells"])

    label_type = kinds.schema["label"].dataType.simpleString()
    placed = kinds.select("node", "label", "size", "vector").mapInArrow(
        nearest, f"node bigint, label {label_type}, size int, vector array<double>, cells array<int>"
    ).checkpoint()
    everywhere = placed.select("*", F.posexplode("cells").alias("rank", "cell")).drop("cells")
    pieces = lambda rows, most: F.greatest(F.ceil(rows / most), F.lit(1)).cast("int")
    sizes = everywhere.groupBy("label", "size", "cell").agg(
        pieces(F.count_if(F.col("rank") < overlap), settings.shard_rows).alias("parts"),
        pieces(F.count("*"), settings.query_rows).alias("chunks"),
    )
    dealt = everywhere.join(sizes, ["label", "size", "cell"])
    members = dealt.where(F.col("rank") < overlap).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    built = members.select(*SHARD, "node", "vector").groupBy(*SHARD).applyInArrow(
        lambda shard: _build(shard, settings), "node bigint, near array<bigint>"
    )
    # Links run both ways, so that each node can be reached from those that it names.
    links = built.select("node", F.explode("near").alias("near"))
    both = links.select("node", "near", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    start, end = F.when(F.col("back"), F.col("near")), F.when(F.col("back"), F.col("node"))
    graph = both.groupBy(F.coalesce(start, "node").alias("node")).agg(F.collect_set(F.coalesce(end, "near")).alias("near"))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    index = members.join(graph, "node").select(
        *SHARD, each("chunks").alias("chunk"), "node", "vector", "near"
    )
    queries = dealt.withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(1)), "chunks").cast("int")).select(
        "label", "size", "cell", each("parts").alias("part"), "chunk", "node", "vector"
    ).toDF(*(names := [f"{c}_asked" for c in [*SHARD, "chunk"]]), "asked", "target")
    return index.groupBy(*SHARD, "chunk").cogroup(queries.groupBy(*names)).applyInArrow(
        lambda shard, wanted: _search(shard, wanted, threshold, settings), "node bigint, root bigint"
    )


def _build(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    """Each node's neighbours: the nearest ones and some at random, robustly pruned."""
    points, nodes = _matrix(shard["vector"]), shard["node"].to_numpy()
    n, degree = len(points), settings.degree
    random = np.random.default_rng(0)
    near: list[np.ndarray] = []
    for at in range(0, n, 256):
        block = np.arange(at, min(at + 256, n))
        alike = points[block] @ points.T
        alike[np.arange(len(block)), block] = -2
        closest = np.argpartition(-alike, min(2 * degree, n - 1), axis=1)[:, : 2 * degree]
        options = np.concatenate([closest, random.integers(n, size=(len(block), degree))], axis=1)
        far = 1 - np.take_along_axis(alike, options, axis=1)
        order = np.argsort(far, axis=1)
        options, far = np.take_along_axis(options, order, axis=1), np.take_along_axis(far, order, axis=1)
        vectors = points[options]
        between = 1 - vectors @ vectors.transpose(0, 2, 1)
        alive, kept = far < 2.5, np.zeros(options.shape, bool)  # a node is no neighbour of its own
        rows = np.arange(len(block))
        for _ in range(degree):
            pick = alive.argmax(axis=1)
            live = alive[rows, pick]
            kept[rows[live], pick[live]] = True
            alive[rows, pick] = False
            alive &= ~live[:, None] | (settings.slack * between[rows, pick] > far)
        near += [nodes[o[k]] for o, k in zip(options, kept)]
    return pa.table({"node": shard["node"], "near": pa.array(near, pa.list_(pa.int64()))})


def _search(shard: pa.Table, wanted: pa.Table, threshold: float, settings: GraphSettings) -> pa.Table:
    """Join the nodes of this shard that are linked with a query, and the queries with them."""
    empty = pa.table({c: pa.array([], pa.int64()) for c in ("node", "root")})
    if not len(shard) or not len(wanted):
        return empty
    shard = shard.sort_by("node")
    nodes, points = shard["node"].to_numpy(), _matrix(shard["vector"])
    asked, targets = wanted["asked"].to_numpy(), _matrix(wanted["target"])
    near = shard["near"].combine_chunks()
    ends = np.searchsorted(nodes, flat := near.flatten().to_numpy())
    starts = np.repeat(np.arange(len(nodes)), near.value_lengths().to_numpy())
    here = nodes[np.minimum(ends, len(nodes) - 1)] == flat
    ends, starts = ends[here], starts[here]
    first = np.searchsorted(starts, np.arange(len(nodes) + 1))
    medoids = _medoids(points)
    group = np.arange(len(nodes))  # the smallest node known to be joined with each
    entry, linked = np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    for at in range(0, len(asked), 256):
        block = slice(at, at + 256)
        if settings.patience is None:
            inside = targets[block] @ points.T >= threshold
        else:
            inside = _expand(points, ends, first, medoids, nodes, asked[block], targets[block], threshold, settings.patience)
        inside &= nodes[None] != asked[block, None]
        entry[block], linked[block] = inside.argmax(axis=1), inside.any(axis=1)
        for row in inside[linked[block]]:
            joined = np.unique(group[row])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return pa.table({
        "node": np.concatenate([asked[linked], nodes]),
        "root": np.concatenate([nodes[group[entry[linked]]], nodes[group]]),
    })


def _medoids(points: np.ndarray) -> np.ndarray:
    """The points nearest to the centres of some clusters of the shard."""
    centres = _cluster(points, min(len(points), 32), rounds=3)
    return np.unique((centres @ points.T).argmax(axis=1))


def _expand(points, ends, first, medoids, nodes, asked, targets, threshold, patience) -> np.ndarray:
    """Nodes within the threshold of each target, reached over the graph.

    Each target starts from the medoids, and from its own node if that is here. In each step
    it looks at the neighbours of the nearest node not yet left, and of every new node within
    the threshold, so the search widens with the range it finds.
    """
    rows = np.arange(len(targets))
    score = np.full((len(targets), len(points)), -2.0)  # -2: not seen
    left = np.zeros(score.shape, bool)
    score[:, medoids] = targets @ points[medoids].T
    own = np.minimum(np.searchsorted(nodes, asked), len(nodes) - 1)
    here = nodes[own] == asked
    score[rows[here], own[here]] = 1.0
    best, waited = score.max(axis=1), np.zeros(len(targets), int)
    while True:
        open_scores = np.where(left, -2.0, score)
        nearest = open_scores.argmax(axis=1)
        going = (open_scores[rows, nearest] > -2) & (waited < patience)
        leave = open_scores >= threshold
        leave[rows[going], nearest[going]] = True
        q, v = np.nonzero(leave)
        if not len(q):
            return score >= threshold
        left[q, v] = True
        counts = first[v + 1] - first[v]
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        q, v = np.repeat(q, counts), ends[np.repeat(first[v], counts) + offset]
        pair = np.unique((q * len(points) + v)[score[q, v] == -2])
        q, v = np.divmod(pair, len(points))
        score[q, v] = np.einsum("ij,ij->i", targets[q], points[v])
        now = score.max(axis=1)
        waited = np.where(now > best, 0, waited + 1)
        best = now
