"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from shopflow.llm.bpe import text_rows
from shopflow.llm.components import connected_components, join_groups
from shopflow.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
#: Fingerprints from which candidate counts are estimated. They steer the cost, never the result.
SAMPLE_ROWS = 4096
#: Bits up to which two fingerprints of the sample count as one group's.
ALIKE = 20
#: Cost of comparing a pair of fingerprints, in rows written for the search.
PAIR_COST = 4.0
#: Members of a key that each one is compared with before components are formed.
NEXT = 4


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id_col, fingerprint``: a bit is 1 where it is set in over half the shingles' XXH64 hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; shingles are
    ``shingle_words`` words joined by spaces, repeats included. A shorter text is one shingle;
    null, empty and blank texts have fingerprint zero.
    """
    schema = pa.schema([(id_col, pa.int64()), ("fingerprint", pa.int64())])

    def fingerprint(text: bytes) -> int:
        joined = b" ".join(text.lower().split())
        if not joined:
            return 0
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts = [0, *(gaps + 1).tolist()]
        ends = [*gaps.tolist(), len(joined)][shingle_words - 1 :] or [len(joined)]
        view = memoryview(joined)
        hashes = np.array([xxh64_intdigest(view[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
        counts = np.zeros(BITS, np.int64)
        for at in range(0, len(hashes), 4096):
            part = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
            counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py()) for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, pa.int64())], schema=schema)

    return text_rows(docs, id_col, text_col).mapInArrow(run, f"`{id_col}` bigint, fingerprint bigint")


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """``id_col, fingerprint, component_id``: groups of documents linked by near fingerprints.

    Two documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id that links lead to, the document's own included.
    ``fingerprint`` is 16 hexadecimal digits. Documents with a null id link as others do, but
    never name a group unless all its ids are null. Repeated rows come back as often.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    values = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"), F.count("*").alias("copies")).checkpoint()
    roots = connected_components(near_links(values.select("fingerprint"), max_distance))
    grouped = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", "copies", F.coalesce("root", "fingerprint").alias("root")
    ).checkpoint()
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n")).checkpoint()
    names = join_groups(grouped, named, "root", grouped.count()).select(
        "fingerprint", "component_id", F.col("copies").alias("n")
    ).checkpoint()
    return join_groups(prints, names, "fingerprint", prints.count()).select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_links(values: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_distance`` bits, directly or in steps.

    ``values`` has one bigint column of distinct fingerprints. Two of them that are near must
    agree, but for the bits its threshold allows, in one of the parts that ``plan_search``
    makes. Masking those bits too gives both the same key. Rather than pairing all members
    of a key, which grows with the square of a group of near copies, each is compared with the
    key's smallest one and with the next few in an order that differs from mask to mask. What
    these links leave apart is compared next, and only where two members of a key are still in
    different components.
    """
    nodes = values.toDF("value")
    bits = F.posexplode(F.array(*[F.lit(m) for m in plan_search(nodes, max_distance)])).alias("mask", "bits")
    keyed = nodes.select("*", bits).select("mask", F.col("value").bitwiseAND(F.col("bits")).alias("key"), "value")
    shared = keyed.groupBy("mask", "key").agg(F.min("value").alias("least"), F.count("*").alias("n")).where("n > 1")
    near = (F.col("value") != F.col("least")) & (_distance(F.col("value"), F.col("least")) <= max_distance)
    # Most keys have one member, or two that are not near; all that follows reads only the others.
    crowded = keyed.join(shared, ["mask", "key"]).where((F.col("n") > 2) | near).checkpoint()
    first = (
        crowded.where(near)
        .select("value", "least")
        .union(_neighbours(crowded.where("n > 2"), max_distance))
        .distinct()
        .checkpoint()
    )
    # Members of smaller keys have all met one another.
    return first.union(_apart(crowded.where(F.col("n") > NEXT + 1), first, max_distance)).toDF("a", "b")


def _neighbours(crowded: DataFrame, max_distance: int) -> DataFrame:
    """Near pairs among each member of a key and the ``NEXT`` ones after it.

    The order is that of the fingerprints with their bits rotated, by another number for each mask:
    two that differ in few bits stand side by side wherever those bits come last. A near pair is
    left out where one that stands between them is near to both: its own pairs link them.
    """

    def unlinked(other: Column, place: Column) -> Column:
        between = F.exists(
            F.slice("others", F.lit(1), place),
            lambda one: (_distance(F.col("value"), one) <= max_distance) & (_distance(one, other) <= max_distance),
        )
        return (_distance(F.col("value"), other) <= max_distance) & ~between

    turned = F.expr("shiftleft(value, mask * 13 % 64) | shiftrightunsigned(value, 64 - mask * 13 % 64)")
    following = Window.partitionBy("mask", "key").orderBy(turned).rowsBetween(1, NEXT)
    return crowded.select("value", F.collect_list("value").over(following).alias("others")).select(
        "value", F.explode(F.filter("others", unlinked)).alias("other")
    )


def _apart(crowded: DataFrame, links: DataFrame, max_distance: int) -> DataFrame:
    """Near pairs with a common key that ``links`` leave in different components.

    Members of a key outside its main component, the one that is largest overall, meet all
    others; the members of the main one need not be compared among themselves.
    """
    roots = connected_components(links)
    sizes = roots.groupBy("root").count()
    placed = crowded.join(roots.join(sizes, "root"), F.col("value") == F.col("node"), "left").select(
        "mask", "key", "value", F.coalesce("root", "value").alias("root"), F.coalesce("count", F.lit(1)).alias("size")
    ).checkpoint()
    split = (
        placed.groupBy("mask", "key")
        .agg(F.min("root").alias("one"), F.max("root").alias("other"), F.max(F.struct("size", "root")).alias("main"))
        .where("one != other")
        .select("mask", "key", F.col("main.root").alias("main"))
    )
    minor = placed.join(split, ["mask", "key"]).where("root != main").select(
        "mask", "key", F.col("value").alias("a"), F.col("root").alias("own")
    )
    return (
        placed.join(minor, ["mask", "key"])
        .where((F.col("own") != F.col("root")) & (_distance(F.col("a"), F.col("value")) <= max_distance))
        .select("a", "value")
        .distinct()
    )


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def plan_search(values: DataFrame, max_distance: int) -> list[int]:
    """Bit masks such that any two near fingerprints agree under at least one of them.

    Bits that tend to be set together form one part. Parts get thresholds that sum to
    ``max_distance - parts + 1``, -1 leaving a part out: were two near fingerprints further
    apart than its threshold in every part, they would differ in more than ``max_distance``
    bits. Dynamic programming finds the cheapest thresholds, by candidate pairs estimated
    from a sample; the number of parts is the one of least cost.
    """
    column = values.columns[0]
    total = values.count()
    rows = values.orderBy(F.xxhash64(column)).limit(SAMPLE_ROWS).collect()
    sample = np.array([r[0] for r in rows], np.int64).view(np.uint64)
    plans = []
    for count in range(1, max_distance + 2):
        parts = _correlated_parts(sample, count)
        plans.append(_thresholds(parts, sample, total, max_distance))
    chosen = min(plans, key=lambda plan: plan[0])[1]
    masks = [m for bits, allowed in chosen for m in _masks(bits, allowed)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _masks(bits: list[int], allowed: int) -> list[int]:
    """The part's bits without each choice of ``allowed`` bits; none for a part left out."""
    whole = sum(1 << b for b in bits)
    return [whole - sum(1 << b for b in out) for out in combinations(bits, allowed)] if allowed >= 0 else []


def _correlated_parts(sample: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits into ``count`` parts of even width, each grown from the most correlated free bit."""
    spread = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = spread.astype(float) - spread.mean(axis=0) if len(sample) else np.zeros((1, BITS))
    scale = np.sqrt((centred**2).sum(axis=0))
    related = np.abs(centred.T @ centred) / np.maximum(np.outer(scale, scale), 1e-12)
    free, parts = list(range(BITS)), []
    for k in range(count):
        width = len(free) // (count - k)
        part = [max(free, key=lambda b: related[b, free].sum())]
        free.remove(part[0])
        while len(part) < width:
            part.append(max(free, key=lambda b: related[b, part].sum()))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def _thresholds(parts: list[list[int]], sample: np.ndarray, total: int, max_distance: int) -> tuple[float, list]:
    """Least cost and the parts with their thresholds."""
    pairs = total * (total - 1) / 2
    best: dict[int, tuple[float, list]] = {0: (0.0, [])}  # by the sum of thresholds, each plus one
    for bits in parts:
        costs = [0.0, *(_cost(bits, t, sample, total, pairs) for t in range(max_distance + 1))]
        grown: dict[int, tuple[float, list]] = {}
        for spent, (cost, chosen) in best.items():
            for step, more in enumerate(costs[: max_distance + 2 - spent]):
                option = (cost + more, [*chosen, (bits, step - 1)])
                if spent + step not in grown or option[0] < grown[spent + step][0]:
                    grown[spent + step] = option
        best = grown
    return best[max_distance + 1]


def _cost(bits: list[int], allowed: int, sample: np.ndarray, total: int, pairs: float) -> float:
    """Rows written and weighted candidate pairs of one part at one threshold."""
    width = len(bits)
    if allowed >= width or comb(width, allowed) > 1000:
        return float("inf")
    at_random = np.array([comb(width, d) / 2.0**width for d in range(allowed + 1)])
    part = sample & np.uint64(sum(1 << b for b in bits))
    half = len(part) // 2
    seen = np.zeros(allowed + 1)
    for shift in range(1, min(half, 64)):
        apart = np.bitwise_count(part[: len(part) - shift] ^ part[shift:])
        # Members of a group of near copies meet by way of a few of them, not in pairs.
        strangers = np.bitwise_count(sample[: len(sample) - shift] ^ sample[shift:]) > ALIKE
        seen += np.bincount(apart[strangers], minlength=width + 1)[: allowed + 1] / len(apart) / min(half, 64)
    keys = np.array([comb(width - d, allowed - d) for d in range(allowed + 1)])
    return total * comb(width, allowed) + PAIR_COST * pairs * float((np.maximum(seen, at_random) * keys).sum())
