"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component, as ``node, root``.

    ``links`` has two bigint columns, in any direction and with repeats; self-links and
    links with a null end are ignored, so nodes without another link are not returned.

    Alternates two steps until the links form stars around the smallest nodes: every node
    hands its larger neighbours, then its smaller ones, to its smallest neighbour. The number
    of rounds grows with the logarithm of the longest path. Smallest neighbours are found by
    a partially aggregated ``min``, so a node with very many links stays spread over tasks.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    stars = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        stars.select("low", "low").distinct()
    )


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours now hang on the smallest of the node and its neighbours."""
    ends = links.union(links.select("low", "high")).toDF("node", "other")
    least = ends.groupBy("node").agg(F.min("other").alias("least"))
    return (
        ends.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours now hang on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = F.explode(F.array("high", "low")).alias("high")
    return links.join(least, "high").select(moved, F.col("least").alias("low")).where("high != low").distinct()


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with the one row that ``groups`` has for each ``key``, however many rows share it.

    ``groups.n`` is the number of rows of each key. Keys of more than a thousandth of the ``total``,
    fewer than a thousand, are broadcast, so their rows stay spread over tasks; the rest shuffles.
    ``groups`` is read several times. Returns all columns but ``n``.
    """
    common = F.col("n") * 1000 > total
    many, few = F.broadcast(groups.where(common)), groups.where(~common)
    rest = rows.join(many.select(key), key, "left_anti").join(few, key)
    return rows.join(many, key).unionByName(rest).drop("n")
