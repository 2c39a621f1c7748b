"""What each quality filter removes, alone and after others, in every order of the filters.

Filters never meet in one row. Each keeps a list of the documents that fail it, divided by part
of the corpus and by range of row numbers; merging the sorted lists of a range shows which
documents are in which of them, and sizes of unions and differences are sums over ranges.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby, permutations
from math import factorial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import join_groups
from shopflow.session import ensure_checkpoint_dir

#: Row numbers in a range, which bounds the lists that meet in a task: 2 ** 14.
RANGE_BITS = 14

_CAPITALS = bytes(range(65, 91))
_SYMBOL = re.compile(rb"[#$%&*|]")


def _few_distinct(text: bytes) -> bool:
    words = text.split()
    return 100 * len(set(words)) < 50 * len(words)


#: Each rule tells whether a text, given as UTF-8, fails. Words end at ASCII white space.
TEXT_RULES: dict[str, Callable[[bytes], bool]] = {
    "A": lambda text: len(text.split()) < 200,
    "B": _few_distinct,
    "C": lambda text: 100 * (len(text) - len(text.translate(None, _CAPITALS))) > 2 * len(text.decode("utf-8", "replace")),
    "D": lambda text: _SYMBOL.search(text) is not None,
}


def audit_filters(
    docs: DataFrame,
    marks: DataFrame,
    rules: dict[str, Callable[[bytes], bool]] = TEXT_RULES,
    copies: str = "E",
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """For every part, order of the filters and step: what is kept, removed and lost.

    ``rules`` are filters on texts; ``copies`` names one more that removes documents whose text a
    smaller id has, in any part. ``marks`` holds ``id_col`` and boolean columns ``good`` and ``toxic``.
    Returns ``part, filter_order, step`` (from 1) and, for the step's filter, ``kept`` (after it),
    ``removed``, ``redundant`` (failing, but removed before), ``unique_fails`` (failing nothing
    else), ``good_lost`` and ``toxic_lost`` (marked ones it removes), and ``shapley`` (removed,
    summed over all orders). All orders are listed, so keep the filters few.

    Every row counts, repeated ones too. Null texts and parts count as empty. Null ids rank last,
    so such a row is a copy of any row with an id; it has no marks. Where ``marks`` repeats an id,
    one true value is enough. No documents give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [*rules, copies]
    tests = list(rules.values())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch["text"]]
            fails = [[i for i, fail in enumerate(tests) if fail(t)] for t in texts]
            digests = [sha256(t).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["part"], pa.array(digests, pa.binary()), pa.array(fails, pa.list_(pa.int32()))],
                ["id", "part", "digest", "fails"],
            )

    rows = (
        docs.select(
            F.col(id_col).cast("bigint").alias("id"),
            F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
            F.coalesce(text_col, F.lit("")).cast("binary").alias("text"),
        )
        .mapInArrow(measure, "id bigint, part string, digest binary, fails array<int>")
        .withColumn("number", F.monotonically_increasing_id())
        .checkpoint()
    )
    lists = _postings(rows, marks.withColumnRenamed(id_col, "id"), len(rules))
    cells = _cells(lists, len(names))
    # Documents in no list still count as kept.
    totals = rows.groupBy("part").agg(F.count("*").alias("total"))
    per_part = cells.groupBy("part").agg(F.collect_list(F.struct("cell", "docs", "good", "toxic")).alias("cells"))
    return _report(totals.join(per_part, "part", "left"), names)


def _postings(rows: DataFrame, marks: DataFrame, n_rules: int) -> DataFrame:
    """``part, number, list``: one row for each document in each list; after the filters, good and toxic ones."""
    place = ["part", "number"]
    failing = rows.select(*place, F.explode("fails").alias("list"))
    # Only texts that occur more than once meet the rows again.
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    copied = join_groups(rows, first, "digest", rows.count()).where("id > first OR (id IS NULL AND first IS NOT NULL)")
    kinds = F.filter(F.array(F.when(F.col("good"), n_rules + 1), F.when(F.col("toxic"), n_rules + 2)), lambda k: k.isNotNull())
    marked = marks.groupBy("id").agg(F.bool_or("good").alias("good"), F.bool_or("toxic").alias("toxic"))
    return failing.union(copied.select(*place, F.lit(n_rules))).union(
        rows.join(marked, "id").select(*place, F.explode(kinds))
    )


def _cells(lists: DataFrame, n: int) -> DataFrame:
    """Documents per part and set of failed filters (``cell``, a bit for each), with those marked good and toxic."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (row for b in batches for row in zip(b["part"].to_pylist(), b["range"].to_pylist(), b["list"].to_pylist(), b["number"].to_pylist()))
        for part, ranges in groupby(entries, itemgetter(0)):
            found: Counter[int] = Counter()
            for _, members in groupby(ranges, itemgetter(1)):
                postings: list[list[int]] = [[] for _ in range(n + 2)]
                for _, _, which, number in members:
                    postings[which].append(number)
                found += memberships(postings)
            cells = {c % 2**n for c in found} - {0}
            rows = [(part, c, *(sum(found[c + (m << n)] for m in ms) for ms in (range(4), (1, 3), (2, 3)))) for c in cells]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows)], ["part", "cell", "docs", "good", "toxic"]
                )

    divided = lists.withColumn("range", F.shiftright("number", RANGE_BITS))
    return (
        divided.repartition("part", "range")
        .sortWithinPartitions("part", "range", "list", "number")
        .select("part", "range", "list", "number")
        .mapInArrow(merge, "part string, cell bigint, docs bigint, good bigint, toxic bigint")
        .groupBy("part", "cell")
        .agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])
    )


def memberships(postings: list[list[int]]) -> Counter[int]:
    """How many numbers lie in exactly which of the sorted lists: counts by a bit for each list.

    The list with the smallest number is passed over up to the next list's number in growing
    leaps, so long runs in one list cost little.
    """
    found: Counter[int] = Counter()
    at = [0] * len(postings)
    heads = {i: p[0] for i, p in enumerate(postings) if p}
    while heads:
        low = min(heads.values())
        holders = [i for i, head in heads.items() if head == low]
        if len(holders) == 1:
            i = holders[0]
            limit = min((head for k, head in heads.items() if k != i), default=None)
            end = len(postings[i]) if limit is None else _leap(postings[i], at[i], limit)
        else:
            end = None
        found[sum(1 << i for i in holders)] += 1 if end is None else end - at[holders[0]]
        for i in holders:
            at[i] = at[i] + 1 if end is None else end
            if at[i] == len(postings[i]):
                del heads[i]
            else:
                heads[i] = postings[i][at[i]]
    return found


def _leap(numbers: list[int], start: int, limit: int) -> int:
    """Place of the first number from ``start`` on that is not below ``limit``."""
    step = 1
    while start + step < len(numbers) and numbers[start + step] < limit:
        step *= 2
    return bisect_left(numbers, limit, start + step // 2, min(start + step, len(numbers)))


def _report(parts: DataFrame, names: list[str]) -> DataFrame:
    """All orders and steps of each part, from its few cells."""
    steps = [
        ("".join(order), k + 1, 1 << names.index(order[k]), sum(1 << names.index(f) for f in order[:k]))
        for order in permutations(names)
        for k in range(len(names))
    ]
    listed = F.arrays_zip(*[F.lit(list(c)).alias(n) for n, c in zip(("filter_order", "step", "own", "before"), zip(*steps))])
    own, before = F.col("s.own"), F.col("s.before")

    def total(column: str, where: Callable[[Column], Column], weight: Callable[[Column], Column] = lambda c: F.lit(1)) -> Column:
        chosen = F.filter(F.coalesce("cells", F.array().cast("array<struct<cell:bigint,docs:bigint,good:bigint,toxic:bigint>>")), lambda c: where(c["cell"]))
        return F.aggregate(chosen, F.lit(0).cast("bigint"), lambda sum_, c: sum_ + c[column] * weight(c["cell"]))

    fails = lambda c: c.bitwiseAND(own) != 0
    earlier = lambda c: c.bitwiseAND(before) != 0
    orders = factorial(len(names))
    # Of the filters that a document fails, each comes first in equally many orders.
    share = lambda c: (F.lit(orders) / F.bit_count(c)).cast("bigint")
    return parts.select("part", "total", "cells", F.explode(listed).alias("s")).select(
        "part",
        "s.filter_order",
        "s.step",
        (F.col("total") - total("docs", lambda c: fails(c) | earlier(c))).alias("kept"),
        total("docs", lambda c: fails(c) & ~earlier(c)).alias("removed"),
        total("docs", lambda c: fails(c) & earlier(c)).alias("redundant"),
        total("docs", lambda c: c == own).alias("unique_fails"),
        total("good", lambda c: fails(c) & ~earlier(c)).alias("good_lost"),
        total("toxic", lambda c: fails(c) & ~earlier(c)).alias("toxic_lost"),
        total("docs", fails, share).alias("shapley"),
    )
