"""Document quality by ordinal regression on graded ratings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bpe import text_rows
from shopflow.session import ensure_checkpoint_dir

BUCKETS = 2**20
#: Letters of the shortest and the longest beginning of a word that is a feature.
BEGINNING = 4, 9
#: Characters whose share in a text is a feature: capitals, digits, white space and each ASCII mark.
_CLASS = np.zeros(256, np.int64)
_CLASS[33:127] = np.arange(33, 127)
_CLASS[48:58] = 1
_CLASS[65:91] = 2
_CLASS[97:123] = 0
_CLASS[[9, 10, 11, 12, 13]] = 3
_CLASS[32] = 4

#: Bytes as they stand in words: A-Z in lower case, digits and marks as spaces.
_WORD_BYTES = bytes(ord(" ") if 33 <= b < 65 or 90 < b < 97 or 122 < b < 127 else b for b in bytes(range(256)).lower())


def features(text: bytes) -> np.ndarray:
    """Hashed features of a whole text, each at most once: its words, their beginnings, and the shape of the text.

    Beginnings join the forms of a word that takes many endings, each of them rare.
    The shape is the share of capitals, digits, breaks and every mark, and how often words
    recur and follow themselves, each as a power of two.
    """
    words = text.translate(_WORD_BYTES).split()
    distinct = set(words)
    found = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % (BUCKETS - 8192)
    if not words:
        return np.array([BUCKETS - 1])
    shares = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=127) / len(text)
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    shares[0], shares[5], shares[6] = 0, repeats / len(words), len(distinct) / len(words)
    present = np.flatnonzero(shares)
    levels = np.clip(np.rint(-2 * np.log2(shares[present])), 0, 63).astype(np.int64)
    return np.unique(np.concatenate([found, _beginnings(text), BUCKETS - 8192 + present * 64 + levels]))


def _beginnings(text: bytes) -> np.ndarray:
    """Hashes of the first letters of each word, for every length in ``BEGINNING``."""
    shortest, longest = BEGINNING
    letters = np.frombuffer(text.translate(_WORD_BYTES).decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    letters = np.concatenate([[32], letters, np.full(longest, 32)]).astype(np.uint64)
    inside = letters > 32
    at = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    hashes, found = np.zeros(len(at), np.uint64), []
    for length in range(1, longest + 1):
        going = inside[at]
        at, hashes = at[going], hashes[going]
        hashes = (hashes + letters[at]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        at = at + 1
        if length >= shortest:
            found.append(hashes)
    return (np.concatenate(found) % np.uint64(BUCKETS - 8192)).astype(np.int64)


@dataclass(frozen=True)
class OrdinalModel:
    """One weight for each chosen feature, and for each grade from 1 on the score at which it begins."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def dense(self) -> np.ndarray:
        weights = np.zeros(BUCKETS)
        weights[self.buckets] = self.weights
        return weights

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on or a higher one, one column per grade; it never rises."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - scores[:, None], -50, 50)))


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    max_rows: int = 20_000,
) -> OrdinalModel:
    """Fit grades 0, 1, ... of rated documents; ``ratings`` holds ``id_col`` and ``grade_col``.

    At most ``max_rows`` rated documents are used, those whose ids have the smallest hashes. Of a
    repeated rating the lowest grade counts, of a repeated document the first text in order;
    rows without a grade or a document are left out. Tasks count the features by grade and choose
    the telling ones; only these go to the driver. With fewer than two different grades the
    model has no weights and gives every text the highest grade seen.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (
        ratings.where(F.col(id_col).isNotNull() & F.col(grade_col).isNotNull())
        .groupBy(F.col(id_col).cast("bigint").alias("rated"))
        .agg(F.min(grade_col).cast("int").alias("grade"))
        .orderBy(F.xxhash64("rated"), "rated")
        .limit(max_rows)
    )
    texts = text_rows(docs, id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("rated"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).astype("<i4") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch["grade"]], ["found", "grade"])

    rows = (
        texts.groupBy("rated").agg(F.min(F.struct("text", "grade")).alias("r")).select("r.*")
        .mapInArrow(extract, "found array<int>, grade int").checkpoint()
    )
    sizes = {r.grade: r.n for r in rows.groupBy("grade").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        steps = max([*sizes, 0])
        return OrdinalModel(np.zeros(0, np.int64), np.zeros(0), np.full(steps, -50.0))
    by_grade = np.array([sizes.get(g, 0) for g in range(max(sizes) + 1)])
    buckets = _telling(rows, by_grade)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(BUCKETS, -1, np.int32)
        place[buckets] = np.arange(len(buckets))
        for batch in batches:
            used = [p[p >= 0] for p in (place[f.values.to_numpy()] for f in batch["found"])]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.list_(pa.int32())), batch["grade"]], ["found", "grade"])

    kept = rows.mapInArrow(keep, "found array<int>, grade int").toArrow().combine_chunks()
    lists = kept["found"].combine_chunks()
    sizes_of_rows = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(lists), dtype=np.int32), sizes_of_rows)
    weights, thresholds = _fit(lists.flatten().to_numpy(), row, kept["grade"].to_numpy(), len(buckets))
    return OrdinalModel(buckets, weights, thresholds)


def _telling(rows: DataFrame, by_grade: np.ndarray) -> np.ndarray:
    """Features whose presence goes with reaching some grade: 4 standard deviations off, in 5 texts at least."""
    names = [f"h{g}" for g in range(len(by_grade))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros((len(by_grade), BUCKETS), np.int32)
        for batch in batches:
            for found, grade in zip(batch["found"], batch["grade"].to_pylist()):
                hits[grade, found.values.to_numpy()] += 1
        seen = np.flatnonzero(hits.any(axis=0))
        for start in range(0, len(seen), 65536):
            part = seen[start : start + 65536]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in (part, *hits[:, part])], ["bucket", *names])

    # Few tasks, so that each feature gives few rows; the rated texts are limited in number.
    counts = (
        rows.coalesce(8).mapInArrow(count, ", ".join(f"{c} int" for c in ["bucket", *names]))
        .groupBy("bucket").agg(*[F.sum(h).alias(h) for h in names])
    )
    frequency = sum((F.col(h) for h in names), F.lit(0))
    telling = F.lit(False)
    for grade in range(1, len(by_grade)):
        share = float(by_grade[grade:].sum() / by_grade.sum())
        surplus = F.abs(sum((F.col(h) for h in names[grade:]), F.lit(0)) - frequency * share)
        telling = telling | (surplus > 4 * F.sqrt(frequency * share * (1 - share) + 1))
    return np.sort(counts.where(telling & (frequency >= 5)).select("bucket").toArrow()["bucket"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_grade: int = 2,
    least_probability: float = 0.6,
) -> DataFrame:
    """``id_col, expected_grade, tail_probability, accepted`` for every document.

    ``tail_probability`` is the probability of ``least_grade`` or better, and a document is
    accepted from ``least_probability`` on. Null texts count as empty. Rows keep their
    number: repeated ids and null ids are scored as they come.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([
        (id_col, pa.int64()), ("expected_grade", pa.float64()), ("tail_probability", pa.float64()),
        ("accepted", pa.bool_()),
    ])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.dense()
        for batch in batches:
            tails = shared.value.tails(np.array([weights[features(t.as_py())].sum() for t in batch[1]]))
            tail = tails[:, least_grade - 1] if tails.shape[1] >= least_grade else np.ones(len(scores))
            columns = [tails.sum(axis=1), tail, tail >= least_probability]
            yield pa.RecordBatch.from_arrays([batch[0], *map(pa.array, columns)], schema=schema)

    columns = f"`{id_col}` bigint, expected_grade double, tail_probability double, accepted boolean"
    return text_rows(docs, id_col, text_col).mapInArrow(score, columns)


def _fit(feature: np.ndarray, row: np.ndarray, grades: np.ndarray, k: int, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and rising thresholds of regularised maximum likelihood.

    A text has grade g if its score lies between the thresholds of g and g + 1, up to logistic noise.
    """
    n, steps = len(grades), int(grades.max())
    logistic = lambda x: 1 / (1 + np.exp(np.clip(-x, -50, 50)))

    def thresholds(v: np.ndarray) -> np.ndarray:
        return np.cumsum([v[k], *np.exp(v[k + 1 :])])

    def loss(v: np.ndarray) -> tuple[float, np.ndarray]:
        bounds = np.array([-1e9, *thresholds(v), 1e9])
        scores = np.bincount(row, v[feature], minlength=n)
        above, below = logistic(scores - bounds[grades]), logistic(scores - bounds[grades + 1])
        chance = np.maximum(above - below, 1e-12)
        slope = (above + below - 1) / n
        of_weights = np.bincount(feature, slope[row], minlength=k) + penalty * v[:k]
        at = np.bincount(grades, above * (1 - above) / chance, minlength=steps + 2)
        at[1:] -= np.bincount(grades, below * (1 - below) / chance, minlength=steps + 1)
        # Each threshold is the first one plus all gaps up to it.
        of_bounds = np.cumsum(at[1 : steps + 1][::-1])[::-1] / n
        of_bounds[1:] *= np.exp(v[k + 1 :])
        return -np.log(chance).mean() + penalty / 2 * (v[:k] @ v[:k]), np.append(of_weights, of_bounds)

    solution = _minimise(loss, np.zeros(k + steps))
    return solution[:k], thresholds(solution)


def _minimise(loss, v: np.ndarray, steps: int = 300, memory: int = 8) -> np.ndarray:
    """Limited-memory quasi-Newton descent with step halving."""
    value, gradient = loss(v)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, weights = gradient.copy(), []
        for moved, turned in reversed(past):
            weights.append(moved @ direction / (moved @ turned))
            direction -= weights[-1] * turned
        direction *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1, np.abs(gradient).sum())
        for (moved, turned), weight in zip(past, reversed(weights)):
            direction += moved * (weight - turned @ direction / (moved @ turned))
        size = 1.0
        while True:
            after, slope = loss(v - size * direction)
            if after <= value - 1e-4 * size * (gradient @ direction) or size < 1e-6:
                break
            size /= 2
        moved, turned = -size * direction, slope - gradient
        if moved @ turned > 1e-12:
            past = [*past, (moved, turned)][-memory:]
        gained, v, value, gradient = value - after, v + moved, after, slope
        if gained < 1e-6:
            break
    return v
