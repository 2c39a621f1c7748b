"""Toxicity of texts from the nearest labelled examples, by TF-IDF cosine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bpe import text_rows
from shopflow.session import ensure_checkpoint_dir

#: Labelled documents that examples are taken from, and terms kept of them.
MAX_EXAMPLES, MAX_TERMS = 12_000, 20_000
#: Bytes of the shortest and longest beginning of a word that is a term.
BEGINNING = 4, 9
#: Examples with a term, at least, and by how many standard deviations toxic ones must prevail.
SUPPORT, SURPLUS = 5, 5.0
#: Examples in a block of the index, and neighbours that vote.
BLOCK, NEIGHBOURS = 64, 15
#: Similarity of a neighbour that would vote for clean, so that faint likeness counts little.
DAMPING = 0.25

#: Letters A-Z in lower case; digits, marks and white space end a word.
_WORDS = bytes(ord(" ") if b < 65 or 90 < b < 97 or 122 < b < 128 else b for b in bytes(range(256)).lower())


def terms_of(text: bytes, starts: set[bytes] | None = None) -> Counter[bytes]:
    """How often each term occurs: words with their beginnings, which join the forms of a word.

    With ``starts``, words that begin like none of them are passed over.
    """
    found: Counter[bytes] = Counter()
    shortest, longest = BEGINNING
    for word, n in Counter(text.translate(_WORDS).split()).items():
        if starts is not None and word[:shortest] not in starts:
            continue
        if not shortest <= len(word) <= longest:
            found[word] += n
        for end in range(shortest, min(len(word), longest) + 1):
            found[word[:end]] += n
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """An inverted index of examples in blocks, with each term's greatest weight in every block.

    ``blocks`` holds, for each block, its terms and their weights in its examples. ``levels``
    and ``chances`` turn votes into probabilities.
    """

    terms: dict[bytes, int]
    rarity: np.ndarray
    peaks: np.ndarray  # terms x blocks
    blocks: list[tuple[np.ndarray, np.ndarray]]
    ids: np.ndarray
    toxic: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    @cached_property
    def starts(self) -> set[bytes]:
        return {term[: BEGINNING[0]] for term in self.terms}

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The terms of a text that the index knows, and their TF-IDF weights of length one."""
        counts = sorted((self.terms[t], n) for t, n in terms_of(text, self.starts).items() if t in self.terms)
        return weigh(np.array([t for t, _ in counts], np.int64), np.array([n for _, n in counts]), self.rarity)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples that share a term, exact.

        Blocks are visited from the greatest possible cosine down; the search ends where no
        block left can hold a nearer example than those found.
        """
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        if not len(terms):
            return places, cosines
        bounds = weights @ self.peaks[terms]
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(cosines) == NEIGHBOURS and bounds[block] < cosines[-1] - 1e-9:
                break
            own, postings = self.blocks[block]
            at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
            shared = own[at] == terms
            scores = weights[shared] @ postings[at[shared]]
            here = np.flatnonzero(scores > 0)
            here = here[here + block * BLOCK != leave_out]
            places, cosines = np.append(places, here + block * BLOCK), np.append(cosines, scores[here])
            best = np.lexsort((places, -cosines))[:NEIGHBOURS]
            places, cosines = places[best], cosines[best]
        return places, cosines

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        return float(cosines @ self.toxic[places] / (cosines.sum() + DAMPING))

    def chance(self, vote: float) -> float:
        return float(np.interp(vote, self.levels, self.chances))


def weigh(terms: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0)
    weights = (1 + np.log(counts)) * rarity[terms]
    return terms, weights / np.sqrt(weights @ weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Index labelled documents; ``labels`` holds ``id_col`` and ``toxic`` (0 or 1).

    Examples come from at most ``MAX_EXAMPLES`` labelled documents, those whose ids have the
    smallest hashes. Among them, near copies count once. Terms are those that toxic examples hold
    clearly more often than others. Labels that are null or without a document are left out, of
    repeated ones the greatest counts. Without toxic examples every text scores zero.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull())
        .groupBy(F.col(id_col).cast("bigint").alias("labelled"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(MAX_EXAMPLES)
    )
    texts = text_rows(docs, id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("labelled"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [t.as_py().split() for t in batch["text"]]
            keys = [min((crc32(b" ".join(w[i : i + 4])) for i in range(max(1, len(w) - 3))), default=0) for w in words]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *batch.columns], ["sketch", "id", "text", "toxic"])

    examples = (
        texts.select(F.col(id_col).alias("id"), "text", "toxic")
        .mapInArrow(sketch, "sketch bigint, id bigint, text binary, toxic int")
        .groupBy("sketch")
        .agg(F.min(F.struct("id", "text", "toxic")).alias("e"))
        .select("e.*")
        .checkpoint()
    )
    sizes = {r.toxic: r.n for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    total, toxic = sum(sizes.values()), sizes.get(1, 0)
    counts = _term_counts(examples.where("toxic = 1"), None).where(F.col("n") >= SUPPORT).checkpoint()
    known = set(counts.select("term").toArrow()["term"].to_pylist())
    share = toxic / max(total, 1)
    frequency = F.col("n") + F.coalesce("others", F.lit(0))
    surplus = (F.col("n") - frequency * share) / F.sqrt(frequency * share * (1 - share) + 1)
    telling = (
        counts.join(_term_counts(examples.where("toxic = 0"), known).withColumnRenamed("n", "others"), "term", "left")
        .select("term", frequency.alias("frequency"), surplus.alias("surplus"))
        .where(F.col("surplus") > SURPLUS)
        .orderBy(F.desc("surplus"), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )
    terms = {term: i for i, term in enumerate(telling["term"].to_pylist())}
    rarity = np.log((total + 1) / telling["frequency"].to_numpy().astype(float)) if terms else np.zeros(0)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{terms[t]: n for t, n in terms_of(text.as_py()).items() if t in terms} for text in batch["text"]]
            places = [sorted(f) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["toxic"], pa.array(places, pa.list_(pa.int32())),
                 pa.array([[f[t] for t in p] for f, p in zip(found, places)], pa.list_(pa.int32()))],
                ["id", "toxic", "terms", "counts"],
            )

    rows = examples.mapInArrow(index, "id bigint, toxic int, terms array<int>, counts array<int>").toArrow()
    return _build(terms, rarity, rows)


def _term_counts(examples: DataFrame, known: set[bytes] | None) -> DataFrame:
    """``term, n``: examples that hold each term, of the known ones if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text.as_py())
                found.update(terms.keys() if known is None else terms.keys() & known)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["term", "n"])

    return examples.select("text").mapInArrow(count, "term binary, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def _build(terms: dict[bytes, int], rarity: np.ndarray, rows: pa.Table) -> ToxicityModel:
    """Put alike examples in one block, so that few blocks can hold a near one; then fit the chances."""
    vectors = [weigh(np.array(t), np.array(c), rarity) for t, c in zip(rows["terms"].to_pylist(), rows["counts"].to_pylist())]
    ids, toxic = rows["id"].to_numpy(), rows["toxic"].to_numpy().astype(float)
    main = [t[np.argmax(w)] if len(t) else len(terms) for t, w in vectors]
    order = np.lexsort((ids, main))
    vectors, ids, toxic = [vectors[i] for i in order], ids[order], toxic[order]
    peaks, blocks = np.zeros((len(terms), -(-len(ids) // BLOCK)), np.float32), []
    for block in range(peaks.shape[1]):
        members = vectors[block * BLOCK : (block + 1) * BLOCK]
        own = np.unique(np.concatenate([t for t, _ in members])).astype(np.int64)
        postings = np.zeros((len(own), len(members)))
        for i, (t, w) in enumerate(members):
            postings[np.searchsorted(own, t), i] = w
        if len(own):
            # Rounded up, so that a bound is never too low.
            peaks[own, block] = np.nextafter(postings.max(axis=1).astype(np.float32), np.float32(2))
        blocks.append((own, postings))
    model = ToxicityModel(terms, rarity, peaks, blocks, ids, toxic, np.zeros(1), np.zeros(1))
    if not terms:
        return model
    votes = np.array([model.vote(*model.nearest(*v, leave_out=i)) for i, v in enumerate(vectors)])
    levels, chances = rising_chances(votes, toxic)
    return ToxicityModel(terms, rarity, peaks, blocks, ids, toxic, levels, chances)


def rising_chances(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of toxic examples by vote, made to rise by joining neighbouring levels that fall."""
    levels, at = np.unique(votes, return_inverse=True)
    groups: list[list[float]] = []  # toxic, examples, sum of votes
    for level, hits, n in zip(levels, np.bincount(at, toxic), np.bincount(at)):
        groups.append([hits, n, level * n])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    hits, n, votes_of = np.array(groups).T
    return votes_of / n, hits / n


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, predicted, evidence`` for every document.

    ``score`` is the chance that a text is toxic, ``predicted`` 1 from one half on. ``evidence``
    lists the nearest examples with their cosine and label, nearest first; it is empty for a text
    without any telling term. Null texts count as empty; repeated and null ids are scored as they come.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    near = pa.list_(pa.struct([("id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            found = [fitted.nearest(*fitted.vector(t.as_py())) for t in batch[1]]
            scores = np.array([fitted.chance(fitted.vote(*f)) for f in found])
            evidence = [
                [{"id": int(fitted.ids[p]), "cosine": float(c), "toxic": int(fitted.toxic[p])} for p, c in zip(*f)] for f in found
            ]
            columns = [batch[0], pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32)), pa.array(evidence, near)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "score", "predicted", "evidence"])

    return text_rows(docs, id_col, text_col).mapInArrow(
        score, f"`{id_col}` bigint, score double, predicted int, evidence array<struct<id:bigint,cosine:double,toxic:int>>"
    )
