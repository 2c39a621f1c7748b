"""Toxicity scores: the index against all cosines, and accuracy on held-out made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shopflow.llm import toxicity as tx

DOCS = "doc_id bigint, text string, score string"  # ``score`` clashes with a result's column
#: Made-up stand-ins for insults; each takes many endings.
STEMS = ["grumf", "blarg", "snorkw"]


def make(rng: random.Random, toxic: bool) -> str:
    words = [f"{rng.choice('abcdefgh')}{rng.randrange(900)}x" for _ in range(rng.choice([4, 60, 200]))]
    words = ["".join(chr(97 + int(c)) if c.isdigit() else c for c in w) for w in words]
    if toxic:
        for _ in range(rng.choice([1, 3, 6])):
            words.insert(rng.randrange(len(words)), rng.choice(STEMS) + rng.choice(["", "en", "ity", "é", "ous"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def rated():
    rng = random.Random(8)
    return [(i, make(rng, i % 6 == 0), int(i % 6 == 0)) for i in range(900)]


@pytest.fixture(scope="module")
def model(spark, rated):
    docs = spark.createDataFrame([(i, t, "") for i, t, _ in rated], DOCS)
    # Repeated labels, null ones, and labels without a document.
    labels = [(i, y) for i, _, y in rated if i < 600] + [(0, 0), (None, 1), (1, None), (5000, 1)]
    return tx.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))


def test_held_out_texts(spark, rated, model):
    docs = spark.createDataFrame([(i, t, "") for i, t, _ in rated if i >= 600], DOCS)
    got = {r.doc_id: r for r in tx.score_toxicity(docs, model).collect()}
    assert len(got) == 300
    wrong = [i for i, _, y in rated if i >= 600 and got[i].predicted != y]
    assert len(wrong) <= 3
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert all(r.evidence[0].toxic == 1 for i, r in got.items() if r.predicted)


def test_nearest_examples_equal_all_cosines(rated, model):
    texts = {i: t.encode() for i, t, _ in rated}

    def vector(text):
        counts = Counter({t: n for t, n in tx.terms_of(text).items() if t in model.terms})
        weights = {t: (1 + np.log(n)) * model.rarity[model.terms[t]] for t, n in counts.items()}
        length = np.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    examples = {int(i): vector(texts[int(i)]) for i in model.ids}
    for i in range(0, 900, 7):
        query = vector(texts[i])
        wanted = sorted((sum(w * e.get(t, 0) for t, w in query.items()) for e in examples.values()), reverse=True)[: tx.NEIGHBOURS]
        _, cosines = model.nearest(*model.vector(texts[i]))
        assert np.allclose(cosines, [w for w in wanted if w > 0])


def test_chances_rise():
    votes, toxic = np.array([0, 0, 0.1, 0.2, 0.3, 0.4, 0.5]), np.array([0, 0, 1, 0, 0, 1, 1.0])
    levels, chances = tx.rising_chances(votes, toxic)
    assert (np.diff(levels) > 0).all() and (np.diff(chances) > 0).all()
    assert chances[0] == 0 and chances[-1] == 1


def test_odd_texts_and_no_labels(spark, model):
    docs = spark.createDataFrame([(1, None, ""), (1, "", ""), (None, "é" * 9, ""), (2, "grumf " * 50_000, "")], DOCS)
    got = tx.score_toxicity(docs, model).collect()
    assert [r.predicted for r in sorted(got, key=lambda r: r.score)] == [0, 0, 0, 1]
    nothing = tx.fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [r.score for r in tx.score_toxicity(docs, nothing).collect()] == [0.0] * 4
    assert tx.score_toxicity(docs.limit(0), nothing).count() == 0
