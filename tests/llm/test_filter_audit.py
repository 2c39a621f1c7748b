"""The filter audit against filters applied one after another, on made-up documents."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from shopflow.llm import filter_audit as fa

DOCS = "doc_id bigint, text string, source string, kept string"  # ``kept`` clashes with a result's column
MARKS = "doc_id bigint, good boolean, toxic boolean"


def fails(name: str, row: tuple, rows: list[tuple]) -> bool:
    text = row[1] or ""
    words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
    if name == "E":
        rank = lambda r: (r[0] is None, r[0] or 0)
        return any((r[1] or "") == text and rank(r) < rank(row) for r in rows)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
    }[name]


@pytest.mark.parametrize("range_bits", [14, 1])
def test_equals_filters_in_every_order(spark, monkeypatch, range_bits):
    monkeypatch.setattr(fa, "RANGE_BITS", range_bits)
    rng = random.Random(3)
    texts = [None, "", "é " * 300]
    for _ in range(40):
        words = [rng.choice(["a", "b", "Cd", f"w{rng.randrange(400)}", f"v{rng.randrange(400)}"][rng.randrange(2) * 3 :]) for _ in range(rng.choice([5, 199, 200, 260]))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words) + rng.choice(["", "", " $5"]))
    rows = [(i, rng.choice(texts), rng.choice(["web", "web", "book", None, ""]), "x") for i in range(90)]
    rows += [rows[3], rows[3], (None, texts[5], "web", "x"), (None, texts[5], "web", "x"), (900, "Alone", "clean", "x")]
    marks = [(i, rng.random() < 0.6, rng.choice([True, False, None])) for i in range(0, 80)] + [(3, True, False), (None, True, True)]
    good, toxic = ({m[0] for m in marks if m[k] and m[0] is not None} for k in (1, 2))
    flags = [{f: fails(f, r, rows) for f in "ABCDE"} for r in rows]
    expected = {}
    for part in {r[2] or "" for r in rows}:
        inside = [(r[0], fl) for r, fl in zip(rows, flags) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = inside
            for step, f in enumerate(order, 1):
                out = [d for d in left if d[1][f]]
                left = [d for d in left if not d[1][f]]
                shapley[f] += len(out)
                expected[part, "".join(order), step] = [
                    len(left), len(out), sum(d[1][f] for d in inside) - len(out),
                    sum(d[1][f] and sum(d[1].values()) == 1 for d in inside),
                    sum(d[0] in good for d in out), sum(d[0] in toxic for d in out)]
        for key, values in expected.items():
            if key[0] == part:
                values.append(shapley[key[1][key[2] - 1]])
    got = fa.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(marks, MARKS)).collect()
    assert len(got) == len(expected)
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == expected


def test_merge_counts_every_number_once():
    rng = random.Random(4)
    for _ in range(200):
        lists = [sorted(rng.sample(range(60), rng.randrange(0, 40))) for _ in range(4)]
        wanted = {}
        for x in set().union(*lists):
            key = sum(1 << i for i, p in enumerate(lists) if x in p)
            wanted[key] = wanted.get(key, 0) + 1
        assert dict(fa.memberships(lists)) == wanted


def test_no_documents_give_no_rows(spark):
    assert fa.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], MARKS)).count() == 0
