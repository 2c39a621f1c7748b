"""The license scan against a plain search of every window, on made-up texts around real license texts."""

from __future__ import annotations

import random
import re

import pytest

from shopflow.llm import license_scan


def plain_words(text: str) -> list[str]:
    return re.sub(r"[\x00-\x2f\x3a-\x60\x7b-\x7f]", " ", re.sub("[A-Z]", lambda m: m[0].lower(), text)).split()


def runs(words: list[str]) -> set[tuple]:
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def best_containment(text: str, template: str) -> float:
    """Largest share of the template's shingles in any stretch as long as the template."""
    words, wanted = plain_words(text), plain_words(template)
    stretches = range(max(1, len(words) - len(wanted) + 1))
    return max(len(runs(wanted) & runs(words[i : i + len(wanted)])) / len(runs(wanted)) for i in stretches)


def filler(rng: random.Random, size: int) -> str:
    return " ".join(rng.choices(["the", "of", "software", "license", "under", "any", "copy", "Süd", "x1"], k=size))


def licenses(spark, texts, **options) -> dict:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {(r.doc_id, r.license): r for r in license_scan.find_licenses(docs.repartition(3), **options).collect()}


def test_short_templates_equal_a_plain_search(spark):
    rng = random.Random(3)
    known = {n: [t for t in ts if len(t.split()) < 80] for n, ts in license_scan.known_licenses().items()}
    texts = [None, "", "mit", "Released under the MIT", filler(rng, 3000)]
    for template in [t for ts in known.values() for t in ts]:
        for changed in (0, 1, 4):
            words = template.split()
            for place in rng.sample(range(len(words)), min(changed, len(words))):
                words[place] = "changed"
            texts.append(f"{filler(rng, rng.randrange(60))} {' '.join(words)} {filler(rng, rng.randrange(60))}")
    found = licenses(spark, texts, templates=known)
    best = {
        (i, n): max(best_containment(text or "", t) for t in ts) for i, text in enumerate(texts) for n, ts in known.items() if ts
    }
    assert {key for key, part in best.items() if part >= 0.8} <= set(found)
    # A window may hold more than any one stretch does, never less.
    assert all(row.containment >= best[key] and row.containment >= 0.8 for key, row in found.items())
    assert all(best[key] >= 0.6 for key in found)


def test_whole_license_texts_are_told_apart(spark):
    rng = random.Random(4)
    known = license_scan.known_licenses()
    names = [n for n, ts in known.items() if len(ts[-1].split()) > 30]
    found = licenses(spark, [f"{filler(rng, 500)} {known[n][-1]} {filler(rng, 50)}" for n in names])
    assert {(i, n) for i, n in enumerate(names)} <= set(found)
    # The text of the GNU licenses shows how to apply them, which is a notice of the same license.
    assert {(names[i], n) for i, n in found if names[i] != n} == set()
    assert all(found[i, n].containment == 1.0 for i, n in enumerate(names))


def test_results_do_not_depend_on_neighbouring_rows(spark):
    rng = random.Random(5)
    text = f"{filler(rng, 33)} {license_scan.NOTICES['MPL-2.0'][0]} {filler(rng, 9)} Licensed under CC BY 4.0"
    alone = licenses(spark, [text])
    among = licenses(spark, [filler(rng, 17), text, filler(rng, 4)])
    assert {(n, *r[2:]) for (_, n), r in alone.items()} == {(n, *r[2:]) for (i, n), r in among.items() if i == 1}
    assert {n for _, n in alone} == {"MPL-2.0", "CC-BY-4.0"}


def test_a_template_without_words_is_refused(spark):
    with pytest.raises(ValueError, match="no words"):
        licenses(spark, ["a"], templates={"none": ["..."]})
