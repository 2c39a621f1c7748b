"""Stages of the corpus pipeline on repeated rows and null ids."""

from __future__ import annotations

import random

import corpus_pipeline


def test_copies_go_though_ids_repeat_or_are_null(spark):
    rng = random.Random(1)
    a, b, c = (" ".join(rng.choices([f"{t}{i}" for i in range(90)], k=80)) for t in "abc")
    rows = [(None, a), (7, a), (3, a), (3, a), (None, b), (None, b), (3, c)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = [tuple(r) for r in stage(spark, docs, "").collect()]
        assert sorted(kept, key=str) == sorted([(3, a), (None, b), (3, c)], key=str)


def test_an_accepted_text_without_id_brings_back_no_other(spark, tmp_path):
    rng = random.Random(2)
    text = lambda good: " ".join(rng.choices([f"w{j}" for j in range(80)], k=50) + (["fine"] if good else ["!!", "%%"]))
    rows = [(i, text(i % 2)) for i in range(400)] + [(None, text(i % 2)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(400)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path)).where("doc_id is null").collect()
    assert len(kept) == 10 and all("fine" in r.text for r in kept)
