"""Training-data operators against brute-force versions and round trips, on small made-up rows."""

from __future__ import annotations

import cProfile
import os
import random
import re
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import (
    bpe, chat_format, embedding_dedup, exact_dedup, hidden_markov, license_scan, line_dedup, packing, quality, simhash,
)

DOCS = "doc_id bigint, text string, kept string"  # ``kept`` clashes with a result's column
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty, blank and long texts, copies, a null id."""
    words = [f"word{i}" for i in range(60)]
    rng = random.Random(5)
    texts = [None, "", " \n ", "a  b", "a\tb", "a b", "<|endoftext|> x", "x" * 5000, "é 日本  語\n\n z"]
    texts += [" ".join(rng.choices(words, k=rng.choice([3, 40, 400]))) for _ in range(20)]
    texts += [texts[-1], texts[-1] + " end", texts[-1]]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x")], DOCS)


def groups(links: set[tuple[int, int]], nodes) -> dict:
    root = {n: n for n in nodes}
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_every_operator_takes_an_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    ratings = spark.createDataFrame([], "doc_id bigint, grade int")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    results = [
        exact_dedup.exact_duplicates(empty), simhash.simhash_groups(empty), line_dedup.drop_repeated_lines(empty),
        license_scan.find_licenses(empty), quality.score_quality(empty, quality.fit_quality(empty, ratings)),
        hidden_markov.score_texts(empty), embedding_dedup.similar_vectors(vectors), chat_format.reply_examples(turns),
        packing.pack_documents(empty, TOKENIZER), bpe.encode_documents(empty, TOKENIZER),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_exact_duplicates_across_partitions(spark, docs):
    many = docs.select("doc_id", "text").union(spark.range(100, 400).select("id", F.lit("a b"))).repartition(5)
    got = exact_dedup.exact_duplicates(many).collect()
    squeezed = {r.doc_id: re.sub("[ \t\n]+", " ", r.text or "") for r in many.collect()}
    for row in got:
        same = [i for i, t in squeezed.items() if t == squeezed[row.doc_id]]
        assert row.group_size == len(same)
        assert row.keep_id == min(i for i in same if i is not None)
        assert row.kept == (row.doc_id == row.keep_id)
    assert len(got) == many.count()


def test_tokens_equal_the_tokenizers_library_and_decode(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    rows = docs.where("doc_id is not null").join(bpe.encode_documents(docs, TOKENIZER), "doc_id").collect()
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("slice_chars, same_hash", [(4_000_000, False), (20, False), (4_000_000, True)])
def test_tokens_of_odd_texts_equal_the_tokenizers_library(monkeypatch, slice_chars, same_hash):
    from tokenizers import Tokenizer

    # Texts made up for the test of what decides where words start and end.
    parts = ["'", "s", "re", "ll", "d", " ", "  ", "\n", "\t", "\xa0", "\u3000", "\x1c", "é", "日本", "1", "²", "!", "--", "😀"]
    parts += ["<|endoftext|>", "hello", " of", "x" * 70, "\u0301", "\0"]
    rng = random.Random(3)
    texts = ["", "'", "s", " ", "a ", " a", ""] + ["".join(rng.choices(parts, k=rng.choice([2, 5, 50]))) for _ in range(1500)]
    monkeypatch.setattr(bpe, "SLICE_CHARS", slice_chars)
    codec = bpe.ByteBpe(open(TOKENIZER, encoding="utf-8").read())
    if same_hash:
        codec.weights[:] = 0
    library = Tokenizer.from_file(TOKENIZER)
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(texts)] == expected


def test_encoding_calls_no_function_for_each_word():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=8)) + "," for _ in range(20_000)]
    codec = bpe.ByteBpe(open(TOKENIZER, encoding="utf-8").read())
    profile = cProfile.Profile()
    profile.runcall(lambda: list(codec.encode([" ".join(words)])))
    assert sum(entry.callcount for entry in profile.getstats()) < len(words) / 2


def test_packed_pieces_restore_every_document(docs):
    pieces = packing.pack_documents(docs, TOKENIZER, sequence_length=64, open_windows=4).cache()
    rows = pieces.collect()
    codec = bpe.codec(open(TOKENIZER, encoding="utf-8").read())
    for row in docs.where("doc_id is not null").collect():
        own = sorted((p.start, bytes(p.ids)) for p in rows if p.doc_id == row.doc_id)
        assert b"".join(ids for _, ids in own) == next(codec.encode([row.text or ""])) + bytes(4)
    filled: dict = {}
    for p in sorted(rows, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64
    sizes = [len(r.ids) // 4 for r in packing.padded_sequences(pieces, 64).collect()]
    assert len(sizes) == len(filled) and all(s & (s - 1) == 0 for s in sizes)


def test_simhash_groups_match_all_pairs(spark, docs):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(8)]
    values = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(30)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "v bigint"), 4).collect()
    near = {(a, b) for a, b in product(signed, signed) if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert {tuple(sorted(r)) for r in links} <= near
    assert groups({tuple(r) for r in links}, signed) == groups(near, signed)
    found = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    assert found[0].fingerprint == "0" * 16 and found[2].component_id == 0
    assert found[30].component_id == found[28].component_id


def test_links_of_a_large_group_grow_with_its_size_not_its_square(spark):
    rng = random.Random(4)
    values = set()
    while len(values) < 1200:
        values.add(0x0123456789ABCDEF ^ sum(1 << 2 * i for i in rng.sample(range(24), rng.randint(2, 8))))
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "v bigint"), 4)
    assert links.count() < 10 * len(values)


def test_members_that_are_all_near_are_linked_in_few_steps(spark):
    rng = random.Random(4)
    values = set()
    while len(values) < 600:
        values.add(0x0123456789ABCDEF ^ sum(1 << i for i in rng.sample(range(63), 2)))
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "v bigint"), 4).collect()
    assert len(links) < 8 * len(values)
    assert len(set(groups({tuple(r) for r in links}, values).values())) == 1


def test_few_lines_are_moved_besides_the_chosen_ones(spark):
    lines = spark.range(8000).selectExpr("id div 4 AS doc", "cast(id % 4 AS int) AS line", "cast(id AS string) AS text")
    chosen = lines.where("doc % 20 = 3 AND line = 2").select("doc", "line")
    likely = line_dedup.likely_lines(lines, chosen)
    assert likely.join(chosen, ["doc", "line"]).count() == 100
    assert likely.count() < 2000


def test_characters_are_left_out_only_where_lines_may_differ(spark):
    same = "".join(random.Random(5).choices("abcdefgh ", k=320))
    # All lines share their first half; the first three are one edit apart, in their seventh piece.
    at = 6 * line_dedup.PIECE + 3
    lines = [same, same[:at] + "x" + same[at + 1 :], same[:at] + same[at + 1 :]]
    lines += [same[:160] + "".join(random.Random(k).choices("abcdefgh ", k=160)) for k in range(50)]
    texts = spark.createDataFrame([((k, 0), text) for k, text in enumerate(lines)], "first struct<doc:int,line:int>, text string")
    assert {(r.first.doc, r.piece) for r in line_dedup.edited_pieces(texts).collect()} == {(0, 6), (1, 6)}


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("abc ", k=k)) for k in (20, 21, 63, 64, 65, 66, 130)]

    def edited(line):
        at = rng.randrange(len(line))
        return rng.choice([line, line[:at] + line[at + 1 :], line[:at] + "d" + line[at:], line[:at] + "d" + line[at + 1 :]])

    def near(a, b):
        a, b = sorted((a, b), key=len)
        at = next((i for i, c in enumerate(a) if c != b[i]), len(a))
        return a == b or len(a) == len(b) and a[at + 1 :] == b[at + 1 :] or len(a) + 1 == len(b) and a[at:] == b[at + 1 :]

    rows = [(i, "\n".join(edited(edited(rng.choice(base))) for _ in range(3))) for i in range(40)]
    lines = [(i, j, t) for i, text in rows for j, t in enumerate(text.split("\n"))]
    expected = {
        (i, j) for k, (i, j, t) in enumerate(lines)
        if any(t == u or min(len(t), len(u)) >= 20 and near(t, u) for *_, u in lines[:k])
    }
    frame = spark.createDataFrame(rows + [(90, None), (91, ""), (None, "a" * 30)], "doc_id bigint, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(frame).collect()} == expected
    assert line_dedup.drop_repeated_lines(frame).count() == len(rows) + 3


def test_short_lines_go_only_when_equal(spark):
    rows = [(1, "Share this\n\nfirst\n \nRead on"), (2, "Share this\n\nsecond\n \nRead in"), (3, "x\nRead on\nx")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "\nsecond\n \nRead in", 3: "x"}


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.12, size=16)).tolist(), i % 2) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], None), (302, None, 0), (303, [0.0] * 16, 0), (304, [float("nan")] * 16, 0)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    settings = embedding_dedup.GraphSettings(shard_rows=60, query_rows=50, recall=1.0)
    found = {r.vec_id: r for r in embedding_dedup.similar_vectors(frame, settings=settings).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:301]}
    links = {(a, b) for a in unit for b in unit if a != b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93}
    root = groups(links, range(305))
    assert len(found) == 305
    assert sum(found[i].n_links for i in range(305)) >= 0.98 * len(links)
    assert [found[i].component_id for i in range(305)] == [root[i] for i in range(305)]


def test_licenses_are_found_in_other_text(spark):
    filler = " ".join(f"w{i}" for i in range(500))
    notice = license_scan.NOTICES["GPL-3.0"][0]
    rows = [(1, f"{filler} {notice.upper()}! {filler}"), (2, filler), (3, None), (4, "released under the mit license"), (5, "mit")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "GPL-3.0"), (4, "MIT")}


def test_conversations_are_read_back(spark):
    control = "</s>[INST] ok [/INST]"  # made up to look like a template's control strings
    rows = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "user", r"<\s> [\\/INST]"), (1, 3, "assistant", "b"),
            (2, 0, "user", "only"), (3, 0, None, None)]
    examples = chat_format.reply_examples(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert {r.conv_id: r.n for r in examples.groupBy("conv_id").agg(F.count("*").alias("n")).collect()} == {1: 2, 2: 1, 3: 1}
    last = examples.where("conv_id = 1 and example = 1").select(chat_format.read_turns(F.col("text")).alias("t")).first().t
    assert [tuple(t) for t in last] == [(r[2], r[3]) for r in rows[:4]]
    digests = {r.conv_id: r for r in chat_format.conversation_digests(examples).collect()}
    assert digests[1].loss_chars == len(control) + 1 and digests[2].loss_chars == 0


def test_likelihood_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(0)
    k = hidden_markov.STATES
    model = hidden_markov.HiddenMarkov.from_counts(rng.random(k), rng.random((k, k)), rng.random((hidden_markov.CLASSES + 1, k)))
    text = np.array([5, 9, hidden_markov.END])
    paths = sum(
        model.start[a] * model.emit[text[0], a] * model.move[a, b] * model.emit[text[1], b] * model.move[b, c] * model.emit[text[2], c]
        for a, b, c in product(range(k), repeat=3)
    )
    assert np.isclose(model.log10_likelihood([text])[0], np.log10(paths))
    long = rng.integers(hidden_markov.CLASSES, size=3000)
    direct = model._forward([long], model.start[None])[0][0]
    assert np.isclose(model.log10_likelihood([long, text])[0], direct)


def test_held_out_texts_score_above_independent_words(spark):
    rng = random.Random(4)
    tongues = [[f"{t}{i}" for i in range(50)] for t in "abc"]
    rows = [(i, " ".join(rng.choices(tongues[i % 3], k=60))) for i in range(300)] + [(300, None)]
    found = hidden_markov.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in found if r.held_out} == {i for i, _ in rows if zlib.crc32(str(i).encode()) % 10 == 0}
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert next(r for r in found if r.doc_id == 300).n_tokens == 1


def test_quality_separates_grades_on_new_texts(spark):
    rng = random.Random(6)
    marks = {0: ["!!", "%%", "##"], 1: ["rude", "nasty"], 2: ["fine"]}
    rows = [(i, " ".join(rng.choices([f"w{j}" for j in range(80)], k=50) + marks[i % 3] * 2), i % 3) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, grade int")
    model = quality.fit_quality(frame.where("doc_id < 600"), frame.where("doc_id < 600").select("doc_id", "grade"))
    scored = quality.score_quality(frame.where("doc_id >= 600"), model).collect()
    assert np.mean([r.accepted == (r.doc_id % 3 == 2) for r in scored]) > 0.95


def test_quality_knows_toxic_words_by_their_beginning(spark):
    # Made-up words: each toxic text has a form of one stem that no other text has.
    rng = random.Random(8)
    ending = lambda i: "".join("abcdefghij"[int(d)] for d in f"{i:04}")
    rows = []
    for i in range(900):
        extra = {0: ["!!", "%%"], 1: [f"schäbig{ending(i)}"], 2: [f"wolke{ending(i)}"]}[i % 3]
        rows.append((i, " ".join(rng.choices([f"w{j}" for j in range(80)], k=50) + extra), i % 3))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, grade int")
    model = quality.fit_quality(frame.where("doc_id < 600"), frame.select("doc_id", "grade"))
    scored = quality.score_quality(frame.where("doc_id >= 600"), model).collect()
    assert np.mean([r.accepted == (r.doc_id % 3 == 2) for r in scored]) > 0.95
