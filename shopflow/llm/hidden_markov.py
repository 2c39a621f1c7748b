"""A hidden Markov language model over whole texts, trained by Baum-Welch across partitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bpe import text_rows
from shopflow.session import ensure_checkpoint_dir

#: Hidden states, and classes into which words are hashed; END closes every text.
STATES, CLASSES = 8, 2**15
END = CLASSES
#: Tokens to a training segment, and to a segment of a long text when it is scored.
SEGMENT = 256
SMOOTHING = 0.1
#: Different words a task counts before it hands them on, and texts' bytes handled at once.
COUNTER_SIZE, SLICE_BYTES = 300_000, 4_000_000
#: Words with at least this share of all tokens, at most its inverse in number, are broadcast.
FREQUENT = 1 / 50_000
BLOCK = 256
_SUMS = pa.struct([
    ("id", pa.int64()), ("tokens", pa.int64()), ("known", pa.int64()), ("logs", pa.float64()), ("chance", pa.float64()),
])


@dataclass
class HiddenMarkov:
    """``emit`` has a row for each class and for the end of text, a column for each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each sequence of classes, by scaled forward recursion.

        A text longer than a segment is cut: the recursion runs over all segments at once,
        from each possible state, and the results are chained.
        """
        out = np.zeros(len(texts))
        short = [i for i, t in enumerate(texts) if len(t) <= 4 * SEGMENT]
        if short:
            begin = np.broadcast_to(self.start, (len(short), STATES))
            out[short] = self._forward([texts[i] for i in short], begin)[0]
        long = [i for i, t in enumerate(texts) if len(t) > 4 * SEGMENT]
        if long:
            begin = np.broadcast_to(self.start, (len(long), STATES))
            logs, now = self._forward([texts[i][:SEGMENT] for i in long], begin)
            rest = [(k, texts[i][at : at + SEGMENT]) for k, i in enumerate(long) for at in range(SEGMENT, len(texts[i]), SEGMENT)]
            # A segment's first token is emitted after a move from the state before it.
            begin = np.tile(self.move, (len(rest), 1))
            scale, last = self._forward([part for _, part in rest for _ in range(STATES)], begin)
            for (k, _), more, ends in zip(rest, scale.reshape(-1, STATES), last.reshape(-1, STATES, STATES)):
                top = more.max()
                joined = (now[k] * 10 ** (more - top)) @ ends
                total = joined.sum()
                logs[k] += top + np.log10(total)
                now[k] = joined / total
            out[long] = logs
        return out

    def _forward(self, texts: list[np.ndarray], begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 likelihoods and final state distributions; ``begin`` weighs the first token's states."""
        order, symbols, active = _columns(texts)
        logs, state = np.zeros(len(texts)), begin[order].copy()
        for t, n in enumerate(active):
            now = (state[:n] @ self.move if t else state[:n]) * self.emit[symbols[t, :n]]
            total = now.sum(axis=1)
            state[:n] = now / total[:, None]
            logs[:n] += np.log10(total)
        back = np.argsort(order)
        return logs[back], state[back]

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions, from texts cut into segments.

        A segment inside a text starts from the states' overall shares.
        """
        overall = self._shares()
        parts = [(t[at : at + SEGMENT], at == 0) for t in texts for at in range(0, len(t), SEGMENT)]
        order, symbols, active = _columns([p for p, _ in parts])
        first = np.array([f for _, f in parts])[order]
        steps, n = symbols.shape
        ahead = np.zeros((steps, n, STATES))
        scales = np.ones((steps, n))
        emitted = self.emit[symbols]
        state = np.where(first[:, None], self.start, overall)
        for t, m in enumerate(active):
            now = (ahead[t - 1, :m] @ self.move if t else state) * emitted[t, :m]
            scales[t, :m] = now.sum(axis=1)
            ahead[t, :m] = now / scales[t, :m, None]
        moves, back = np.zeros_like(self.move), np.ones((n, STATES))
        for t in range(steps - 1, 0, -1):
            m = active[t]
            arriving = emitted[t, :m] * back[:m] / scales[t, :m, None]
            ahead[t, :m] *= back[:m]  # from here on the states' probabilities given the whole segment
            moves += ahead[t - 1, :m].T @ arriving
            back[:m] = arriving @ self.move.T
        ahead[0] *= back
        real = np.arange(n) < np.array(active)[:, None]
        weights, classes = ahead[real], symbols[real]
        emissions = np.stack([np.bincount(classes, w, minlength=CLASSES + 1) for w in weights.T], axis=1)
        return ahead[0][first].sum(axis=0), moves * self.move, emissions

    def _shares(self) -> np.ndarray:
        return np.linalg.matrix_power(self.move, 64).mean(axis=0)

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> HiddenMarkov:
        """Most likely parameters, each state's emissions smoothed towards the overall ones."""
        overall = emissions.sum(axis=1) + SMOOTHING
        emissions = emissions + 50 * (overall / overall.sum())[:, None]
        start, moves = start + SMOOTHING, moves + SMOOTHING
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0))


def _columns(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Order by falling length, tokens by step and text, and the number of texts each step has."""
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    symbols = np.zeros((lengths.max(), len(texts)), np.int64)
    ended = np.arange(lengths.max())[None] < lengths[order][:, None]
    symbols.T[ended] = np.concatenate([texts[i] for i in order])
    return order, symbols, ended.sum(axis=0).tolist()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words, with A-Z in lower case, some megabytes of text at a time."""
    for batch in batches:
        ids, words, size = [], [], 0
        for i, text in zip(batch[0].to_pylist(), batch[1]):
            text = text.as_py()
            ids.append(i)
            words.append(text.lower().split())
            size += len(text)
            if size >= SLICE_BYTES:
                yield ids, words
                ids, words, size = [], [], 0
        if ids:
            yield ids, words


def _classes(words: list[bytes]) -> np.ndarray:
    return np.append(np.fromiter(map(crc32, words), np.int64, len(words)) % CLASSES, END)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over ``text_rows``: every different word with its number, summed first within tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for _, texts in _slices(batches):
            for words in texts:
                seen.update(words)
            if len(seen) > COUNTER_SIZE:
                yield _counted(seen)
                seen = Counter()
        yield _counted(seen)

    return docs.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"]
    )


def train(docs: DataFrame, rounds: int = 2, first_rows: int = 400) -> HiddenMarkov:
    """Baum-Welch over all of ``text_rows``: each round sums every partition's expected counts.

    The model starts from ``first_rows`` texts, those whose ids have the smallest hashes. In
    each round partitions hand on their counts in blocks of classes, which are summed by
    block; only the sums, whose size is fixed, reach the driver.
    """
    key = docs.columns[0]
    few = docs.orderBy(F.xxhash64(key), key).limit(first_rows).select("text").toArrow()["text"].to_pylist()
    model = _first_model([_classes(t.lower().split()) for t in few])
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES + 1, STATES))]
            for _, texts in _slices(batches):
                for total, more in zip(sums, shared.value.expected_counts([_classes(w) for w in texts])):
                    total += more
            blocks = [np.vstack([sums[0], sums[1]]), *np.split(sums[2], range(BLOCK, CLASSES + 1, BLOCK))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int64()), pa.array([b.tobytes() for b in blocks], pa.binary())],
                ["block", "counts"],
            )

        sums = docs.mapInArrow(expect, "block bigint, counts binary").groupBy("block").applyInArrow(
            _summed, "block bigint, counts binary"
        )
        blocks = [np.frombuffer(r.counts).reshape(-1, STATES) for r in sums.orderBy("block").collect()]
        if blocks:
            model = HiddenMarkov.from_counts(blocks[0][0], blocks[0][1:], np.vstack(blocks[1:]))
    return model


def _summed(counts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py()) for c in counts["counts"])
    return pa.table({"block": counts["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _first_model(texts: list[np.ndarray], rounds: int = 20) -> HiddenMarkov:
    """States told apart by texts: each text starts in a state of its own choosing and states rarely change."""
    random = np.random.default_rng(0)
    overall = np.bincount(np.concatenate([*texts, [END]]), minlength=CLASSES + 1) + SMOOTHING
    emissions = np.repeat(overall[:, None] / STATES, STATES, axis=1)
    for text in texts:
        emissions[text, random.integers(STATES)] += 1
    model = HiddenMarkov.from_counts(np.ones(STATES), np.eye(STATES) * 500 + 1, emissions)
    for _ in range(rounds if texts else 0):
        model = HiddenMarkov.from_counts(*model.expected_counts(texts))
    return model


def held_out(key: Column, folds: int = 10) -> Column:
    """Whether a row is kept from training: one fold of ``folds``, by a hash of its id. A null id never is."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10) -> DataFrame:
    """Log10 probability of every whole text under a model of those that are not ``held_out``.

    Returns ``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens
    are runs of anything but ASCII white space, A-Z in lower case, then one end of text.
    ``base_score`` treats tokens as independent, with counts smoothed by 0.1. ``score`` is
    the hidden Markov model's: states emit word classes, and a class gives a word by its
    smoothed share of the class. Null texts count as empty. Repeated rows are scored as often.

    Word counts meet the texts in two ways: frequent words, whose number has a fixed bound,
    are looked up while a text is read, all others by a join on the word.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    rows = text_rows(docs, id_col, text_col)
    training = rows.where(~held_out(F.col(id_col), folds))
    model = context.broadcast(train(training))
    counts = count_words(training).checkpoint()
    known, words = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = training.count()
    total, distinct = words + ends, known + (ends > 0)
    sizes = np.zeros((2, CLASSES))
    of_class = (F.crc32("word") % CLASSES).alias("class")
    for row in counts.groupBy(of_class).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[:, row["class"]] = row.n, row.v
    within = np.append(np.log10(sizes[0] + SMOOTHING * (sizes[1] + 1)), 0.0)
    frequent = counts.where(F.col("n") >= max(2, total * FREQUENT)).collect()
    looked_up = context.broadcast({bytes(r.word): float(np.log10(r.n + SMOOTHING)) for r in frequent})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each text, then one for each of its different rare words."""
        logs, key = looked_up.value, TaskContext.get().partitionId() << 32
        for ids, texts in _slices(batches):
            classes = [_classes(words) for words in texts]
            keys, rare_words, numbers, sums = [], [], [], []
            for i, words, symbols, chance in zip(ids, texts, classes, model.value.log10_likelihood(classes)):
                found = [logs[w] for w in words if w in logs]
                rare = Counter(w for w in words if w not in logs)
                keys += [key] * (1 + len(rare))
                rare_words += [b" %d" % key, *rare]  # no word holds a space
                numbers += [0, *rare.values()]
                sums.append({"id": i, "tokens": len(words) + 1, "known": len(found), "logs": sum(found),
                             "chance": chance - within[symbols].sum()})
                sums += [None] * len(rare)
                key += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(rare_words, pa.binary()), pa.array(numbers, pa.int64()),
                 pa.array(sums, _SUMS)], ["key", "word", "n", "text"],
            )

    parts = rows.mapInArrow(
        read, "key bigint, word binary, n bigint, "
        "text struct<id: bigint, tokens: bigint, known: bigint, logs: double, chance: double>"
    )
    seen = F.coalesce("c", F.lit(0))
    joined = parts.join(counts.select("word", F.col("n").alias("c")), "word", "left").groupBy("key").agg(
        F.max("text").alias("text"),
        F.sum(F.when(seen > 0, F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.col("n") * F.log10(seen + SMOOTHING)).alias("logs"),
    )
    logs = F.col("text.logs") + F.col("logs")
    from_end = float(np.log10(ends + SMOOTHING))
    each = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return joined.select(
        F.col("text.id").alias(id_col),
        held_out(F.col("text.id"), folds).alias("held_out"),
        F.col("text.tokens").alias("n_tokens"),
        (F.col("text.known") + F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (logs + from_end - F.col("text.tokens") * each).alias("base_score"),
        (logs + F.col("text.chance")).alias("score"),
    )
