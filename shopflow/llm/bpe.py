"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Unicode's White_Space.
_SPACE = r"\x09-\x0d\x20\x85\xa0  -     　"
SPACE, LETTER, NUMBER, OTHER = range(4)
_KINDS = {SPACE: rf"[{_SPACE}]+", LETTER: r"\p{L}+", NUMBER: r"\p{N}+"}
_WORD_END = re.compile(r"(?<=\w) ")
_CONTRACTION = re.compile("'(?:[stmd]|re|ve|ll)")
#: Characters handled at once, and words whose ids a task remembers at most.
SLICE_CHARS, CACHE_SIZE = 2_000_000, 1_000_000
#: Words up to this many bytes are merged without a tree.
SHORT = 32
NO_MERGE = np.iinfo(np.int64).max


def load_vocabulary(spark: SparkSession, path: str) -> str:
    """The tokenizer file's text, read through Spark or, where only the driver has it, from disk."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> ByteBpe:
    """One codec per Python worker and vocabulary, so that later tasks find its cache filled."""
    return ByteBpe(vocabulary)


class ByteBpe:
    """Encodes as the ``tokenizers`` library does with the same byte-level BPE file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        to_byte = _byte_characters()
        vocab = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocab.values(), *self.added.values()]) + 1)
        for token, i in vocab.items():
            self.tokens[i] = bytes(to_byte[c] for c in token)
        for token, i in self.added.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in to_byte.items():
            self.byte_ids[byte] = vocab.get(character, 0)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        bytes_pairs = (self.byte_ids[:, None] << 32) | self.byte_ids
        self.byte_leaves = self._leaf(bytes_pairs >> 32, bytes_pairs & 0xFFFFFFFF, np.int64(0)).ravel()
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.known: dict[bytes, bytes] = {}
        self.kinds = _character_kinds()
        self.weights = np.random.default_rng(0).integers(0, 2**64, 1024, np.uint64)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        parts = [list(self._parts(text)) for text in texts]
        plain = self._encode_parts(part for group in parts for part, token in group if token is None)
        for group in parts:
            yield b"".join([next(plain) if token is None else token for _, token in group])

    def decode(self, ids: bytes) -> str:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")

    def _parts(self, text: str) -> Iterator[tuple[str, bytes | None]]:
        """Added tokens with their ids, and what lies between them, long parts cut where a word starts."""
        for i, part in enumerate(self.split_added.split(text) if self.split_added else [text]):
            if i % 2:
                yield part, np.array([self.added[part]], "<u4").tobytes()
                continue
            start = 0
            while len(part) - start > SLICE_CHARS and (end := _WORD_END.search(part, start + SLICE_CHARS)):
                yield part[start : end.start()], None
                start = end.start()
            yield part[start:], None

    def _encode_parts(self, parts: Iterator[str]) -> Iterator[bytes]:
        held: list[str] = []
        chars = 0
        for part in parts:
            if held and chars + len(part) > SLICE_CHARS:
                yield from self._encode_plain(held)
                held, chars = [], 0
            held.append(part)
            chars += len(part)
        yield from self._encode_plain(held)

    def _encode_plain(self, texts: list[str]) -> Iterator[bytes]:
        """Merge each different word once, then lay the words' ids out in the order of the texts."""
        text = "".join(texts)
        data = text.encode("utf-8", "replace")
        points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        bounds = np.cumsum([0, *map(len, texts)])
        at = np.flatnonzero(self._word_starts(text, points, bounds))
        begin = at  # in bytes
        if len(data) > len(points):
            more = (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
            begin = at + (np.cumsum(more) - more)[at]
        length = np.diff(begin, append=len(data))
        first, which = self._different(np.frombuffer(data, np.uint8), begin, length)
        words = [data[b:e] for b, e in zip(begin[first].tolist(), (begin + length)[first].tolist())]
        ids = self._word_ids(words)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        count = sizes[which]
        ends = np.cumsum(count)
        source = np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - count), count) + np.arange(count.sum())
        laid = np.frombuffer(b"".join(ids), "<u4")[source].tobytes()
        cuts = (np.append(0, ends)[np.searchsorted(at, bounds)] * 4).tolist()
        return (laid[b:e] for b, e in zip(cuts, cuts[1:]))

    def _word_starts(self, text: str, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the words of joined texts start, which no merge crosses.

        A word is a run of letters, of digits or of other characters, with the one space before
        it, or what white space remains. Contractions such as ``'s`` are words too.
        """
        kinds = self.kinds[points]
        space = kinds == SPACE
        inner = bounds[(bounds > 0) & (bounds < len(points))]
        last = np.zeros(len(points), bool)  # the white space just before a word
        last[:-1] = space[:-1] & ~space[1:]
        last[inner - 1] = False
        starts = np.ones(len(points), bool)
        starts[1:] = (kinds[1:] != kinds[:-1]) & ~(last[:-1] & (points[:-1] == ord(" ")))
        starts |= last
        starts[inner] = True
        quotes = np.array([m.span() for m in _CONTRACTION.finditer(text)], np.int64).reshape(-1, 2)
        whole = np.searchsorted(inner, quotes[:, 0], "right") == np.searchsorted(inner, quotes[:, 1] - 1, "right")
        quotes = quotes[whole & starts[quotes[:, 0]]]
        starts[quotes[:, 0] + 1] = False
        starts[quotes[quotes[:, 1] < len(points), 1]] = True
        return starts

    def _different(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One place of each different word, and for every word the number of its place.

        Words are grouped by a hash and compared with their group's first word; those that
        differ from it stand for themselves.
        """
        if not len(begin):
            return begin, begin
        within = np.arange(len(data)) - np.repeat(begin, length)
        hashes = np.add.reduceat(self.weights[within & (len(self.weights) - 1)] * (data + np.uint64(1)), begin)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        within += np.repeat(begin[first][which], length)
        unequal = np.logical_or.reduceat(data != data.take(within, mode="clip"), begin)
        alone = np.flatnonzero(unequal | (length != length[first][which]))
        which[alone] = len(first) + np.arange(len(alone))
        return np.append(first, alone), which

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > CACHE_SIZE:
            self.known.clear()
        ids = list(map(self.known.get, words))
        fresh = [i for i, found in enumerate(ids) if found is None]
        new = [words[i] for i in fresh]
        for i, word, merged in zip(fresh, new, self._merge_all(new)):
            ids[i] = self.known[word] = merged
        return ids

    def _merge_all(self, words: list[bytes]) -> list[bytes]:
        """Merge words of one size class together, some thousands at a time."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        classes = np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        out: list[bytes] = [b""] * len(words)
        for level in np.unique(classes):
            members = np.flatnonzero(classes == level)
            step = max(1, 2**16 >> level)
            for at in range(0, len(members), step):
                chosen = members[at : at + step]
                merge = self._merge_short if 1 << level <= SHORT else self._merge
                ids, sizes = merge([words[i] for i in chosen], lengths[chosen], 1 << int(level))
                ends = np.cumsum(sizes) * 4
                data = ids.astype("<u4").tobytes()
                for i, begin, end in zip(chosen.tolist(), (ends - sizes * 4).tolist(), ends.tolist()):
                    out[i] = data[begin:end]
        return out

    def _merge_short(self, words: list[bytes], lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``_merge``, with a column per word, whose least pair is sought anew in each step."""
        n = len(words)
        filled = np.arange(width) < lengths[:, None]
        word, place = np.nonzero(filled)
        place += 1
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = np.full((width + 2, n), -1, np.int64)  # with a row before and after the words
        symbols[place, word] = self.byte_ids[data]
        places = np.arange(width + 2)[:, None]
        pairs = np.full((width + 2, n), NO_MERGE, np.int64)
        pairs[place[:-1], word[:-1]] = self._first_leaves(data, word, place)
        after = np.minimum(np.broadcast_to(places + 1, pairs.shape), width + 1)
        before = np.maximum(np.broadcast_to(places - 1, pairs.shape), 0)
        while True:
            least = pairs.min(axis=0)
            active = np.flatnonzero(least != NO_MERGE)
            if not len(active):
                break
            least = least[active]
            at = least & 0xFFFFFFFF
            right, left = after[at, active], before[at, active]
            beyond = after[right, active]
            symbols[at, active] = made = self.merged[least >> 32]
            symbols[right, active] = -1
            after[at, active], before[beyond, active] = beyond, at
            pairs[right, active] = NO_MERGE
            pairs[at, active] = self._leaf(made, symbols[beyond, active], at)
            pairs[left, active] = self._leaf(symbols[left, active], made, left)
        symbols = symbols.T
        kept = symbols >= 0
        return symbols[kept], kept.sum(axis=1)

    def _merge(self, words: list[bytes], lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs in every word at once, one per word and step.

        Each row of ``tree`` is a segment tree over one word's adjacent pairs: a leaf holds
        the pair's rank and place, or ``NO_MERGE``, an inner node the least of its two
        children, so the root is the leftmost pair of the lowest rank. A merge changes three
        leaves and the nodes above them. Merged symbols leave a gap, bridged by ``after`` and
        ``before``.
        """
        n = len(words)
        rows = np.arange(n)
        filled = np.arange(width) < lengths[:, None]
        symbols = np.full((n, width + 1), -1, np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols[:, :width][filled] = self.byte_ids[data]
        after = np.broadcast_to(np.minimum(np.arange(1, width + 2), width), (n, width + 1)).copy()
        before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).copy()
        after[rows, np.maximum(lengths - 1, 0)] = width
        tree = np.full((n, 2 * width), NO_MERGE, np.int64)
        r, c = np.nonzero(filled)
        tree[r[:-1], width + c[:-1]] = self._first_leaves(data, r, c)
        size = width
        while size > 1:
            half = size // 2
            tree[:, half:size] = np.minimum(tree[:, size : 2 * size : 2], tree[:, size + 1 : 2 * size : 2])
            size = half
        active = np.flatnonzero(tree[:, 1] != NO_MERGE)
        while len(active):
            root = tree[active, 1]
            at = root & 0xFFFFFFFF
            right = after[active, at]
            beyond = after[active, right]
            left = before[active, at]
            symbols[active, at] = made = self.merged[root >> 32]
            symbols[active, right] = -1
            after[active, at] = beyond
            before[active, beyond] = at
            self._update(tree, active, right, np.full(len(active), NO_MERGE), width)
            self._update(tree, active, at, self._leaf(made, symbols[active, beyond], at), width)
            has = left >= 0
            rest, left = active[has], left[has]
            self._update(tree, rest, left, self._leaf(symbols[rest, left], made[has], left), width)
            active = active[tree[active, 1] != NO_MERGE]
        kept = symbols[:, :width] >= 0
        return symbols[:, :width][kept], kept.sum(axis=1)

    def _first_leaves(self, data: np.ndarray, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """``_leaf`` of each byte and the next one, looked up in a table of all pairs of bytes."""
        leaves = self.byte_leaves[data[:-1] * np.int64(256) + data[1:]]
        return np.where((word[1:] == word[:-1]) & (leaves != NO_MERGE), leaves | place[:-1], NO_MERGE)

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and place of pairs as one number; ``NO_MERGE`` for pairs that never merge."""
        key = (left << 32) | right
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[found] == key), (self.ranks[found] << 32) | at, NO_MERGE)

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaf: np.ndarray, value: np.ndarray, width: int) -> None:
        node = leaf + width
        tree[rows, node] = value
        while width > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width >>= 1


def _character_kinds() -> np.ndarray:
    """For each code point whether it is white space, a letter, a number or another character."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    characters = "".join(map(chr, range(len(kinds))))
    for kind, pattern in _KINDS.items():
        for run in regex.finditer(pattern, characters):
            kinds[run.start() : run.end()] = kind
    return kinds


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte: itself if printable, else the next from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encode_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, ids, decoded``: each text's token ids and the text decoded from them.

    ``ids`` is binary, little-endian unsigned 32-bit integers. Null texts count as empty and
    give no ids; bytes that are not UTF-8 are read as U+FFFD. No special tokens are added;
    where a text holds an added token's own string, that token's id stands for it.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(docs.sparkSession, tokenizer_path))
    schema = pa.schema([(id_col, pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary.value)
        for ids, texts in text_slices(batches):
            encoded = list(bpe.encode(texts))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(encoded, pa.binary()), pa.array([bpe.decode(e) for e in encoded], pa.string())],
                schema=schema,
            )

    return text_rows(docs, id_col, text_col).mapInArrow(encode, f"`{id_col}` bigint, ids binary, decoded string")


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text as bytes, null texts as empty, for Python workers."""
    return docs.select(
        F.col(id_col).cast("bigint").alias(id_col), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")
    )


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and decoded texts of ``text_rows``, some megabytes at a time."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            end, size = start, 0
            while end < batch.num_rows and size < SLICE_CHARS:
                size += len(batch[1][end].as_buffer())
                end += 1
            texts = [t.decode("utf-8", "replace") for t in batch[1].slice(start, end - start).to_pylist()]
            yield batch[0].slice(start, end - start), texts
            start = end
