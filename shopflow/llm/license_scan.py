"""License notices inside documents, found by MinHash over overlapping windows of text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files
from math import ceil, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopflow.llm.bpe import text_rows

_GNU = "terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
#: Short notices by which texts and source files declare their license. Those that differ in a
#: version or one word only are cut to a length at which that word decides.
NOTICES = {
    "AGPL-3.0": [_GNU.format("Affero General Public License", 3)],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD": ["Use of this source code is governed by a BSD-style license"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "GPL-2.0": [_GNU.format("General Public License", 2)],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        _GNU.format("General Public License", 3),
    ],
    "LGPL-2.1": [_GNU.format("Lesser General Public License", 2.1)],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", 3)],
    "MIT": ["Released under the MIT License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
#: Probability with which a window that holds a notice shares a band with it, at least.
FIND = 0.999
SLICE_BYTES = 4_000_000
NONE = np.uint64(2**64 - 1)
#: Bytes that belong to words; others but the dot separate words, and A-Z are lower-cased.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@dataclass
class _Class:
    """Templates of similar length, the window that holds any of them whole, and their band keys."""

    span: int
    factors: np.ndarray
    names: list[str]
    shingles: list[set]
    bands: np.ndarray  # permutations x templates


def words_of(text: bytes) -> list[bytes]:
    """Words without case and punctuation."""
    return text.translate(_WORDS).split()


def known_licenses() -> dict[str, list[str]]:
    """Every license with its short notices and, where ``license_texts`` holds it, its text.

    ``BSD`` stands for all licenses with the two clauses that these have in common.
    """
    known = {name: list(notices) for name, notices in NOTICES.items()}
    for file in files("shopflow.llm").joinpath("license_texts").iterdir():
        known.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return known


def find_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """``id_col, license, containment, first_word, n_windows``: each document's licenses.

    ``templates`` gives the texts that declare each license, by default ``known_licenses()``. A
    document has a license when one window of its words contains at least ``containment`` of the
    shingles of one of these texts, compared word by word. ``containment`` and ``first_word``
    (words before the window) are those of the best window, the first of equals; ``n_windows``
    counts all. Templates shorter than ``shingle_words`` are one shingle; empty ones are an error.
    Null and empty texts, and null ids, need no care: the former hold nothing, the latter are
    returned as null. Repeated rows give repeated results.

    Windows are twice as long as the longest template of a size class and overlap by half, so
    one of them holds any occurrence. A band is one MinHash value. The number of bands follows
    from the least similarity between a template and a window that contains it: they share one
    with a probability of ``FIND`` or more. Only such pairs are compared in full.
    """
    classes = _prepare(known_licenses() if templates is None else templates, shingle_words, containment)
    schema = pa.schema([
        (id_col, pa.int64()), ("license", pa.string()), ("containment", pa.float64()),
        ("first_word", pa.int64()), ("n_windows", pa.int64()),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts, size = [], 0
                while start + len(texts) < batch.num_rows and size < SLICE_BYTES:
                    texts.append(words_of(batch[1][start + len(texts)].as_py()))
                    size += len(batch[1][start + len(texts) - 1].as_buffer())
                found = sorted(_scan(texts, classes, shingle_words, containment).items())
                rows = [(batch[0][start + doc].as_py(), name, *match) for (doc, name), match in found]
                columns = zip(*rows) if rows else [[] for _ in schema]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
                start += len(texts)

    columns = f"`{id_col}` bigint, license string, containment double, first_word bigint, n_windows bigint"
    return text_rows(docs, id_col, text_col).mapInArrow(scan, columns)


def bands_needed(template_shingles: int, window_shingles: int, containment: float) -> int:
    """One-value bands for a ``FIND`` chance that a template and a window containing it share one."""
    shared = ceil(containment * template_shingles)
    similarity = shared / (template_shingles + window_shingles - shared)
    return ceil(log(1 - FIND) / log(1 - similarity)) if similarity < 1 else 1


def _prepare(templates: dict[str, list[str]], k: int, containment: float) -> list[_Class]:
    by_size: dict[int, list[tuple[str, list[bytes]]]] = {}
    for name, text in ((name, text) for name, texts in templates.items() for text in texts):
        words = words_of(text.encode())
        if not words:
            raise ValueError(f"template {name!r} has no words")
        by_size.setdefault(max(len(words), k).bit_length(), []).append((name, words))
    classes = []
    for group in by_size.values():
        span = max(k, *(len(words) for _, words in group))
        shingles = [set(_shingles(words, k)) for _, words in group]
        bands = max(bands_needed(len(s), 2 * span, containment) for s in shingles)
        factors = np.random.default_rng(span).integers(1, 2**63, bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        hashes = [_hashes(words, k) for _, words in group]
        values = np.array([[_mixed(h, f).min() for h in hashes] for f in factors])
        classes.append(_Class(span, factors, [name for name, _ in group], shingles, values))
    return classes


def _shingles(words: list[bytes], k: int) -> list[tuple]:
    return [tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]


def _hashes(words: list[bytes], k: int) -> np.ndarray:
    """A hash of the ``k`` words from each word on; a shorter text gives one."""
    each = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    total = np.zeros(max(1, len(words) - k + 1), np.uint64)
    for i in range(min(k, len(words))):
        total = total * np.uint64(0x9E3779B97F4A7C15) + each[i : i + len(total)]
    return total


def _mixed(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
    mixed = hashes * factor
    return (mixed ^ (mixed >> np.uint64(32))) * factor


def _scan(texts: list[list[bytes]], classes: list[_Class], k: int, containment: float) -> dict:
    """Best match by text and license. All texts are laid end to end; no shingle or window crosses them."""
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    words = [w for t in texts for w in t]
    found: dict = {}
    if not words:
        return found
    hashes = np.zeros(len(words), np.uint64)
    complete = _hashes(words, k)
    hashes[: len(complete)] = complete
    valid = np.repeat(ends, lengths) - np.arange(len(words)) >= k
    # A text of fewer words than a shingle is one shingle of its own, as a short template is.
    for doc in np.flatnonzero((lengths > 0) & (lengths < k)):
        hashes[starts[doc]], valid[starts[doc]] = _hashes(texts[doc], k)[0], True
    for c in classes:
        blocks = -(-lengths // c.span)
        doc_of = np.repeat(np.arange(len(texts)), blocks)
        first = (np.arange(len(doc_of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * c.span
        last = np.append(doc_of[1:] != doc_of[:-1], True)
        hit: set[tuple[int, int]] = set()
        for factor, keys in zip(c.factors, c.bands):
            mixed = np.where(valid, _mixed(hashes, factor), NONE)
            least = np.minimum.reduceat(mixed, starts[doc_of] + first)
            least = np.minimum(least, np.where(last, NONE, np.append(least[1:], NONE)))
            for t, key in enumerate(keys):
                hit.update((b, t) for b in np.flatnonzero(least == key).tolist())
        for block, t in sorted(hit):
            doc, begin = int(doc_of[block]), int(first[block])
            inside = _shingles(texts[doc][begin : begin + 2 * c.span], k)
            part = len(c.shingles[t].intersection(inside)) / len(c.shingles[t])
            if part >= containment:
                best, place, windows = found.get((doc, c.names[t]), (0.0, 0, 0))
                best, place = max((best, -place), (part, -begin))
                found[doc, c.names[t]] = (best, -place, windows + 1)
    return found
