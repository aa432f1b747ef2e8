"""Split whole Arrow batches of texts into words and hash word windows, without a loop per word.

A word is a run of characters other than the space and the five ASCII control spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of several texts: ``vocabulary[codes[i]]`` is word i; text k has words starts[k]:starts[k+1]."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each, so that working memory follows the text, not the row count.

    After the last range, memory that Arrow holds in reserve goes back to the system, as
    idle workers would keep it.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    bounds = [0, *cuts.tolist(), len(texts)]
    yield from ((a, b) for a, b in zip(bounds, bounds[1:]) if a < b)
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Words of every text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))]).astype(np.int64)
    coded = flat.filter(filled).dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, before[offsets - offsets[0]])


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word, equal in every process."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(map(digest, vocabulary.cast(pa.binary()).to_pylist()), np.uint64, len(vocabulary))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed one-to-one mapping)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def window_hashes(hashes: np.ndarray, width: int, factor: np.uint64 = _STEP) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive word hashes; shorter input has none."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].astype(np.uint64, copy=True)
    for shift in range(1, width):
        total *= factor
        total += hashes[shift : shift + count]
    return scramble(total)


def windows_within(words: Words, width: int) -> np.ndarray:
    """Positions at which a window of ``width`` words lies inside one text."""
    room = np.repeat(words.starts[1:], np.diff(words.starts)) - np.arange(len(words.codes))
    return np.flatnonzero(room >= width)


def count_ascii(texts: pa.Array, characters: str) -> np.ndarray:
    """How many of the given ASCII characters each text holds; texts are strings without nulls."""
    offsets = np.frombuffer(texts.buffers()[1] or bytes(4), np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(len(texts), np.int64)
    listed = np.zeros(256, bool)
    listed[list(characters.encode())] = True
    found = np.flatnonzero(listed[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]])
    return np.diff(np.searchsorted(found, offsets - offsets[0]))
