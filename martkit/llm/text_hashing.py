"""Vectorized hashing of words and byte strings over the Arrow batches of a text column.

Texts are handled as UTF-8 bytes in blocks of bounded size, so memory follows
the block size and the longest single text, never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20  # hashing takes some 50 times as much memory
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Consecutive rows of a batch: their bytes end to end, and where each text begins."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """Hash of every word, the row it stands in (from the block's first), and each row's first word."""

    hashes: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a batch in blocks of about ``limit`` bytes; NULL counts as empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def byte_classes(separators: bytes) -> np.ndarray:
    """Table that tells for each byte whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    if n:
        factors[0] = 1
    return np.cumprod(factors)


def hash_ranges(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of all values from each begin up to its end, in their order."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[end] - sums[begin]) * _powers(_INVERSE, len(values) + 1)[begin])


def _letters() -> np.ndarray:
    """A random-looking value per byte; capital A-Z share those of a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64))
    table[65:91] = table[97:123]
    return table


_LETTERS = _letters()


def hash_words(block: Block, in_word: np.ndarray) -> Words:
    """Find and hash the words of a block, with A-Z read as a-z."""
    data, starts = block.data, block.starts
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = starts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = hash_ranges(_LETTERS[data], begin, end)
    bounds = np.searchsorted(begin, starts)
    return Words(hashes, np.repeat(np.arange(len(starts) - 1), np.diff(bounds)), bounds)


def hash_text_words(text: str, in_word: np.ndarray) -> np.ndarray:
    """Word hashes of one text."""
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_words(Block(0, 1, data, np.array([0, len(data)])), in_word).hashes


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words from each position on (shorter by ``length - 1``)."""
    n = max(0, len(words) - length + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(length):
        runs = mix(runs + words[k : k + n] + np.uint64(k))
    return runs


