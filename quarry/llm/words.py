"""Vectorised word splitting over Arrow string columns.

Texts of a batch are handled as one byte buffer: a 256-entry table says which bytes belong to
words, so word bounds, counts and terms come from array operations instead of a Python loop.
UTF-8 bytes above 0x7F never equal an ASCII separator, so multi-byte characters stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_500_000

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """True for every byte but those in the inclusive ``ranges`` (the separators)."""
    table = np.ones(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


#: Words between white space.
SPACED = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words of letters and digits; with ``lower`` applied first, A-Z never occurs.
ALNUM = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


@dataclass
class Words:
    """Every word of a batch of texts, in order.

    ``joined`` holds the words with exactly one space after each; word ``i`` starts at
    ``bounds[i]`` and its space ends at ``bounds[i + 1]``. ``counts[r]`` is the number of
    words of text ``r``. ``data`` and ``offsets`` are the texts themselves, as from
    ``text_bytes``, and ``source[i]`` is where word ``i`` starts in them.
    """

    joined: np.ndarray
    bounds: np.ndarray
    counts: np.ndarray
    source: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def first(self) -> np.ndarray:
        """Number of the first word of each text."""
        return np.cumsum(self.counts) - self.counts

    def terms(self) -> pa.Array:
        """The words as a binary array; each value keeps the space after the word."""
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, [None, pa.py_buffer(self.bounds), pa.py_buffer(self.joined)]
        )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a newline after each, and the offset where each text starts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    newline, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    ended = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), newline, nothing)
    offsets = np.frombuffer(ended.buffers()[1], dtype=np.int64)[ended.offset : ended.offset + len(ended) + 1]
    if not len(ended):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(ended.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """All words of ``texts``; with ``lower`` only A-Z is lower-cased."""
    data, offsets = text_bytes(texts)
    if lower:
        data = ASCII_LOWER[data]
    inside = word_bytes[data]
    before = np.zeros(len(inside), dtype=bool)
    before[1:] = inside[:-1]
    source = np.flatnonzero(inside & ~before)
    after = ~inside & before
    keep = inside | after
    joined = np.where(after, np.uint8(32), data)[keep]
    lengths = np.flatnonzero(after) - source + 1
    bounds = np.zeros(len(source) + 1, dtype=np.int64)
    np.cumsum(lengths, out=bounds[1:])
    counts = np.diff(np.searchsorted(source, offsets))
    return Words(joined, bounds, counts, source, data, offsets)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``limit`` bytes of text each; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0).cast(pa.int64())) + 1
    total = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        base = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, base + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def ragged(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """A list array that deals ``values`` out by ``counts``."""
    bounds = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), values if isinstance(values, pa.Array) else pa.array(values))
