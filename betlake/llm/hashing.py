"""Words and their hashes for many texts at once.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Texts stay
in the one byte buffer that Arrow hands over; words, hashes and windows are
numpy arrays over it, so there is no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once.  A longer single text is handled alone.
CHUNK_BYTES = 2_000_000

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


def byte_hashes(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


_powers = {f: np.ones(1, dtype=np.uint64) for f in (_FACTOR, _INVERSE)}


def _power(factor: int, n: int) -> np.ndarray:
    """``factor`` to the powers ``0..n-1``, modulo 2**64."""
    known = _powers[factor]
    while len(known) < n:
        step = np.uint64(pow(factor, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    if len(known) <= 8 * CHUNK_BYTES:
        _powers[factor] = known
    return known[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, equal for equal runs anywhere.

    A polynomial over prefix sums, so the cost does not depend on run lengths.
    """
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power(_FACTOR, n), out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, n + 1)[starts] + lengths * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Words:
    """The words of consecutive texts: where each lies, and which text holds it."""

    data: np.ndarray  # bytes of all texts
    rows: np.ndarray  # first word of each text, and the number of words at the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word

    def hashes(self, lower: bool = False) -> np.ndarray:
        data = _LOWER[self.data] if lower else self.data
        return run_hashes(_BYTE_VALUES[data], self.starts, self.ends)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.rows[1:], np.diff(self.rows)) - np.arange(len(self.starts))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an array of strings (null: empty) and each text's offsets in them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, gaps: np.ndarray = _SPACES) -> Words:
    """The words of ``texts``; ``gaps`` tells for each byte value whether it separates words."""
    data, offsets = text_bytes(texts)
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # where a text begins or ends
    edge[offsets] = True
    before = np.concatenate([[False], inside])[:-1] if len(data) else inside
    after = np.concatenate([inside, [False]])[1:] if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, np.searchsorted(starts, offsets), starts, ends)


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts have about ``size`` bytes, so memory stays bounded."""
    if not batch.num_rows:
        return
    column_data = batch.column(batch.schema.get_field_index(column))
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column_data), 0), dtype=np.int64))
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def windows(word_hashes: np.ndarray, room: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``length`` words that lies within one text."""
    first = np.flatnonzero(room >= length)
    return first, run_hashes(word_hashes, first, first + length)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``values[i:i+width]`` for each full window."""
    have, out = 1, values
    while have * 2 <= width:
        out = pick(out[:-have], out[have:])
        have *= 2
    rest = width - have
    return pick(out[:len(out) - rest], out[rest:]) if rest else out
