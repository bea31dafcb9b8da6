"""Vectorised splitting and hashing of whole texts inside Spark tasks.

A batch of texts is handled as one byte buffer. Words are the runs of bytes
other than blank, tab, line feed, vertical tab, form feed and carriage return;
a word never spans two texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
_PAD = 64
_LONG_WORD = 256
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# White space and ASCII punctuation.
PUNCTUATION = SPACE.copy()
PUNCTUATION[[ord(c) for c in string.punctuation]] = True

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` so that each part holds at most ``max_bytes`` of ``column``, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


@dataclass
class Bytes:
    """The UTF-8 bytes of several texts, one after another; nulls are empty."""

    data: np.ndarray  # padded at the end, so that eight bytes can be read anywhere
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]

    @property
    def size(self) -> int:
        return int(self.bounds[-1])

    def lanes(self) -> np.ndarray:
        """The eight bytes from every position on, as little-endian integers."""
        return np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))


def text_bytes(texts: pa.Array) -> Bytes:
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(filled) else (0, 0)
    data = np.zeros(last - first + _PAD, np.uint8)
    if last > first:
        data[: last - first] = np.frombuffer(filled.buffers()[2], np.uint8)[first:last]
    return Bytes(data, offsets - first if len(filled) else np.zeros(1, np.int64))


@dataclass
class Words:
    """The words of several texts."""

    text: Bytes
    start: np.ndarray  # of each word, in the byte buffer
    end: np.ndarray
    first: np.ndarray  # text i has the words first[i]:first[i + 1]

    def __len__(self) -> int:
        return len(self.start)

    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def word(self, i: int) -> bytes:
        return self.text.data[self.start[i] : self.end[i]].tobytes()


def split_words(text: Bytes, between: np.ndarray = SPACE) -> Words:
    """``between`` marks the bytes that separate words."""
    n = text.size
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~between[text.data[:n]]
    edge = np.zeros(n + 1, bool)
    edge[text.bounds] = True
    begins = solid[1:] & (~solid[:-1] | edge)
    ends = solid[:-1] & (~solid[1:] | edge)
    start = np.flatnonzero(begins)
    return Words(text, start, np.flatnonzero(ends), np.searchsorted(start, text.bounds))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two 64-bit values, in order."""
    x = (a ^ (a >> np.uint64(32))) * _M1 + b
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word."""
    size = words.end - words.start
    out = size.astype(np.uint64)
    lanes = words.text.lanes()
    todo, at = np.flatnonzero(size <= _LONG_WORD), 0
    while len(todo):
        left = size[todo] - at
        lane = lanes[words.start[todo] + at]
        short = left < 8
        lane[short] <<= (8 * (8 - left[short])).astype(np.uint64)
        out[todo] = mix(out[todo], lane)
        todo, at = todo[left > 8], at + 8
    for i in np.flatnonzero(size > _LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(words.word(i))
    return out


def window_hashes(keys: np.ndarray, width: int) -> np.ndarray:
    """Hash of keys[i:i + width] for every i at which such a window fits."""
    out, covered, power, size = None, 0, keys, 1
    while width:
        if width & 1:
            n = max(0, len(power) - covered)
            out = power if out is None else mix(out[:n], power[covered : covered + len(out)])
            covered += size
        width >>= 1
        if width:
            power, size = mix(power[:-size], power[size:]) if len(power) > size else power[:0], size * 2
    return out


def fits(first: np.ndarray, width: int) -> np.ndarray:
    """Positions at which ``width`` consecutive items lie within one text."""
    last = np.repeat(first[1:], np.diff(first))
    n = max(0, len(last) - width + 1)
    return np.flatnonzero(np.arange(n) + width <= last[:n])


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Mask over ``size`` items: covered by a window of ``width`` items at one of the distinct ``starts``."""
    step = np.zeros(size + 1, np.int32)
    step[starts] += 1
    step[starts + width] -= 1
    return np.cumsum(step[:-1]) > 0
