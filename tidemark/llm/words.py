"""Words of whole Arrow batches as numpy arrays, and hashes of runs of consecutive words.

A word is a run of characters other than ASCII white space.  White space is one byte in UTF-8, so
words are found on the raw bytes of an Arrow string column, many texts at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The same words as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Bytes hashed at once; each takes about 40 bytes of memory meanwhile.
_SLICE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for every span, from one prefix sum modulo 2^64."""
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """Words of a batch of texts: text i has words first[i] to first[i + 1]."""

    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text begins in data, and the end
    starts: np.ndarray  # where each word begins in data
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + _SLICE, side="right")))
            high = self.ends[to - 1]
            out[at:to] = spans_hash(_BYTE[self.data[low:high]], self.starts[at:to] - low, self.ends[at:to] - low)
            at = to
        return out


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """The words of each text; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    n = len(texts)
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, dtype=np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
    offsets = offsets - low
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = solid[:-1]
    before[edge[:-1]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = solid[1:]
    after[edge[1:]] = False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` consecutive words of one text, and the word where it starts.

    `words` are word hashes and `first` the texts' bounds, as in `Words`.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.zeros(n + 1, dtype=np.int32)
    counts = np.diff(first)
    long = counts >= size
    np.add.at(inside, first[:-1][long], 1)
    np.add.at(inside, first[1:][long] - size + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    prefix = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=prefix[1:])
    return mix((prefix[starts + size] - prefix[starts]) * _powers(_INVERSE, n)[starts]), starts
