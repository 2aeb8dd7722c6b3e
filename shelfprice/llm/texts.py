"""Array views of text columns: words, lines and hashes of whole Arrow batches.

Texts reach Python in Arrow batches. The helpers below treat the UTF-8 bytes of
many texts as one numpy array, so that splitting and hashing cost a few array
passes instead of a Python call for each word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
#: Where the C library has it, returns the memory of freed objects to the system.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser), so that any bits can serve as a hash."""
    x = values.astype(np.uint64, copy=True)
    x += np.uint64((int(seed) * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(256))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash factor ('up') or of its inverse ('down'), kept between calls."""
    if len(_powers[kind]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), _FACTOR if kind == "up" else _INVERSE)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return _powers[kind][:n]


class Texts:
    """The UTF-8 bytes of some texts in one array; text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.rows, self.data, self.offsets = rows, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words (runs without ASCII white space), and each text's first word."""
        inside = ~WHITE[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal spans have equal hashes in every batch."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
        np.cumsum(codes[self.data] * _power("up", len(self.data)), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts] + (ends - starts).astype(np.uint64))


def release_memory() -> None:
    """Return memory that is no longer used to the system: Spark keeps idle Python workers, each with what it holds."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def texts(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut batches into slices of about `limit` bytes of text; nulls count as empty texts.

    A text is never cut: one longer than the limit makes a slice of its own. Unused memory is
    released after each batch.
    """
    for batch in batches:
        values = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, places, content = values.buffers()
        offsets = np.frombuffer(places, np.int64)[values.offset : values.offset + len(values) + 1]
        data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(values):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            to = min(to, len(values))
            yield Texts(batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to
        release_memory()


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive word hashes; runs may cross text borders."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * _FACTOR + words[i : len(words) - size + 1 + i]
    return mix(total, size)


def shingle_sets(slice_: Texts, size: int) -> Iterator[np.ndarray]:
    """Each text's set of word shingles as sorted hashes, A-Z in lower case.

    A text of fewer than `size` words has its whole word sequence as its only shingle;
    one without words has an empty set.
    """
    starts, ends, first = slice_.words()
    words = slice_.hashes(starts, ends, lower=True)
    runs = shingles(words, size)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            yield shingles(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)
