"""Texts of an Arrow batch as one byte array, with vectorised words and hashes.

A block holds the UTF-8 bytes of several texts end to end. Work on it runs as
NumPy passes over all bytes at once, so a task's Python time does not depend on
how many words a text has. Batches are cut so that a block stays near
``BLOCK_BYTES``; only a single longer text makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 20

#: Most rows that Spark hands to a Python worker at once. Texts are long, and
#: both sides hold a whole batch.
BATCH_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)

#: Upper-case ASCII letters mapped to lower case, other bytes to themselves.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SortedKeys:
    """Finds 64-bit hashes in a sorted array of them, from where their first bits start."""

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.keys = np.append(keys, np.uint64(2**64 - 1))  # no search runs past it
        bits = self.size.bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key, at most ``size``, and whether it is there at all."""
        at = self.starts[keys >> self.shift]
        left = np.flatnonzero(self.keys[at] < keys)
        while len(left):
            at[left] += 1
            left = left[self.keys[at[left]] < keys[left]]
        return at, (self.keys[at] == keys) & (at < self.size)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    filled = 1
    while filled < n:
        more = min(filled, n - filled)
        out[filled : filled + more] = out[:more] * np.uint64(pow(base, filled, 2**64))
        filled += more
    return out


@lru_cache(maxsize=2)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)


class TextBlock:
    """Bytes of several texts and where each starts; a null text is empty."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data, self.starts = data, starts
        self._prefix: np.ndarray | None = None

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        texts = texts.fill_null("")
        _, offsets, data = texts.buffers()
        starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if data is None or not len(texts):
            return cls(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
        return cls(np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def lower(self) -> "TextBlock":
        return TextBlock(LOWER[self.data], self.starts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def runs(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of bytes that are no separators."""
        inside = ~separators[self.data]
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.starts] = True
        begins = inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1])))
        ends = inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each begin up to its end."""
        size = 1 << max(16, int(len(self.data)).bit_length())
        powers, inverse = _power_tables(size)
        if self._prefix is None:
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * powers[: len(self.data)], out=sums[1:])
            self._prefix = sums
        return mix((self._prefix[ends] - self._prefix[begins]) * inverse[begins])


def limit_batches(spark: SparkSession) -> None:
    """Let the session send Python workers small batches from now on."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def slices(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes."""
    texts = batch.column(column).cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1] if len(texts) else []
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def text_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The same for one array of texts; an empty array gives one empty slice."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    yield from (part.column("text") for part in slices(batch, "text", limit)) if len(texts) else [texts]
