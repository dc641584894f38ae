"""Words of a batch of texts as NumPy arrays, and stored intermediate tables.

A batch of texts is one UTF-8 byte buffer with offsets. Every separator used by the operators is an
ASCII byte, and such bytes never occur inside a multi-byte character, so words are found by looking
up single bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from folio.session import checkpoint_root

CHUNK_BYTES = 4 << 20
#: Masks for the first 0 to 8 bytes of a little-endian 64-bit number.
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)


def _byte_table(separators: Iterable[int], lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs without white space; the letters stay as they are.
SPACED = _byte_table([0x20, *range(0x09, 0x0E)], lower=False)
#: The same with A-Z in lower case.
SPACED_LOWER = _byte_table([0x20, *range(0x09, 0x0E)], lower=True)
#: Words of letters, digits and non-ASCII characters, with A-Z in lower case.
ALPHANUMERIC_LOWER = _byte_table(
    [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True
)


@dataclass
class Words:
    """Words of several texts: word i is ``data[starts[i]:stops[i]]``; text d has the words from
    ``bounds[d]`` to ``bounds[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taking eight bytes of all words at a time."""
        lengths = self.stops - self.starts
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        out = scramble(lengths.astype(np.uint64) + BASE)
        live, done = np.arange(len(out)), 0
        while len(live):
            rest = lengths[live] - done
            part = eight[self.starts[live] + done] & FIRST_BYTES[np.minimum(rest, 8)]
            out[live] = scramble(out[live] * BASE ^ part)
            live, done = live[rest > 8], done + 8
        return out


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive values (n - 1 fewer than there are values)."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * BASE + hashes[k : k + size]
    return scramble(out)


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offset of each text in them; a null is an empty text."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, table: np.ndarray) -> Words:
    """Splits texts at the bytes that ``table`` maps to 0."""
    data, offsets = raw(texts)
    data = table[data]
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(data, 0, out=inside[:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | edge))
    stops = np.flatnonzero(before & (~inside | edge))
    return Words(data, starts, stops, np.searchsorted(starts, offsets))


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``limit`` bytes of text; a longer text stays whole."""
    for batch in batches:
        _, offsets = raw(batch[column])
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
    # waiting workers would keep this memory from the tasks of others
    pa.default_memory_pool().release_unused()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    first = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - first, lengths)


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column from its flat values and the length of each list."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def store(df: DataFrame) -> DataFrame:
    """Writes ``df`` to a new folder of the shared checkpoint folder and reads it back.

    The plan is computed once, later steps survive lost executors, and the rows cannot change
    between two readings. The folders stay until the cluster clears its checkpoint folder.
    """
    path = f"{checkpoint_root(df.sparkSession)}/folio-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
