"""Packs token ids of documents into fixed-length training sequences and writes them as binary matrices.

A document longer than a sequence fills whole sequences first; what is left of it is packed with the
rest of other documents, longest first, each into the fullest open sequence that still has room. Open
sequences are found by a segment tree over their free places. No token is dropped or changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.sentencepiece import encoder
from folio.llm.text import list_array, ragged

#: Tokens that are packed together; bounds a task's memory at any partition size.
POOL = 1 << 21

PACKED = (
    "n_rows int, ids binary, positions binary, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


class OpenSequences:
    """Open sequences by their free places, with the fullest one that fits found in logarithmic time."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.tree = bytearray(2 * self.leaves)
        self.waiting: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, free: int, sequence: int) -> None:
        self.waiting[free].append(sequence)
        node = free + self.leaves
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns the free places and number of the fullest sequence with ``need`` places."""
        node, tree = need + self.leaves, self.tree
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not tree[node]
        free = node - self.leaves
        sequence = self.waiting[free].pop()
        if not self.waiting[free]:
            tree[node] = 0
            while node > 1 and not tree[node ^ 1]:
                node >>= 1
                tree[node] = 0
        return free, sequence


def pack(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit-decreasing: the sequence of each item and its place there. No item may exceed ``length``."""
    sequence, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, spaces = 0, OpenSequences(length)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        free, number = spaces.take(need) or (length, opened)
        opened += number == opened
        sequence[item], place[item] = number, length - free
        if free > need:
            spaces.put(free - need, number)
    return sequence, place


def matrices(
    ids: np.ndarray, numbers: np.ndarray, doc_ids: pa.Array, length: int, rows: int, pad: int
) -> Iterator[pa.RecordBatch]:
    """Packed matrices of at most ``rows`` sequences for documents with ``numbers`` ids each."""
    parts = -(-numbers // length)
    doc = np.repeat(np.arange(len(numbers)), parts)
    offset = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * length
    size = np.minimum(numbers[doc] - offset, length)
    begin = (np.cumsum(numbers) - numbers)[doc] + offset
    sequence, place = pack(size, length)
    order = np.lexsort((place, sequence))
    total = int(sequence.max(initial=-1)) + 1
    edges = np.searchsorted(sequence[order], np.arange(0, total + rows, rows))
    for number, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        own = order[low:high]
        height = min(rows, total - number * rows)
        at = (sequence[own] - number * rows) * length + place[own]
        matrix = np.full(height * length, pad, np.int32)
        positions = np.zeros(height * length, np.int32)
        cells = ragged(at, size[own])
        matrix[cells] = ids[ragged(begin[own], size[own])]
        ends = np.append(at[1:], height * length)
        gaps = np.flatnonzero(at + size[own] < ends)
        starts = np.concatenate((at, (at + size[own])[gaps]))
        by_start = np.argsort(starts, kind="stable")
        bounds = np.append(starts[by_start], height * length)
        positions[:] = ragged(np.zeros(len(starts), np.int64), np.diff(bounds))
        names = pa.array(np.concatenate((doc[own], np.full(len(gaps), -1)))[by_start])
        names = doc_ids.take(pc.if_else(pc.equal(names, -1), None, names))
        offsets = np.concatenate((offset[own], np.full(len(gaps), -1)))[by_start]
        columns = [
            pa.array([height], pa.int32()),
            pa.array([matrix.tobytes()], pa.binary()),
            pa.array([positions.tobytes()], pa.binary()),
            list_array(bounds, [len(bounds)], pa.int32()),
            list_array(names, [len(names)], pa.int64()),
            list_array(offsets, [len(offsets)], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(
            columns, ["n_rows", "ids", "positions", "cu_seqlens", "doc_ids", "doc_offsets"]
        )


def packer(length: int, rows: int, pad: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns record batches of ``doc_id, ids`` into packed matrices; see ``pack_sequences``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, numbers, doc_ids, tokens = [], [], [], 0
        for batch in batches:
            lists = batch["ids"]
            ids.append(np.array(lists.flatten(), np.int32))
            numbers.append(np.asarray(pc.fill_null(pc.list_value_length(lists), 0)).astype(np.int64))
            doc_ids.append(batch["doc_id"])
            tokens += len(ids[-1])
            if tokens >= POOL:
                yield from matrices(*map(np.concatenate, (ids, numbers)), pa.concat_arrays(doc_ids), length, rows, pad)
                ids, numbers, doc_ids, tokens = [], [], [], 0
        if tokens:
            yield from matrices(*map(np.concatenate, (ids, numbers)), pa.concat_arrays(doc_ids), length, rows, pad)

    return run


def pack_sequences(encoded: DataFrame, length: int = 2048, rows: int = 64, pad: int = 0) -> DataFrame:
    """Packs ``encoded`` (``doc_id, ids``) into matrices of up to ``rows`` sequences of ``length`` ids.

    Each returned row is one matrix: ``ids`` and ``positions`` are row-major little-endian 32-bit
    integers, with positions starting again at 0 in every segment. ``cu_seqlens`` has the start of each
    segment in the matrix and its end; ``doc_ids`` and ``doc_offsets`` tell which part of which document
    a segment is. Free places at the end of a sequence are filled with ``pad`` and make up a segment of
    their own, with offset -1. Documents with null or no ids have no segment; a row that occurs twice is
    packed twice. Tasks pack their own documents, so each leaves a few sequences partly filled.
    """
    kept = encoded.select(F.col("doc_id").cast("long"), "ids").where(F.size("ids") > 0)
    return kept.mapInArrow(packer(length, rows, pad), PACKED)


def pack_texts(
    docs: DataFrame, length: int = 2048, rows: int = 64, pad: int = 0, model: str | None = None
) -> DataFrame:
    """Encodes the texts of ``docs`` (``doc_id, text``) and packs them as ``pack_sequences`` does.

    Both steps share one Python worker, so the ids never pass through the JVM and a task holds one pool
    of them at a time.
    """
    encode, pack = encoder(model), packer(length, rows, pad)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(lambda batches: pack(encode(batches)), PACKED)


def save_packed(packed: DataFrame, path: str) -> DataFrame:
    """Stores packed matrices in the new folder ``path`` and reads them back.

    Each task writes its own Parquet files with the matrices as bytes, so the folder must be one that all
    executors share. A folder that already exists is left as it is, and the call fails.
    """
    packed.write.parquet(path)
    return packed.sparkSession.read.schema(packed.schema).parquet(path)
