"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves and each half is quantised on its own, so a few centroids make many
cells. A query visits cells in order of the summed nearness of its halves to the
cell's two centroids, found with a heap, until the cells hold enough vectors; these are then ranked
by the exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.text import store

#: Vectors that one task compares with a group of queries at once.
BLOCK = 8192


@dataclass
class MultiIndex:
    """Centroids of the first and the second halves of vectors."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: the nearest centroid of either half."""
        cut = self.first.shape[1]
        near = [
            (vectors[:, part] @ c.T - (c**2).sum(1) / 2).argmax(1)
            for part, c in ((slice(None, cut), self.first), (slice(cut, None), self.second))
        ]
        return near[0] * len(self.second) + near[1]

    def visit(self, query: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
        """Cells by falling summed inner product with ``query``, until they hold ``enough`` vectors."""
        cut = self.first.shape[1]
        left, right = self.first @ query[:cut], self.second @ query[cut:]
        by_left, by_right = np.argsort(-left).tolist(), np.argsort(-right).tolist()
        heap, found, held = [(-(left.max() + right.max()), 0, 0)], [], 0
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = by_left[i] * len(self.second) + by_right[j]
            if sizes[cell]:
                found.append(cell)
                held += int(sizes[cell])
            if j + 1 < len(by_right):
                heapq.heappush(heap, (-(left[by_left[i]] + right[by_right[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < len(by_left):
                heapq.heappush(heap, (-(left[by_left[i + 1]] + right[by_right[0]]), i + 1, 0))
        return found


def centroids(points: np.ndarray, number: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spread rows."""
    number = min(number, len(np.unique(points, axis=0)))
    centres = points[np.linspace(0, len(points) - 1, number).astype(int)].copy()
    for _ in range(rounds):
        nearest = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        counts = np.bincount(nearest, minlength=number)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector as packed doubles, without null, zero and non-finite vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for size in pc.unique(pc.list_value_length(batch["embedding"])).drop_null().to_pylist():
                rows = batch.filter(pc.equal(pc.list_value_length(batch["embedding"]), size))
                table = rows["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                good = np.isfinite(table).all(1) & (table != 0).any(1)
                ids += rows["vec_id"].filter(pa.array(good)).to_pylist()
                packed += [row.tobytes() for row in table[good]]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.where("vec_id is not null").mapInArrow(pack, "vec_id long, vector binary")


def nearest(
    vectors: DataFrame, queries: str, k: int = 20, share: float = 0.7, centres: int = 12, sample: int = 20_000
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that meets the condition ``queries``.

    ``vectors`` has ``vec_id`` and ``embedding``. Centroids are fitted on at most about ``sample``
    vectors; all others are indexed too. ``share`` is the part of all vectors whose exact inner product is
    taken for a query, and more where that would be too few for ``k`` neighbours: the default finds over
    nine tenths of the true neighbours even of vectors that form no clusters, and clustered ones need far
    less. Of equal vectors only the k + 1 with the smallest ids are compared, as no
    others can be in a result. Returns ``query_id, rank, vec_id, score``, with ties going to the smaller
    id. Null, zero and non-finite vectors and rows without an id take no part, nor do vectors of another
    length than most; an id that occurs twice counts as two vectors, and never as a neighbour of itself.
    """
    rows = store(usable(vectors))
    sizes = rows.groupBy(F.length("vector").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return rows.sparkSession.createDataFrame([], schema)
    rows, total = rows.where(F.length("vector") == sizes[0]["size"]), sizes[0]["count"]
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(min(1, sample / total) * (1 << 30)))
    points = chosen.select("vector").orderBy("vector").toArrow()["vector"].to_pylist()
    points = np.frombuffer(b"".join(points or [rows.first()["vector"]])).reshape(-1, sizes[0]["size"] // 8)
    cut = max(1, points.shape[1] // 2)
    index = MultiIndex(centroids(points[:, :cut], centres), centroids(points[:, cut:], centres))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.frombuffer(b"".join(batch["vector"].to_pylist())).reshape(batch.num_rows, -1)
            yield batch.append_column("cell", pa.array(index.cells(table) if len(table) else [], pa.int32()))

    same = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    entries = store(few.mapInArrow(place, "vec_id long, vector binary, cell int"))
    held = np.zeros(len(index.first) * len(index.second), np.int64)
    for row in entries.groupBy("cell").count().collect():
        held[row["cell"]] = row["count"]
    # A query's own rows are no neighbours, so it needs to see k others besides them.
    own = entries.groupBy("vec_id").count().agg(F.max("count")).first()[0]
    parts, enough = -(-held // BLOCK), max(share * held.sum(), k + own)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.frombuffer(b"".join(batch["vector"].to_pylist())).reshape(batch.num_rows, -1)
            for low in range(0, len(table), 256):
                visits = [index.visit(query, held, enough) for query in table[low : low + 256]]
                query = np.repeat(np.arange(low, low + len(visits)), [int(parts[v].sum()) for v in visits])
                buckets = [(cell, part) for cells in visits for cell in cells for part in range(parts[cell])]
                cell, part = np.array(buckets, np.int32).reshape(-1, 2).T
                own = batch.select(["vec_id", "vector"]).take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(cell), pa.array(part)], ["query_id", "query", "cell", "part"])

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not len(asked) or not len(there):
            return pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]).empty_table()
        left = np.frombuffer(b"".join(asked["query"].to_pylist())).reshape(len(asked), -1)
        right = np.frombuffer(b"".join(there["vector"].to_pylist())).reshape(len(there), -1)
        query_ids, ids = np.asarray(asked["query_id"]), np.asarray(there["vec_id"])
        out = []
        for low in range(0, len(left), 512):
            scores = left[low : low + 512] @ right.T
            scores[query_ids[low : low + 512, None] == ids] = -np.inf
            least = -np.inf
            if len(ids) > k:
                least = np.partition(scores, len(ids) - k, 1)[:, len(ids) - k, None]
                least = least - 1e-9 * np.abs(least)
            query, near = np.nonzero((scores >= least) & (scores > -np.inf))
            out.append((query + low, near))
        query, near = (np.concatenate(x) for x in zip(*out, strict=True))
        exact = (left[query] * right[near]).sum(1)
        return pa.table({"query_id": query_ids[query], "vec_id": ids[near], "score": exact})

    splits = F.array(*(F.lit(int(x)) for x in parts)) if parts.max() > 1 else None
    part = F.lit(0) if splits is None else F.pmod(F.xxhash64("vec_id"), splits[F.col("cell")]).cast("int")
    asked = rows.where(queries).mapInArrow(route, "query_id long, query binary, cell int, part int")
    found = (
        asked.groupBy("cell", "part")
        .cogroup(entries.withColumn("part", part).groupBy("cell", "part"))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
