"""Exact search for the highest inner products within score windows, by packed trees of boxes.

Spark deals the vectors out in slabs along the coordinate that varies most.
Each slab is packed into a tree by sorting and tiling: neighbours share a leaf,
and every node keeps the least and greatest value of each coordinate below it.
These give an interval that holds all its inner products with a query.  A queue
opens the most promising node first, and only for those queries whose window
the interval meets and whose kth score so far isn't out of its reach.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger.session import store

#: Vectors in a leaf, children of a node, and vectors in a slab at least and at most.
LEAF, FANOUT, SLAB = 128, 8, (2048, 16384)
#: Queries that one task takes at once.
BLOCK = 8192
LEAST, MOST = -(1 << 62), 1 << 62
_SLABS = "slab int, ids binary, labels binary, vectors binary, width int"
_FOUND = "own long, part long, id long, score long"


def _tiled(vectors: np.ndarray, rows: np.ndarray, leaf: int) -> list[np.ndarray]:
    """``rows`` in leaves: cut at the middle of the widest coordinate until they fit."""
    if len(rows) <= leaf:
        return [rows]
    part = vectors[rows]
    order = np.argsort(part[:, np.argmax(part.max(0) - part.min(0))], kind="stable")
    half = leaf * ((len(rows) + leaf) // (2 * leaf))
    return _tiled(vectors, rows[order[:half]], leaf) + _tiled(vectors, rows[order[half:]], leaf)


class BoxTree:
    """One slab of vectors with the boxes above them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        edges = np.append(np.arange(0, len(ids), leaf), len(ids))
        #: Levels from the leaves up: first child (row or node) of each node, least and greatest coordinates.
        self.levels = [(edges, np.minimum.reduceat(vectors, edges[:-1]), np.maximum.reduceat(vectors, edges[:-1]))]
        while len(self.levels[-1][0]) > 2:
            _, least, greatest = self.levels[-1]
            edges = np.append(np.arange(0, len(least), FANOUT), len(least))
            self.levels.append((edges, np.minimum.reduceat(least, edges[:-1]), np.maximum.reduceat(greatest, edges[:-1])))

    def search(self, queries: np.ndarray, own: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, id, score) of the k highest scores within each query's window; ties go to smaller ids.

        Only vectors of the query's label count, or only those of other labels,
        and never the one whose id is the query's own.
        """
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        found = (np.empty(0, np.int64),) * 3
        floor = low.copy()
        number, queue = count(), []

        def offer(level: int, node: int, rows: np.ndarray) -> None:
            _, least, greatest = self.levels[level]
            reach = up[rows] @ greatest[node] + down[rows] @ least[node]
            met = (reach >= floor[rows]) & (up[rows] @ least[node] + down[rows] @ greatest[node] <= high[rows])
            if met.any():
                heapq.heappush(queue, (-int(reach[met].max()), next(number), level, node, rows[met], reach[met]))

        offer(len(self.levels) - 1, 0, np.arange(len(queries)))
        while queue:
            _, _, level, node, rows, reach = heapq.heappop(queue)
            rows = rows[reach >= floor[rows]]
            if not len(rows):
                continue
            first, end = self.levels[level][0][node:node + 2]
            if level:
                for child in range(first, end):
                    offer(level - 1, child, rows)
                continue
            scores = queries[rows] @ self.vectors[first:end].T
            fits = (scores >= floor[rows, None]) & (scores <= high[rows, None])
            fits &= (self.labels[first:end] == labels[rows, None]) == same_label
            fits &= self.ids[first:end] != own[rows, None]
            at, column = np.nonzero(fits)
            if len(at):
                new = rows[at], self.ids[first:end][column], scores[at, column].astype(np.int64)
                found = _best([np.concatenate(pair) for pair in zip(found, new, strict=True)], k)
                row, _, score = found
                kth = np.flatnonzero(row[k - 1:] == row[:len(row) - k + 1]) + k - 1
                floor[row[kth]] = score[kth]
        return found


def _best(found: list[np.ndarray], k: int) -> tuple[np.ndarray, ...]:
    """The first k entries of every query, by score and then by id."""
    row, name, score = found
    order = np.lexsort((name, -score, row))
    row = row[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], name[order][kept], score[order][kept]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix, filled up with zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def pack_slabs(points: DataFrame) -> DataFrame:
    """Slabs of ``points`` (id, label, vector of longs), packed and stored under the shared checkpoint folder.

    Ids must be unique.  Shorter vectors are filled up with zeros.
    """
    size = points.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 0
    slabs = -(-size["rows"] // min(max(size["rows"] // 16, SLAB[0]), SLAB[1])) or 1
    spread = points.agg(*[F.stddev_pop(F.get("vector", F.lit(i))) for i in range(width)]).first() if width else ()
    widest = max(range(width), key=lambda i: spread[i] or 0, default=0)

    def packed(batches):
        parts = [pa.Table.from_batches([b]) for b in batches]
        if not (rows := sum(p.num_rows for p in parts)):
            return
        table = pa.concat_tables(parts)
        vectors = _matrix(table["vector"], width)
        order = np.concatenate(_tiled(vectors, np.arange(rows), LEAF)) if width else np.arange(rows)
        ids, labels = (table[c].to_numpy()[order].astype(np.int64) for c in ("id", "label"))
        number = TaskContext.get().partitionId()
        yield pa.record_batch([pa.array([number], pa.int32()), *[pa.array([a.tobytes()]) for a in (ids, labels, vectors[order])],
                               pa.array([width], pa.int32())], ["slab", "ids", "labels", "vectors", "width"])

    # equal vectors may fill more than a slab, so ids part them
    dealt = points.select("id", "label", "vector").repartitionByRange(slabs, F.get("vector", F.lit(widest)), "id")
    return store(dealt.mapInArrow(packed, _SLABS), "slabs")


def highest_products(slabs: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(own, part, id, score, rank): the k highest inner products of each query within its window, over all slabs.

    ``queries`` has own (the id it never finds), part (several queries may
    share an id), label, vector, low and high (the window, both ends included).
    """
    n_slabs = (slabs.agg(F.max("slab")).first()[0] or 0) + 1
    blocks = max(1, -(-queries.count() // BLOCK))

    def search(packed: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["own", "part", "id", "score"]
        if not packed.num_rows or not asked.num_rows:
            return pa.table([pa.array([], pa.int64())] * 4, names)
        slab = packed.to_pylist()[0]
        ids, labels, flat = (np.frombuffer(slab[c], np.int64) for c in ("ids", "labels", "vectors"))
        vectors, wanted = flat.reshape(len(ids), slab["width"]), _matrix(asked["vector"], slab["width"])
        # products of whole numbers are exact in doubles below 2**53, and much faster there
        most = int(np.abs(vectors).max(initial=0)) * int(np.abs(wanted).max(initial=0)) * slab["width"]
        if most >= MOST:
            raise OverflowError("the scores of these vectors don't fit into a long")
        kind = np.float64 if most < 1 << 53 else np.int64
        own, part, marks, low, high = (asked[c].to_numpy() for c in ("own", "part", "label", "low", "high"))
        row, name, score = BoxTree(ids, labels, vectors.astype(kind)).search(
            wanted.astype(kind), own, marks, low, high, k, same_label)
        return pa.table([own[row], part[row], name, score], names)

    asked = queries.select("own", "part", "label", "vector", "low", "high",
                           F.pmod(F.xxhash64("own"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(n_slabs - 1))).alias("slab"))
    packed = slabs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = packed.groupBy("slab", "block").cogroup(asked.groupBy("slab", "block")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("own", "part").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
