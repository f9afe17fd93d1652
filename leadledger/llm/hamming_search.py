"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each with an index from its value to the codes
that have it.  Radii of the segments grow in turn.  By then every code within
(sum of radius + 1) - 1 bits has been a candidate, so a query is done once its
k-th verified distance is no larger than that.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, SEGMENT_BITS = 4, 16
INDEX_ROWS, QUERY_ROWS = 1 << 20, 1 << 14
_FOUND = "query_id long, neighbor_id long, distance int"


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector's signs: a bit is 1 where a number is above 0.  Over 64 numbers are an error."""
    too_long = F.raise_error(F.lit("a code holds the signs of 64 numbers at most"))
    fitting = F.when(F.size(vector) > 64, too_long).otherwise(F.slice(vector, 1, 64))
    bits = F.transform(fitting, lambda x, i: F.when(x > 0, F.expr("1L")).otherwise(F.expr("0L")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, neighbor_id, distance, rank): the k codes nearest to each query, by Hamming distance, then id.

    Both tables have id and code.  A query's own id is not its neighbour.  Null
    ids and null codes take no part; repeated rows count once.  Equal codes are
    indexed once with their k + 1 smallest ids, which are all that any result
    can need.  Codes and queries are dealt into blocks of bounded size, each
    pair of blocks is searched on its own, and the best of all blocks remain.
    """
    complete = "id is not null and code is not null"
    first = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index = codes.select("id", "code").filter(complete).distinct().withColumn("place", first).filter(
        F.col("place") <= k + 1).drop("place")
    asked = queries.select("id", "code").filter(complete).distinct()
    blocks, parts = -(-codes.count() // INDEX_ROWS) or 1, -(-queries.count() // QUERY_ROWS) or 1

    def dealt(table: DataFrame, own: str, mine: int, other: str, others: int) -> DataFrame:
        key = F.pmod(F.xxhash64("code" if own == "block" else "id"), F.lit(mine)).cast("int")
        return table.withColumn(own, key).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    found = (dealt(index, "block", blocks, "part", parts).groupBy("block", "part")
             .cogroup(dealt(asked, "part", parts, "block", blocks).groupBy("block", "part"))
             .applyInArrow(lambda a, b: _search(a, b, k), _FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbor_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search(index: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    ids, codes = index.column("id").to_numpy(), index.column("code").to_numpy().astype(np.uint64)
    order = np.lexsort((ids, codes))
    ids, codes = ids[order], codes[order]
    query_ids, queries = asked.column("id").to_numpy(), asked.column("code").to_numpy().astype(np.uint64)
    distinct, first = np.unique(codes, return_index=True)
    search = _MultiIndex(distinct)
    ends = np.append(first[1:], len(codes))
    rows = []
    for query_id, query in zip(query_ids.tolist(), queries, strict=True):
        near, distance = search.nearest(query, k + 1)
        count = ends[near] - first[near]
        at = np.repeat(first[near] - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        neighbor, distance = ids[at], np.repeat(distance, count)
        other = neighbor != query_id
        neighbor, distance = neighbor[other], distance[other]
        best = np.lexsort((neighbor, distance))[:k]
        rows.append((np.full(len(best), query_id), neighbor[best], distance[best]))
    columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [np.empty(0, np.int64)] * 3
    return pa.table({"query_id": columns[0].astype(np.int64), "neighbor_id": columns[1].astype(np.int64),
                     "distance": columns[2].astype(np.int32)})


class _MultiIndex:
    """Indexes of all segments over distinct codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.shifts = [np.uint64(SEGMENT_BITS * s) for s in range(SEGMENTS)]
        values = [((codes >> s) & np.uint64(0xFFFF)).astype(np.int64) for s in self.shifts]
        self.order = [np.argsort(v, kind="stable") for v in values]
        self.begin = [np.searchsorted(v[o], np.arange((1 << SEGMENT_BITS) + 1))
                      for v, o in zip(values, self.order, strict=True)]

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of all codes no further than the k-th nearest."""
        seen = np.zeros(len(self.codes), bool)
        places, distances = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for covered in range(SEGMENTS * (SEGMENT_BITS + 1)):
            radius, segment = divmod(covered, SEGMENTS)
            value = int(query >> self.shifts[segment]) & 0xFFFF
            probes = value ^ _masks(radius)
            begin, end = self.begin[segment][probes], self.begin[segment][probes + 1]
            filled = end > begin
            begin, count = begin[filled], (end - begin)[filled]
            at = np.repeat(begin - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum()) \
                if len(begin) else np.empty(0, np.int64)
            new = self.order[segment][at]
            new = new[~seen[new]]
            seen[new] = True
            places.append(new)
            distances.append(np.bitwise_count(self.codes[new] ^ query).astype(np.int64))
            distance = np.concatenate(distances)
            if len(distance) >= k and np.partition(distance, k - 1)[k - 1] <= covered or len(distance) == len(seen):
                break
        place = np.concatenate(places)
        if len(distance) > k:
            near = distance <= np.partition(distance, k - 1)[k - 1]
            place, distance = place[near], distance[near]
        return place, distance


_known_masks: dict[int, np.ndarray] = {}


def _masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    if radius not in _known_masks:
        _known_masks[radius] = np.array([sum(1 << b for b in bits)
                                         for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)
    return _known_masks[radius]
