"""Words of Arrow text batches as numpy arrays, and shuffles of packed arrays.

A word is a run of bytes other than the six ASCII blanks, so words never need
to become Python strings: one pass over the UTF-8 buffer of a batch gives their
places and 64-bit hashes.  Distinct words or windows of words get equal hashes
with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a batch: row, hash, and first and past-the-end byte in the batch's text buffer."""

    row: np.ndarray
    value: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls while short."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 1 << 22:
            _powers[base] = known
    return known[:n]


def _range_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for many ranges at once."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(base, n), out=total[1:])
    back = _power(pow(base, -1, 1 << 64), n + 1)
    return mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


def text_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of texts with nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column, "").cast(pa.large_string())


def text_slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each; a longer text stands alone."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + size, "right")) - 1)
        yield low, high
        low = high


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an array from ``text_array``, and where each text begins; one more entry than texts."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of data[start:end] for many ranges; ``fold_case`` takes A-Z as a-z."""
    return _range_hash((_FOLDED if fold_case else _VALUES)[data], start, end, _BYTE_BASE)


def find_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """All words of an array from ``text_array``; ``fold_case`` hashes A-Z as a-z.

    Hashing takes some forty bytes of memory for a byte of text, so it goes
    through long arrays in slices.
    """
    bounds = text_bytes(texts)[1]
    parts = []
    for low, high in text_slices(texts):
        part = _find_words(texts.slice(low, high - low), fold_case)
        parts.append((part.row + low, part.value, part.start + bounds[low], part.end + bounds[low]))
    if not parts:
        return _find_words(texts, fold_case)
    return Words(*parts[0]) if len(parts) == 1 else Words(*map(np.concatenate, zip(*parts, strict=True)))


def _find_words(texts: pa.Array, fold_case: bool) -> Words:
    data, bounds = text_bytes(texts)
    inside = ~_BLANK[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    head, tail = bounds[:-1][filled], bounds[1:][filled] - 1
    first[head], last[tail] = inside[head], inside[tail]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(bounds, start, "right") - 1
    return Words(row, byte_hashes(data, start, end, fold_case), start, end)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive values, by the first one's place."""
    start = np.arange(max(0, len(values) - width + 1))
    return _range_hash(values, start, start + width, _WORD_BASE)


def row_ranges(row: np.ndarray, rows: int) -> np.ndarray:
    """Where each row's words begin; one more entry than rows."""
    return np.searchsorted(row, np.arange(rows + 1))


def bucket_count(docs: DataFrame) -> int:
    """Number of shuffle buckets for packed arrays: it follows the input's size.

    A scan gives one partition for each stretch of input, and eight buckets a
    partition keep what one task gathers at some tens of megabytes.
    """
    wanted = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(wanted, 8 * docs.rdd.getNumPartitions())


PACKED = "bucket int, kind int, payload binary"


def bucket_cuts(buckets: int) -> np.ndarray:
    """The first key of every bucket but the first; buckets divide the 64-bit keys evenly."""
    return np.array([((b << 64) + buckets - 1) // buckets for b in range(1, buckets)], np.uint64)


def pack(keys: np.ndarray, columns: list[np.ndarray], buckets: int, kind: int = 0,
         dealt_by: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows (bucket, kind, payload) of entries in order of their 64-bit keys, dealt out by key.

    With ``dealt_by`` these values order and deal out the entries instead; they aren't packed.
    """
    edges = [0, *np.searchsorted(keys if dealt_by is None else dealt_by, bucket_cuts(buckets)).tolist(), len(keys)]
    filled = [b for b in range(buckets) if edges[b + 1] > edges[b]]
    payload = [b"".join(c[edges[b]:edges[b + 1]].tobytes() for c in (keys, *columns)) for b in filled]
    return pa.record_batch([pa.array(filled, pa.int32()), pa.array([kind] * len(filled), pa.int32()),
                            pa.array(payload, pa.binary())], ["bucket", "kind", "payload"])


def unpack(table: pa.Table, types: list[str], kind: int = 0) -> list[np.ndarray]:
    """The joined columns of all packed rows of a kind; the key column comes first."""
    types = [np.dtype(np.uint64), *map(np.dtype, types)]
    width, parts = sum(t.itemsize for t in types), [[] for _ in types]
    for value in table.filter(pc.field("kind") == kind).column("payload"):
        data = value.as_buffer()
        n, at = data.size // width, 0
        for part, dtype in zip(parts, types, strict=True):
            part.append(np.frombuffer(data, dtype, n, at))
            at += n * dtype.itemsize
    return [np.concatenate(p) if p else np.empty(0, t) for p, t in zip(parts, types, strict=True)]
