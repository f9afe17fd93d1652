"""Remove passages that already appeared earlier in a corpus.

Every window of words is compared with all others by hash.  A window is
dealt out by its anchor, the smallest hash of the shorter windows in it:
neighbouring windows mostly share one, so their entries lie together and
compress well.  They have the anchor's place in common, and differ only in
their distance to it and in their own 64-bit hash.  Repeats that meet within
one batch are settled there, and only the first of them goes on.  Unlike windows
around one common line aren't repeats but share its anchors; a sample of the
texts finds such anchors, and their windows are dealt out by their own hash.  So
neither a common passage nor a common line is a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.words import (PACKED, bucket_count, find_words, mix, pack, row_ranges, text_array, text_slices,
                                  unpack, window_hashes)

ANCHOR = 8
SAMPLED = 1 / 64
_WINDOWS, _RANGES = 0, 1


def remove_repeats(docs: DataFrame, width: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with n_words, n_removed and kept: the words outside repeated passages, joined by blanks.

    A word goes if it lies in a window of ``width`` words that also starts
    earlier: in a document with a smaller id, or before in the same one.
    Windows are judged on the input, not on what is left.  Null and empty texts
    have no words.  Rows with a null id keep all words and remove none
    elsewhere.  Rows that share an id are each other's equals: the same place in
    both isn't a repeat, and both lose what either would.  Columns n_words,
    n_removed and kept of ``docs`` are replaced.
    """
    base = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter(
        "id is not null")
    buckets = bucket_count(base)
    common = _common_anchors(base, width, buckets)
    ranges = (base.mapInArrow(lambda b: _windows(b, width, buckets, common), PACKED)
              .groupBy("bucket").applyInArrow(lambda t: _repeats(t, width), "_id long, place long"))
    ranges = ranges.groupBy("_id").agg(F.collect_list("place").alias("_ranges"))
    joined = docs.join(ranges, F.col(id_column) == F.col("_id"), "left").withColumn(
        "_kept", F.arrow_udf(_without, "n_words long, n_removed long, kept string")(F.col(text_column), F.col("_ranges")))
    for name in ("n_words", "n_removed", "kept"):
        joined = joined.withColumn(name, F.col(f"_kept.{name}"))
    return joined.drop("_id", "_ranges", "_kept")


def _common_anchors(base: DataFrame, width: int, buckets: int) -> np.ndarray:
    """Anchors with at least as many windows as an average bucket, judged by a sample of the texts.

    They only decide where windows meet, so the sample has no bearing on results.
    """
    counts = base.sample(SAMPLED, seed=1).mapInArrow(lambda b: _count_anchors(b, width), "anchor long, times long")
    most = counts.groupBy("anchor").agg(F.sum("times").alias("times")).orderBy(
        F.desc("times")).limit(buckets + 1).collect()
    total = max((r.times for r in most), default=0)
    return np.array([r.anchor for r in most if r.anchor is not None and r.times * buckets >= total],
                    np.int64).view(np.uint64)


def _count_anchors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """How many windows have each anchor; the row without an anchor counts all."""
    for _, _, start, anchor, _ in _anchored_windows(batches, width):
        found, times = np.unique(anchor, return_counts=True)
        yield pa.record_batch([pa.array([None, *found.view(np.int64).tolist()], pa.int64()),
                               pa.array([len(start), *times.tolist()], pa.int64())], ["anchor", "times"])


def _anchored_windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """For some texts at a time: ids, words, first words of all windows, their anchors and the distances to them."""
    anchor_width = min(ANCHOR, width)
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), text_array(batch.column(1))
        for low, high in text_slices(texts, 2 << 20):
            words = find_words(texts.slice(low, high - low))
            if len(words.row) < width:
                continue
            start = np.flatnonzero(words.row[:len(words.row) - width + 1] == words.row[width - 1:])
            anchor, offset = _anchors(window_hashes(words.value, anchor_width), width - anchor_width + 1)
            yield ids[low:high], words, start, anchor[start], offset[start]


def _windows(batches: Iterator[pa.RecordBatch], width: int, buckets: int,
             common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first of all equal windows of a batch, and word ranges of the others."""
    for ids, words, start, anchor, offset in _anchored_windows(batches, width):
        window = window_hashes(words.value, width)[start]
        # anchors are minima, so most are small: mixed, they fill all buckets alike
        key = np.where(np.isin(anchor, common), window, mix(anchor))
        doc = ids[words.row[start]]
        place = (start - row_ranges(words.row, len(ids))[words.row[start]]).astype(np.uint32)
        order = np.lexsort((place, doc, window))
        again = order[1:][(window[order[1:]] == window[order[:-1]])]
        repeated = np.zeros(len(start), bool)
        repeated[again] = True
        same = repeated.copy()
        same[again] = _place_differs(order, window, doc, place)
        first = np.flatnonzero(~repeated)
        first = first[np.argsort(key[first], kind="stable")]
        offset = offset[first]
        yield pack(window[first], [doc[first], place[first] + offset, offset.astype(np.min_scalar_type(width))],
                   buckets, _WINDOWS, dealt_by=key[first])
        yield _pack_ranges(doc[same], place[same], width, buckets)


def _anchors(hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of every ``count`` consecutive hashes, and how far behind the first it lies."""
    n = len(hashes) - count + 1
    least, offset = hashes[:n].copy(), np.zeros(n, np.uint32)
    for shift in range(1, count):
        later = hashes[shift:shift + n]
        offset[later < least] = shift
        np.minimum(least, later, out=least)
    return least, offset


def _place_differs(order: np.ndarray, window: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each entry of sorted equal windows but the first, whether it starts elsewhere than the first."""
    key = window[order]
    first = np.concatenate(([True], key[1:] != key[:-1]))
    lead = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    return ((doc[order] != doc[lead]) | (place[order] != place[lead]))[~first]


def _word_ranges(doc: np.ndarray, place: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and (first << 32 | end) of the words that windows cover; neighbours are joined."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order].astype(np.int64)
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + width))) if len(doc) else []
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(first) else first
    return doc[first], place[first] << 32 | (place[last] + width)


def _pack_ranges(doc: np.ndarray, place: np.ndarray, width: int, buckets: int) -> pa.RecordBatch:
    doc, ranges = _word_ranges(doc, place, width)
    key = mix(doc.astype(np.uint64))
    order = np.argsort(key)
    return pack(key[order], [doc[order], ranges[order]], buckets, _RANGES)


def _repeats(table: pa.Table, width: int) -> pa.Table:
    """Word ranges of all windows that aren't the first of their kind."""
    window, doc, place, offset = unpack(table, ["i8", "u4", np.min_scalar_type(width)], _WINDOWS)
    place -= offset
    order = np.lexsort((place, doc, window))
    doc, place, window = doc[order], place[order], window[order]
    first = np.ones(len(window), bool)
    first[1:] = window[1:] != window[:-1]
    lead = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    again = (doc != doc[lead]) | (place != place[lead])
    docs, ranges = _word_ranges(doc[again], place[again], width)
    _, known_docs, known = unpack(table, ["i8", "i8"], _RANGES)
    return pa.table({"_id": np.concatenate([docs, known_docs]), "place": np.concatenate([ranges, known])})


def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    counts, removed, kept = [], [], []
    for text, places in zip(text_array(texts), ranges, strict=True):
        words = text.as_buffer().to_pybytes().split() if len(text.as_py()) else []
        counts.append(len(words))
        if places.is_valid:
            keep = np.ones(len(words), bool)
            for place in places.values.to_pylist():
                keep[place >> 32:place & 0xFFFFFFFF] = False
            words = [words[i] for i in np.flatnonzero(keep).tolist()]
        removed.append(counts[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])
