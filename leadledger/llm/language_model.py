"""Interpolated modified Kneser-Ney bigram model, counted by Spark and mapped into memory for scoring.

Word pairs are counted in buckets of their first word's hash; pairs of very
frequent first words are spread over all buckets.  Each bucket becomes a file
of sorted hash arrays.  Scoring tasks map these files and look up all pairs of
a batch of texts at once, so a worker holds no model of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.blobs import BlobFolder, read_blobs, write_blobs
from leadledger.llm.words import (PACKED, bucket_count, bucket_cuts, find_words, mix, pack, row_ranges, text_array,
                                  text_slices, unpack)
from leadledger.session import scratch_path

BEGIN, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
FREQUENT = 2000
_NO_RANK = 0xFFFF
_PAIRS, _WORDS, _FREQUENT, _TIMES = range(4)
_SCORES = "n_tokens long, n_known long, base_score double, score double"


class Tokens(NamedTuple):
    """Tokens of several texts: each text's words in lower case, then one end."""

    row: np.ndarray
    context: np.ndarray
    word: np.ndarray


def _tokens(texts: pa.Array) -> Tokens:
    found = find_words(texts, fold_case=True)
    at, rows = row_ranges(found.row, len(texts)), np.arange(len(texts))
    word = np.empty(len(found.row) + len(texts), np.uint64)
    word[np.arange(len(found.row)) + found.row] = found.value
    word[at[1:] + rows] = END
    context = np.concatenate(([BEGIN], word[:-1]))
    context[at[:-1] + rows] = BEGIN
    return Tokens(np.repeat(rows, np.diff(at) + 1), context, word)


def _pair_keys(context: np.ndarray, word: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket key, hash and the context's rank among frequent words for each pair."""
    rank = np.searchsorted(frequent, context)
    known = frequent[np.minimum(rank, len(frequent) - 1)] == context if len(frequent) else np.zeros(len(context), bool)
    key = np.where(known, mix(context + mix(word)), context)
    return key, mix(key + word * np.uint64(0x9E3779B97F4A7C15)), np.where(known, rank, _NO_RANK).astype(np.uint16)


def train(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """A model of all whole texts of ``docs``; a null text counts as an empty one, which is a lone end."""
    spark = docs.sparkSession
    base = docs.select(F.col(text_column).alias("text"))
    buckets, path = bucket_count(base), scratch_path(spark, "language-model")
    counted = (base.mapInArrow(_frequent_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
               .orderBy(F.desc("times"), F.col("word").asc_nulls_first()).limit(FREQUENT).collect())
    tokens = next((r.times for r in counted if r.word is None), 0)
    frequent = np.sort(np.array([r.word for r in counted if r.word is not None], np.int64).astype(np.uint64))
    write_blobs(base.mapInArrow(lambda b: _pairs(b, frequent, buckets), PACKED)
                .groupBy("bucket").applyInArrow(_count_pairs, PACKED), f"{path}/pairs")
    words = read_blobs(spark, f"{path}/pairs", _WORDS).mapInArrow(lambda b: _deal_words(b, buckets), PACKED)
    write_blobs(words.groupBy("bucket").applyInArrow(_count_words, PACKED), f"{path}/words")

    def totals(part: str, kind: int) -> dict[int, np.ndarray]:
        rows = read_blobs(spark, f"{path}/{part}", kind).mapInArrow(_small_rows, "id long, counts array<long>")
        sums = rows.groupBy("id").agg(*[F.sum(F.col("counts")[i]).alias(f"c{i}") for i in range(6)]).collect()
        return {r.id: np.array(r[1:], np.float64) for r in sums}

    nothing = np.zeros(6)
    contexts = totals("pairs", _FREQUENT)
    return LanguageModel(
        tokens, buckets, frequent, np.array([contexts.get(i, nothing)[:4] for i in range(len(frequent))]).reshape(-1, 4),
        totals("pairs", _TIMES).get(0, nothing), totals("words", _TIMES).get(0, nothing),
        BlobFolder(spark, f"{path}/pairs"), BlobFolder(spark, f"{path}/words"))


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words that make up over a thousandth of a batch, and of all tokens (null)."""
    for batch in batches:
        texts = text_array(batch.column(0))
        for low, high in text_slices(texts, 8 << 20):
            word = _tokens(texts.slice(low, high - low)).word
            found, times = np.unique(word, return_counts=True)
            often = times * 1000 > len(word)
            yield pa.record_batch([pa.array([None, *found[often].astype(np.int64).tolist()], pa.int64()),
                                   pa.array([len(word), *times[often].tolist()], pa.int64())], ["word", "times"])


def _pairs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_array(batch.column(0))
        for low, high in text_slices(texts, 12 << 20):
            _, context, word = _tokens(texts.slice(low, high - low))
            key, pair, rank = _pair_keys(context, word, frequent)
            _, first, times = np.unique(pair, return_index=True, return_counts=True)
            order = np.argsort(key[first])
            first, times = first[order], times[order]
            yield pack(key[first], [word[first], times.astype(np.uint32), rank[first]], buckets)


def _sums(sorted_keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of the distinct keys, and the sums of each column over equal keys."""
    first = np.flatnonzero(np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))[:len(sorted_keys)])
    return first, [np.add.reduceat(c, first) if len(first) else c for c in columns]


def _times_of_times(times: np.ndarray) -> np.ndarray:
    """How many entries are there once, twice, three and four times; all entries; their sum."""
    return np.array([*[(times == n).sum() for n in (1, 2, 3, 4)], len(times), times.sum()], np.int64)


def _blob_rows(bucket: int, blobs: dict[int, list[np.ndarray]]) -> pa.Table:
    """A row for each kind; a payload starts with the length of its arrays."""
    data = [b"".join([np.int64(len(arrays[0])).tobytes(), *[a.tobytes() for a in arrays]]) for arrays in blobs.values()]
    return pa.table({"bucket": pa.array([bucket] * len(data), pa.int32()), "kind": pa.array(list(blobs), pa.int32()),
                     "payload": pa.array(data, pa.binary())})


def _count_pairs(table: pa.Table) -> pa.Table:
    """Files of a bucket: sorted pairs with counts and contexts, its words, its frequent contexts, counts of counts."""
    key, word, times, rank = unpack(table, ["u8", "u4", "u2"])
    pair = mix(key + word * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(pair)
    first, (times,) = _sums(pair[order], times[order].astype(np.int64))
    at = order[first]
    pair, key, word, rank = pair[at], key[at], word[at], rank[at]

    def contexts(ids: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.flatnonzero(chosen)
        places = places[np.argsort(ids[places], kind="stable")]
        n = times[places]
        begin, columns = _sums(ids[places], n, *[(n == i).astype(np.int64) for i in (1, 2)], (n > 2).astype(np.int64))
        return ids[places][begin], np.stack(columns, 1)

    context, counts = contexts(key, rank == _NO_RANK)
    frequent, frequent_counts = contexts(rank.astype(np.int64), rank != _NO_RANK)
    order = np.argsort(word)
    begin, (before, total) = _sums(word[order], np.ones(len(word), np.int64), times[order])
    bucket = table.column("bucket")[0].as_py()
    head = np.array([len(pair)], np.int64)
    blob = [np.array([len(context)], np.int64), head, pair, context, times.astype(np.uint32), counts.astype(np.uint32)]
    rows = _blob_rows(bucket, {
        _WORDS: [word[order][begin], before.astype(np.uint32), total.astype(np.uint32)],
        _FREQUENT: [frequent, np.pad(frequent_counts, ((0, 0), (0, 2)))],
        _TIMES: [np.zeros(1, np.int64), _times_of_times(times)]})
    pairs = pa.table({"bucket": pa.array([bucket], pa.int32()), "kind": pa.array([_PAIRS], pa.int32()),
                      "payload": pa.array([b"".join(a.tobytes() for a in blob)], pa.binary())})
    return pa.concat_tables([pairs, rows])


def _arrays(data: np.ndarray, *types: str) -> list[np.ndarray]:
    """The arrays of a payload that starts with their length."""
    n, at, found = int(np.frombuffer(data, np.int64, 1)[0]), 8, []
    for kind in types:
        found.append(np.frombuffer(data, kind, n, at))
        at += n * np.dtype(kind).itemsize
    return found


def _deal_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch.column("payload"):
            word, before, total = _arrays(payload.as_buffer(), "u8", "u4", "u4")
            yield pack(word, [before, total], buckets)


def _count_words(table: pa.Table) -> pa.Table:
    word, before, total = unpack(table, ["u4", "u4"])
    order = np.argsort(word)
    first, (before, total) = _sums(word[order], before[order].astype(np.int64), total[order].astype(np.int64))
    return _blob_rows(table.column("bucket")[0].as_py(), {
        _WORDS: [word[order][first], before, total], _TIMES: [np.zeros(1, np.int64), _times_of_times(before)]})


def _small_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch.column("payload"):
            data = payload.as_buffer()
            ids, = _arrays(data, "i8")
            counts = np.frombuffer(data, np.int64, 6 * len(ids), 8 + 8 * len(ids)).reshape(-1, 6)
            yield pa.record_batch([pa.array(ids), pa.array(counts.tolist(), pa.list_(pa.int64()))], ["id", "counts"])


def _discounts(times: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many entries have counts 1 to 4."""
    n1, n2, n3, n4 = times[:4]
    if not min(n1, n2, n3, n4):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


class LanguageModel:
    """A trained model: ``tokens`` it has read, and files with its counts."""

    def __init__(self, tokens: int, buckets: int, frequent: np.ndarray, frequent_counts: np.ndarray,
                 pair_times: np.ndarray, word_times: np.ndarray, pairs: BlobFolder, words: BlobFolder):
        self.tokens, self.buckets, self.frequent, self.frequent_counts = tokens, buckets, frequent, frequent_counts
        self.pair_times, self.word_times, self.pairs, self.words = pair_times, word_times, pairs, words

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """``docs`` with a struct ``scores``: n_tokens, n_known, base_score, score.

        n_known counts tokens that training has seen.  base_score is the log10
        probability of the text by smoothed counts of single tokens, score that
        of the bigram model.  A null text is an empty one.
        """
        scorer = _Scorer(self)
        return docs.withColumn("scores", F.arrow_udf(scorer.score, _SCORES)(F.col(text_column)))


_mapped: dict[str, tuple[dict[int, list[np.ndarray]], dict[int, list[np.ndarray]]]] = {}


class _Scorer:
    def __init__(self, model: LanguageModel):
        self.model = model
        self.pair_discounts, self.word_discounts = _discounts(model.pair_times), _discounts(model.word_times)

    def _files(self) -> tuple[dict, dict]:
        path = self.model.pairs.path
        if path not in _mapped:
            pairs = {}
            for bucket, data in self.model.pairs.map(_PAIRS).items():
                m, n = np.frombuffer(data, np.int64, 2).tolist()
                pairs[bucket] = [np.frombuffer(data, "u8", n, 16), np.frombuffer(data, "u8", m, 16 + 8 * n),
                                 np.frombuffer(data, "u4", n, 16 + 8 * (n + m)),
                                 np.frombuffer(data, "u4", 4 * m, 16 + 8 * (n + m) + 4 * n).reshape(-1, 4)]
            words = {b: _arrays(data, "u8", "i8", "i8") for b, data in self.model.words.map(_WORDS).items()}
            _mapped.clear()
            _mapped[path] = pairs, words
        return _mapped[path]

    def score(self, column: pa.Array) -> pa.Array:
        texts = text_array(column)
        parts = [self._score(texts.slice(low, high - low)) for low, high in text_slices(texts, 3 << 20)]
        columns = np.concatenate([np.empty((4, 0)), *parts], 1)
        return pa.StructArray.from_arrays([pa.array(columns[0].astype(np.int64)), pa.array(columns[1].astype(np.int64)),
                                           pa.array(columns[2]), pa.array(columns[3])],
                                          ["n_tokens", "n_known", "base_score", "score"])

    def _score(self, texts: pa.Array) -> np.ndarray:
        row, context, word = _tokens(texts)
        words, which = np.unique(word, return_inverse=True)
        before, total = self._find_words(words)
        model = self.model
        distinct, pairs = model.word_times[4], model.pair_times[4]
        base = np.log10((total + 0.5) / (model.tokens + 0.5 * (distinct + 1)))
        spare = self.word_discounts[1:] @ _once_twice_more(model.word_times) / max(pairs, 1) if pairs else 1.0
        lower = (before - self.word_discounts[np.minimum(before, 3)]) / max(pairs, 1) + spare / (distinct + 1)
        upper, share = self._find_pairs(context, word)
        score = np.log10(upper + share * lower[which])
        rows = len(texts)
        return np.stack([np.bincount(row, minlength=rows), np.bincount(row, total[which] > 0, rows),
                         np.bincount(row, base[which], rows), np.bincount(row, score, rows)])

    def _find_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for part, (known, *columns) in self._parts(words, self._files()[1]):
            at, found = _places(known, words[part])
            before[part], total[part] = columns[0][at] * found, columns[1][at] * found
        return before, total

    def _parts(self, keys: np.ndarray, files: dict) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Stretches of sorted keys with the file that they lie in."""
        edges = [0, *np.searchsorted(keys, bucket_cuts(self.model.buckets)).tolist(), len(keys)]
        for bucket, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
            if high > low and bucket in files:
                yield slice(low, high), files[bucket]

    def _find_pairs(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair its discounted share of the context, and what the context leaves to single words."""
        key, pair, rank = _pair_keys(context, word, self.model.frequent)
        order = np.argsort(key)
        key, pair, rank = key[order], pair[order], rank[order]
        times, counts = np.zeros(len(key), np.int64), np.zeros((len(key), 4))
        for part, (pairs, contexts, pair_times, context_counts) in self._parts(key, self._files()[0]):
            at, found = _places(pairs, pair[part])
            times[part] = pair_times[at] * found
            if len(contexts):
                at, found = _places(contexts, key[part])
                counts[part] = context_counts[at] * found[:, None]
        often = rank != _NO_RANK
        counts[often] = self.model.frequent_counts[rank[often]]
        total = np.maximum(counts[:, 0], 1)
        upper = (times - self.pair_discounts[np.minimum(times, 3)]) / total
        share = np.where(counts[:, 0] > 0, counts[:, 1:] @ self.pair_discounts[1:] / total, 1.0)
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return upper[back], share[back]


def _once_twice_more(times: np.ndarray) -> np.ndarray:
    return np.array([times[0], times[1], times[4] - times[0] - times[1]])


def _places(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where wanted keys are in sorted known ones, and whether they are there."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted
