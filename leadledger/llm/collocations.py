"""Phrases whose words stand together more often than apart, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in turn, over and over.  Words
are counted from the first scan on.  A longer phrase starts to count as soon as
both phrases that it holds with one word less have reached the least count, and
it is complete after one full turn of the shards.  So lengths overlap in time,
and a scan counts only phrases that can still become frequent.

Which phrases have started is kept in tables of a fixed number of slots: the
slot of a phrase's hash says since which scan it counts as frequent.  Phrases
that share a slot share its scan, so a few rare phrases are counted in vain, but
every count covers exactly one turn.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger.llm.words import PACKED, byte_hashes, mix, pack, text_array, text_bytes, text_slices, unpack
from leadledger.session import scratch_path, store

#: Words of the longest phrase, shards of the corpus, and the language of documents without one.
LONGEST, SHARDS, NO_LANGUAGE = 4, 3, "und"
#: Bytes of text in one encoded row, and entries that a task gathers before it sends them.
SLICE, GATHERED = 1 << 21, 1 << 20
_NEVER = 255
_SLOTS, _SPELLED = 1 << 16, 1 << 17  # kinds of packed rows besides (length, first scan)
_NEXT_WORD = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_BLANKS = _BREAKS.copy()
_BLANKS[list(b" \t")] = True
_JOINED = {"bucket": pa.int32(), "kind": pa.int32(), "payload": pa.binary(), "lang_key": pa.int64(),
           "words": pa.list_(pa.int64()), "f": pa.int64()}
_ENCODED = "shard int, lang string, lang_key long, total long, words binary, keys binary, spelling string"


def _encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, str]:
    """Words as numbers of ``keys`` from 1 on, with a 0 before every piece; their hashes and spellings, one a line."""
    data, bounds = text_bytes(texts)
    inside = ~_BLANKS[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    head, tail = bounds[:-1][filled], bounds[1:][filled] - 1
    first[head], last[tail] = inside[head], inside[tail]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    keys, example, number = np.unique(byte_hashes(data, start, end, fold_case=True), return_index=True, return_inverse=True)
    piece = np.cumsum(_BREAKS[data])[start] + np.searchsorted(bounds, start, "right")
    opens = np.diff(piece, prepend=-1) != 0
    words = np.zeros(len(start) + int(opens.sum()), np.uint32)
    words[np.arange(len(start)) + np.cumsum(opens)] = number + 1
    raw = data.tobytes()
    spelling = [raw[a:b] for a, b in zip(start[example].tolist(), end[example].tolist(), strict=True)]
    return words, keys, b"\n".join(spelling).lower().decode()


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = text_array(batch["text"])
        for low, high in text_slices(whole, SLICE):
            langs = batch["lang"].slice(low, high - low).dictionary_encode()
            which = langs.indices.to_numpy(zero_copy_only=False)
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                texts = whole.slice(low, high - low).take(pa.array(np.flatnonzero(which == number)))
                words, keys, spelling = _encode(texts)
                total = int(np.count_nonzero(words))
                shard = int(mix(keys.sum(keepdims=True) + np.uint64(total))[0] % np.uint64(SHARDS))
                yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([lang]),
                                       pa.array(_language_key(lang).view(np.int64)), pa.array([total]),
                                       pa.array([words.tobytes()]), pa.array([keys.tobytes()]), pa.array([spelling])],
                                      ["shard", "lang", "lang_key", "total", "words", "keys", "spelling"])


@lru_cache(maxsize=1)
def _tables(packed: bytes) -> np.ndarray:
    """For each phrase length, the scan since which the phrases of a slot count as frequent."""
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(LONGEST - 1, -1)


def _slot(keys: np.ndarray, slots: int) -> np.ndarray:
    return (keys & np.uint64(slots - 1)).astype(np.int64)


def _language_key(lang: str) -> np.ndarray:
    """Mixed once more than a word's hash: a text may hold names of languages as words."""
    data = np.frombuffer(lang.encode(), np.uint8)
    return mix(byte_hashes(data, np.array([0]), np.array([len(data)])))


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word, from the keys of both."""
    return mix(phrases * _NEXT_WORD + words)


def _started(language: np.ndarray, words: np.ndarray, own: np.ndarray, since: np.ndarray) -> Iterator[tuple]:
    """(length, places, keys, first scans) of all phrases in a row that have ever started to count.

    ``own`` has the words' hashes.  Phrases of each language have their own keys.
    """
    slots = since.shape[1]
    own = np.append(np.uint64(0), mix(own ^ language))
    at = np.flatnonzero(words)
    yield 1, at, own[words[at]], np.zeros(len(at), np.uint8)
    frequent = np.append(np.uint8(_NEVER), since[0][_slot(own[1:], slots)])[words]
    keys = own[words]
    for length in range(2, LONGEST + 1):
        begun = np.maximum(frequent[:-1], frequent[1:])
        at = np.flatnonzero(begun != _NEVER)
        found = _longer(keys[at], own[words[at + length - 1]])
        yield length, at, found, begun[at]
        if length < LONGEST:
            frequent = np.full(len(words), _NEVER, np.uint8)
            frequent[at] = since[length - 1][_slot(found, slots)]
            keys = np.zeros(len(words), np.uint64)
            keys[at] = found


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    keys, counts = (np.concatenate(p) for p in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")  # merges runs that are sorted already
    keys, counts = keys[order], counts[order]
    edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[edges], np.add.reduceat(counts, edges) if len(keys) else counts


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The language's key, the numbered words and their hashes of each encoded row."""
    for batch in batches:
        languages = batch["lang_key"].to_numpy().view(np.uint64)
        for i, (words, keys) in enumerate(zip(batch["words"], batch["keys"], strict=True)):
            yield languages[i:i + 1], np.frombuffer(words.as_buffer(), np.uint32), np.frombuffer(keys.as_buffer(), np.uint64)


def _counted(batches: Iterator[pa.RecordBatch], scan: int, packed: bytes, buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed counts of the phrases that count in this scan, summed over some rows."""
    gathered: dict[int, list] = defaultdict(list)
    size = 0

    def packs() -> Iterator[pa.RecordBatch]:
        while gathered:
            kind, parts = gathered.popitem()
            keys, counts = _summed(parts)
            yield pack(keys, [counts], buckets, kind)

    for lang, words, own in _rows(batches):
        for length, _, keys, begun in _started(lang, words, own, _tables(packed)):
            for first in range(max(0, scan - SHARDS + 1), scan + 1 if length > 1 else 1):
                found, counts = np.unique(keys[begun == first], return_counts=True)
                if len(found):
                    gathered[length << 8 | first].append((found, counts))
                    size += len(found)
        if size > GATHERED:
            yield from packs()
            size = 0
    yield from packs()


def _merged(table: pa.Table, scan: int, packed: bytes, least: int) -> pa.Table:
    """Counts of a bucket so far, and the slots of phrases that have become frequent."""
    bucket, since, out = table["bucket"][0].as_py(), _tables(packed), []
    for kind in sorted(set(table["kind"].to_pylist())):
        keys, counts = _summed([tuple(unpack(table, ["i8"], kind))])
        length, first = kind >> 8, kind & 255
        reached = counts >= least
        if length < LONGEST:
            slots = np.unique(_slot(keys[reached], since.shape[1]))
            new = slots[since[length - 1][slots] == _NEVER]
            if len(new):
                out.append((_SLOTS | length, new.astype(np.uint32).tobytes()))
        if scan - first == SHARDS - 1:  # the turn is complete
            keys, counts = keys[reached], counts[reached]
        if len(keys):
            out.append((kind, keys.tobytes() + counts.tobytes()))
    return pa.table([pa.array([bucket] * len(out), pa.int32()), pa.array([k for k, _ in out], pa.int32()),
                     pa.array([p for _, p in out], pa.binary())], ["bucket", "kind", "payload"])


def _spelled(batches: Iterator[pa.RecordBatch], packed: bytes, packed_wanted: bytes, buckets: int) -> Iterator[pa.RecordBatch]:
    """The language and the words of every phrase in a wanted slot, once for each task.

    They are dealt out by the phrase's key, which follows from them.
    """
    since, known = _tables(packed), {n: np.empty(0, np.uint64) for n in range(1, LONGEST + 1)}
    wanted = np.unpackbits(np.frombuffer(zlib.decompress(packed_wanted), np.uint8)).reshape(LONGEST, -1)
    gathered: dict[int, list] = defaultdict(list)
    size = 0

    def packs() -> Iterator[pa.RecordBatch]:
        while gathered:
            length, parts = gathered.popitem()
            keys, *columns = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.argsort(keys)
            columns = [c[order] for c in columns]
            yield pack(columns[0], columns[1:], buckets, _SPELLED | length, dealt_by=keys[order])

    for lang, words, own in _rows(batches):
        own_words = np.append(np.uint64(0), own)[words]
        for length, at, keys, _ in _started(lang, words, own, since):
            may = wanted[length - 1][_slot(keys, wanted.shape[1])] > 0
            at, keys = at[may], keys[may]
            keys, example = np.unique(keys, return_index=True)
            new = ~np.isin(keys, known[length], assume_unique=True)
            keys, at = keys[new], at[example[new]]
            known[length] = np.concatenate([known[length], keys])
            gathered[length].append((keys, np.repeat(lang, len(at)), *(own_words[at + i] for i in range(length))))
            size += length * len(at)
        if size > GATHERED:
            yield from packs()
            size = 0
    yield from packs()


def _joined(table: pa.Table, slots: int) -> pa.Table:
    """Frequent phrases of a bucket with their words, and packed counts and slots of those without any yet."""
    bucket, out, counts = table["bucket"][0].as_py(), [], defaultdict(list)
    for kind in set(table["kind"].to_pylist()):
        if kind < _SLOTS:
            counts[kind >> 8].append(tuple(unpack(table, ["i8"], kind)))
    for length, parts in sorted(counts.items()):
        keys, count = _summed(parts)
        lang, *words = unpack(table, ["u8"] * length, _SPELLED | length)
        found = mix(words[0] ^ lang)
        for word in words[1:]:
            found = _longer(found, mix(word ^ lang))
        found, example = np.unique(found, return_index=True)
        here, open_ = np.isin(found, keys, assume_unique=True), ~np.isin(keys, found, assume_unique=True)
        at = np.searchsorted(keys, found[here])
        for i, n in zip(example[here].tolist(), count[at].tolist(), strict=True):
            out.append((None, None, None, int(lang[i].view(np.int64)), [int(w[i].view(np.int64)) for w in words], n))
        if open_.any():
            left = np.unique(_slot(keys[open_], slots)).astype(np.uint32).tobytes()
            out.append((bucket, length << 8, keys[open_].tobytes() + count[open_].tobytes(), None, None, None))
            out.append((bucket, _SLOTS | length, left, None, None, None))
    columns = list(zip(*out, strict=True)) or [()] * len(_JOINED)
    return pa.table([pa.array(c, t) for c, t in zip(columns, _JOINED.values(), strict=True)], list(_JOINED))


def _one_scan(rows: DataFrame, open_counts: DataFrame | None, scan: int, packed: bytes, buckets: int,
              least: int) -> DataFrame:
    """Packed counts after one more scan, and the slots of phrases that have become frequent."""
    found = rows.mapInArrow(lambda batches: _counted(batches, scan, packed, buckets), PACKED)
    if open_counts is not None:
        found = found.unionByName(open_counts)
    return store(found.groupBy("bucket").applyInArrow(lambda table: _merged(table, scan, packed, least), PACKED), "phrase-counts")


def _spellings(batches: Iterator[pa.RecordBatch], packed: bytes) -> Iterator[pa.RecordBatch]:
    """(key, spelling) of all words that may be frequent, again for each encoded row."""
    frequent = _tables(packed)[0] != _NEVER
    for batch in batches:
        for language, keys, spelling in zip(batch["lang_key"].to_numpy(), batch["keys"], batch["spelling"], strict=True):
            keys = np.frombuffer(keys.as_buffer(), np.uint64)
            here = np.flatnonzero(frequent[_slot(mix(keys ^ np.int64(language).view(np.uint64)), len(frequent))])
            if len(here):
                yield pa.record_batch([keys[here].view(np.int64), pa.array(spelling.as_py().split("\n")).take(pa.array(here))],
                                      ["key", "spelling"])


def _with_words(rows: DataFrame, counts: DataFrame, since: np.ndarray, buckets: int) -> DataFrame:
    """(lang_key, words, f) of all counted phrases; each shard is searched only for those that the ones before lack."""
    wanted = np.vstack([since != _NEVER, np.ones_like(since[:1], bool)])
    packed, slots, found = zlib.compress(since.tobytes(), 1), since.shape[1], []
    for shard in range(SHARDS):
        bits = zlib.compress(np.packbits(wanted).tobytes(), 1)
        spelled = rows.filter(F.col("shard") == shard).mapInArrow(
            lambda batches, bits=bits: _spelled(batches, packed, bits, buckets), PACKED)
        found.append(store(counts.unionByName(spelled).groupBy("bucket").applyInArrow(
            lambda table: _joined(table, slots),
            f"{PACKED}, lang_key long, words array<long>, f long"), "frequent-phrases"))
        open_ = found[-1].filter("bucket is not null").select("bucket", "kind", "payload")
        counts, wanted[:] = open_.filter(F.col("kind") < _SLOTS), False
        # at most one number for each slot
        for kind, left in open_.filter(F.col("kind") >= _SLOTS).select("kind", "payload").collect():
            wanted[(kind ^ _SLOTS) - 1][np.frombuffer(left, np.uint32)] = True
        if not wanted.any():
            break
    return reduce(DataFrame.unionByName, found).filter("bucket is null").select("lang_key", "words", "f")


def frequent_phrases(encoded: DataFrame, buckets: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang_key, words, f) and words (key, spelling), the latter repeated and with some rare ones.

    A phrase is up to four word keys that occur ``least`` times or more in a row in their language.
    """
    since = np.full((LONGEST - 1, 1 << min(25, max(22, 16 + buckets.bit_length()))), _NEVER, np.uint8)
    rows = encoded.select("shard", "lang_key", "words", "keys")
    scan, last, states = 0, SHARDS - 1, []
    first_scan = F.col("kind").bitwiseAND(255)
    counts = F.col("kind") < _SLOTS
    while scan <= last:
        open_counts = states[-1].filter(counts & (first_scan > scan - SHARDS)) if states else None
        states.append(_one_scan(rows.filter(F.col("shard") == scan % SHARDS), open_counts, scan,
                                zlib.compress(since.tobytes(), 1), buckets, least))
        # at most one number for each slot
        for kind, slots in states[-1].filter(~counts).select("kind", "payload").collect():
            since[(kind ^ _SLOTS) - 1][np.frombuffer(slots, np.uint32)] = scan + 1
            last = scan + SHARDS
        scan += 1
    packed = zlib.compress(since.tobytes(), 1)
    words = encoded.select("lang_key", "keys", "spelling").mapInArrow(
        lambda batches: _spellings(batches, packed), "key long, spelling string")
    done = [state.filter(counts & (first_scan == n - SHARDS + 1)) for n, state in enumerate(states)]
    return _with_words(rows, reduce(DataFrame.unionByName, done), since, buckets), words


def mine_collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorbed_percent: int = 80,
                      text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of every language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line
    ends; a phrase lies within a piece.  ``a`` counts its occurrences, at least
    ``least``.  Of its cuts into two parts, with counts l and r, the one with the
    lowest score floor(2000000 * a / (l + r)) counts.  A phrase goes if a longer
    one with at least ``absorbed_percent`` of its count holds it.  n counts the
    words of the language.  Null texts are empty, null languages are "und", and
    repeated rows count each time; no texts give no result.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrase-shards")
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(lang_column, F.lit(NO_LANGUAGE)).alias("lang"))
    texts.mapInArrow(_encoded, _ENCODED).write.partitionBy("shard").parquet(path)
    encoded = spark.read.schema(_ENCODED).parquet(path)
    phrases, words = frequent_phrases(encoded, max(8, 2 * texts.rdd.getNumPartitions()), least)
    scored = _scored(phrases, absorbed_percent)
    by_score = Window.partitionBy("lang_key").orderBy(F.desc("score"), F.desc("a"))
    # ties at the end of the list stay until the spelling decides
    first = store(scored.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top), "collocations")
    totals = encoded.groupBy("lang", "lang_key").agg(F.sum("total").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_with_spelling(first, words).join(totals, "lang_key")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _scored(phrases: DataFrame, absorbed_percent: int) -> DataFrame:
    """(lang_key, words, a, l, r, score) of the phrases of two words or more that no longer one absorbs."""
    size = F.size("words")
    cuts = phrases.filter(size > 1).select("lang_key", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", 1, F.col("k")).alias("left"),
                       F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang_key", F.col("words").alias(side), F.col("f").alias(name)), ["lang_key", side])
    # decimals hold products that pass 64 bits
    cuts = cuts.withColumn("score", F.expr("2000000 * cast(a AS decimal(20,0)) div (cast(l AS decimal(20,0)) + r)"))
    best = cuts.groupBy("lang_key", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = phrases.filter(size > 2).select("lang_key", "f", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("part"))
    longer = longer.select("lang_key", "f", "words", "part", F.explode(F.sequence(F.lit(1), size - F.col("part") + 1)).alias("start"))
    longer = longer.groupBy("lang_key", F.slice("words", F.col("start"), F.col("part")).alias("words")).agg(F.max("f").alias("longer"))
    kept = best.join(longer, ["lang_key", "words"], "left").filter(
        F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
    return kept.select("lang_key", "words", "a", "cut.l", "cut.r", "cut.score")


def _with_spelling(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with the phrase that its word hashes stand for."""
    places = found.select("lang_key", "words", F.posexplode("words").alias("place", "key"))
    spelled = words.join(places.select("key").distinct(), "key", "left_semi").groupBy("key").agg(
        F.min("spelling").alias("spelling"))
    texts = places.join(spelled, "key").groupBy("lang_key", "words").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "spelling"))), lambda w: w["spelling"]), " ").alias("phrase"))
    return found.join(texts, ["lang_key", "words"])
