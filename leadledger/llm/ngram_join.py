"""Exact similarity join of documents on their sets of word n-grams.

Similar documents are partitioned into groups, each group keeps the union of
its members' n-grams, and a member is compared with the others only if its
overlap with that union can reach the threshold.

1. Two sets that qualify differ in few n-grams.  Their hashes are dealt into
   more parts than that, so at least one part is equal in both; documents that
   share an equal part form a group (``_parts``).
2. A group is a connected component of these hits.  Passages that many documents
   share can tie up a large group of otherwise different ones.  Members of large
   groups are grouped once more, by their rarest n-grams: two sets that qualify
   share one of them, while common passages hardly count (``_rarest``).
3. Groups of any size are cut into blocks.  Members of one block are compared by one
   product of their n-gram matrices, which gives all exact overlaps (``_links``).
4. In a group of several blocks, most members are soon connected: sets that stand for
   the first blocks visit all blocks.  What is left outside the largest class visits
   only blocks where a set has one of its rarest n-grams in common with it (``_visits``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.blobs import write_large_values
from leadledger.llm.words import (PACKED, bucket_count, find_words, mix, pack, row_ranges, text_array, text_slices,
                                  unpack, window_hashes)
from leadledger.operators.components import connected_components
from leadledger.session import scratch_path, store

BLOCK, ENVOYS, UNIONS_AT_ONCE = 500, 8, 32
TEXT_AT_ONCE, SETS_AT_ONCE = 1 << 18, 1 << 22
FILTER_BITS = 1 << 23
CELLS, _PAGE = 1 << 22, 1 << 15
_BAND_EDGES = np.unique(np.ceil(1.4 ** np.arange(90)).astype(np.int64))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    A document's set holds its distinct windows of ``width`` words, A-Z in
    lower case; a shorter text is one window.  Documents link when
    100 * intersection >= percent * union, and ``component_id`` is the smallest
    id that links reach.  Texts without a word (null and empty ones too) have
    no set and link with nothing.  Rows that repeat an id count as one document
    with several texts.  A null id gets a null component.  Other columns are
    not read.  Sets are told apart by 64-bit fingerprints.
    """
    spark = docs.sparkSession
    base = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    path = scratch_path(spark, "ngram-sets")
    write_large_values(base.mapInArrow(
        lambda batches: _describe(batches, width), "id long, n_shingles long, set_key long, grams binary"), path)
    sets = spark.read.parquet(path)
    buckets = bucket_count(base)
    grams = sets.filter("set_key is not null").select(F.col("set_key").alias("node"), "grams")
    groups = _group(grams, buckets, lambda found: _part_keys(found, percent))
    groups, levels = _split_large(grams, groups, percent, buckets)
    links = _open_groups(grams, groups, levels, percent, buckets)
    sets = sets.drop("grams")
    repeated = sets.groupBy("id").agg(F.min("set_key").alias("node_b"), F.max("set_key").alias("last"))
    same_id = sets.join(repeated.filter("node_b < last"), "id").select(F.col("set_key").alias("node_a"), "node_b")
    classes = connected_components(links.unionByName(same_id))
    firsts = sets.filter("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first_id"))
    firsts = firsts.join(classes.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    smallest = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = firsts.join(smallest, "component").select("set_key", "component_id")
    return sets.join(named, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct window hashes."""
    for low, high in text_slices(texts, TEXT_AT_ONCE):
        words = find_words(texts.slice(low, high - low), fold_case=True)
        windows, at = window_hashes(words.value, width), row_ranges(words.row, high - low).tolist()
        for first, end in zip(at, at[1:], strict=False):
            if end - first >= width:
                found = np.sort(windows[first:end - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield window_hashes(words.value[first:end], end - first) if end > first else windows[:0]


def _set_key(found: np.ndarray) -> np.uint64:
    return mix(np.array([mix(found).sum(dtype=np.uint64) + np.uint64(len(found))], np.uint64))[0]


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_array(batch.column(1))
        for low, high in text_slices(texts, SETS_AT_ONCE):
            sizes, keys, grams = [], [], []
            for found in _sets(texts.slice(low, high - low), width):
                sizes.append(len(found))
                keys.append(int(_set_key(found).astype(np.int64)) if len(found) else None)
                grams.append(found.tobytes() if len(found) else None)
            yield pa.record_batch([batch.column(0).slice(low, high - low).cast(pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(keys, pa.int64()), pa.array(grams, pa.binary())],
                                  ["id", "n_shingles", "set_key", "grams"])


def _stored(batches: Iterator[pa.RecordBatch], chosen=None) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Different (node, grams) of a few megabytes at a time; ``chosen``: only those in a bitmap."""
    for batch in batches:
        for low, high in text_slices(batch.column(1).cast(pa.large_binary()), SETS_AT_ONCE):
            node, place = np.unique(batch.column(0).slice(low, high - low).to_numpy(), return_index=True)
            if chosen:
                inside = _is_in(chosen.value, node.view(np.uint64))
                node, place = node[inside], place[inside]
            yield node, batch.column(1).take(pa.array(low + place))


def _arrays(grams: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), np.uint64) for value in grams)


def _part_keys(found: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Hashes of the parts of one set, for every band of sizes that may hold a partner.

    In a band whose largest set has ``top`` members, partners differ in at most
    ``differ`` members.  With ``spare`` more parts than needed, two partners
    also share a part that isn't empty, unless one has over ``spare`` empty
    parts; such sets emit their empty parts too.
    """
    n = len(found)
    lowest, highest = np.searchsorted(_BAND_EDGES, [n, n * 100 // percent])
    high = found >> np.uint64(32)
    for top in _BAND_EDGES[lowest:highest + 1].tolist():
        differ = 2 * top * (100 - percent) // (100 + percent)
        spare = -(-differ // 20)
        parts = differ + 1 + spare
        part = (high * np.uint64(parts)) >> np.uint64(32)
        cut = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1))
        salt = np.uint64(top) << np.uint64(32)
        yield mix(np.add.reduceat(mix(found), cut) + mix(part[cut] + salt))
        if parts - len(cut) > spare:
            yield mix(mix(np.setdiff1d(np.arange(parts, dtype=np.uint64), part[cut]) + salt))


def _group(grams: DataFrame, buckets: int, keys_of, chosen=None) -> DataFrame:
    """Connected components (node, component) of sets that have a key of ``keys_of`` in common.

    The links are stored first: a task that both finds and contracts them would
    keep two Python workers.
    """
    return connected_components(store(
        grams.mapInArrow(lambda b: _keyed(b, buckets, keys_of, chosen), PACKED)
        .groupBy("bucket").applyInArrow(_same_key, "node_a long, node_b long"), "shared-keys"))


def _keyed(batches: Iterator[pa.RecordBatch], buckets: int, keys_of, chosen) -> Iterator[pa.RecordBatch]:
    """Packed (key, set) entries; sets that are read together are already linked here.

    Of the sets read together, a key goes to the shuffle once, with the smallest.
    Every other set is tied to that one by an entry of their own, so a key that a
    large share of all documents has stays small.
    """
    for nodes, grams in _stored(batches, chosen):
        parts = [keys_of(found) for found in _arrays(grams)]
        parts = [np.concatenate([np.empty(0, np.uint64), *part]) for part in parts]
        key = np.concatenate([np.empty(0, np.uint64), *parts])
        owner = np.repeat(nodes.view(np.uint64), [len(part) for part in parts])
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        lead = _leaders(key)
        first = lead == np.arange(len(lead))
        tied = np.unique(np.stack([owner, owner[lead]], 1)[~first], axis=0)
        tie = mix(tied[:, 0] * np.uint64(3) + mix(tied[:, 1]))
        key = np.concatenate([key[first], tie, tie])
        owner = np.concatenate([owner[first], tied[:, 0], tied[:, 1]])
        order = np.argsort(key, kind="stable")
        yield pack(key[order], [owner[order]], buckets)


def _leaders(key: np.ndarray) -> np.ndarray:
    """For sorted keys, the place of the first entry with the same key."""
    first = np.concatenate(([True], key[1:] != key[:-1])) if len(key) else np.empty(0, bool)
    return np.maximum.accumulate(np.where(first, np.arange(len(key)), 0)) if len(key) else np.empty(0, np.int64)


def _same_key(table: pa.Table) -> pa.Table:
    """Edges from every set to the first set with an equal key."""
    key, owner = unpack(table, ["u8"])
    order = np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    first = owner[_leaders(key)]
    pairs = np.unique(np.stack([owner, first], 1)[owner != first], axis=0).astype(np.int64)
    return pa.table({"node_a": pairs[:, 0], "node_b": pairs[:, 1]})


def _bitmap(nodes: DataFrame):
    """A broadcast bitmap of fixed size that has the bits of all ``nodes``, and of some others by chance."""
    bit = F.pmod(F.col("node"), F.lit(FILTER_BITS)) + 1
    pages = nodes.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // 32768 + 1, 4096), np.uint8)
    for row in pages:
        bits[row.page] = np.frombuffer(row.bits, np.uint8)
    return nodes.sparkSession.sparkContext.broadcast(bits)


def _is_in(bits: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bit = (nodes % np.uint64(FILTER_BITS)).astype(np.int64)
    return (bits[bit // 32768 + 1, bit % 32768 // 8] >> (bit % 8) & 1).astype(bool)


def _split_large(grams: DataFrame, groups: DataFrame, percent: int, buckets: int) -> tuple[DataFrame, Broadcast]:
    """Group the members of groups larger than a block once more, by their rarest n-grams; also what tells rare ones."""
    large = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > BLOCK)
    crowded = store(groups.join(large, "component", "left_semi").select("node"), "crowded-sets")
    chosen = _bitmap(crowded)
    counted = (grams.mapInArrow(lambda b: _count_cells(b, chosen), PACKED)
               .groupBy("bucket").applyInArrow(_cell_levels, PACKED))
    levels = np.zeros(CELLS, np.uint8)
    for row in counted.collect():
        levels[row.bucket * _PAGE:(row.bucket + 1) * _PAGE] = np.frombuffer(row.payload, np.uint8)
    shared = grams.sparkSession.sparkContext.broadcast(levels)
    again = _group(grams, buckets, lambda found: [_rarest(found, shared.value, percent)], chosen)
    again = again.join(crowded, "node", "left_semi").select("node", F.col("component").alias("closer"))
    split = groups.join(large, "component", "left").join(again, "node", "left")
    return store(split.select("node", F.when(F.col("size").isNull(), F.col("component")).otherwise(
        F.xxhash64("component", F.coalesce("closer", "node"))).alias("component")), "set-groups"), shared


def _count_cells(batches: Iterator[pa.RecordBatch], chosen) -> Iterator[pa.RecordBatch]:
    """How many n-grams of chosen sets fall into each of a fixed number of cells, in compressed pages: most are empty."""
    times = np.zeros(CELLS, np.uint32)
    for _, grams in _stored(batches, chosen):
        for found in _arrays(grams):
            np.add.at(times, _cells(found), 1)
    for i in range(CELLS // _PAGE):
        page = times[i * _PAGE:(i + 1) * _PAGE]
        if page.any():
            yield _pages([(i, pa.compress(page.tobytes(), "zstd", asbytes=True))])


def _pages(pages: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([i for i, _ in pages], pa.int32()), pa.array([0] * len(pages), pa.int32()),
                            pa.array([page for _, page in pages], pa.binary())], ["bucket", "kind", "payload"])


def _cell_levels(table: pa.Table) -> pa.Table:
    """How full the cells of a page are, in half powers of two."""
    times = np.zeros(_PAGE, np.int64)
    for page in table.column("payload"):
        times += np.frombuffer(pa.decompress(page.as_buffer(), 4 * _PAGE, "zstd"), np.uint32)
    levels = (2 * np.log2(np.maximum(times, 1))).astype(np.uint8)
    return pa.Table.from_batches([_pages([(table.column("bucket")[0].as_py(), levels.tobytes())])])


def _cells(found: np.ndarray) -> np.ndarray:
    return (found % np.uint64(CELLS)).astype(np.int64)


def _rarest(found: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """As many n-grams, in one order for all sets, as two sets that qualify can't both have without sharing one."""
    order = np.lexsort((found, levels[_cells(found)]))
    return mix(found[order[:len(found) - -(-percent * len(found) // 100) + 1]])


def _open_groups(grams: DataFrame, groups: DataFrame, levels: Broadcast, percent: int, buckets: int) -> DataFrame:
    """Verified links (node_a, node_b) that connect the same sets as all links do."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    blocks = groups.join(sizes, "component").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    blocks = store(blocks.select("node", "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias(
        "block")), "set-blocks")
    members = _members(grams, blocks)
    alone = F.lit(0).alias("part")
    links = store(_compare(members.select("component", "block", alone, "node", "grams", alone.alias("side")),
                           percent, buckets), "block-links")
    crowded = blocks.filter("blocks > 1")
    if crowded.isEmpty():
        return links.select("node_a", "node_b")
    large = store(_members(grams, crowded), "crowded-members")

    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    hosts = large.select("component", "block", alone, "node", "grams", alone.alias("side"))
    envoys = (links.filter(F.col("block") < ENVOYS).groupBy("component", "block", "node_b").count()
              .groupBy("component", "block").agg(F.max_by("node_b", F.struct("count", "node_b")).alias("node")))
    guests = large.join(envoys.select("node"), "node", "left_semi").select(
        "component", every_block, alone, "node", "grams", F.lit(1).alias("side"))
    links = store(links.unionByName(_compare(hosts.unionByName(guests), percent, buckets)), "envoy-links")

    visits = store(_visits(large, links, levels, percent), "visits")
    parts = visits.groupBy("component", "block").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    guests = visits.join(parts, ["component", "block"]).join(large.select("node", "grams"), "node").select(
        "component", "block", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), "node", "grams",
        F.lit(1).alias("side"))
    hosts = hosts.drop("part").join(parts, ["component", "block"]).select(
        "component", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "node", "grams", "side")
    found = store(_compare(hosts.unionByName(guests), percent, buckets), "visit-links")
    return links.unionByName(found).select("node_a", "node_b")


def _visits(large: DataFrame, links: DataFrame, levels: Broadcast, percent: int) -> DataFrame:
    """(component, block, node): the blocks that may hold a partner of a set outside its group's largest class."""
    classes = connected_components(links.select("node_a", "node_b")).withColumnRenamed("component", "class")
    placed = store(large.select("node", "component").join(classes, "node", "left").select(
        "node", "component", F.coalesce("class", "node").alias("class")), "set-classes")
    largest = placed.groupBy("component", "class").count().groupBy("component").agg(
        F.max_by("class", F.struct("count", "class")).alias("largest"))
    outside = placed.join(largest, "component").filter("class != largest").select("node")

    at_once = UNIONS_AT_ONCE

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rarest n-grams of some sets at a time, united in one batch."""
        for batch in batches:
            for low in range(0, batch.num_rows, at_once):
                few = batch.slice(low, at_once)
                keys = [_rarest(found, levels.value, percent) for found in _arrays(few.column(3))]
                owner = pa.array(np.repeat(np.arange(len(keys)), [len(found) for found in keys]))
                yield pa.record_batch([*few.select([0, 1, 2]).take(owner).columns, pa.array(np.concatenate(keys).view(np.int64))],
                                      ["component", "block", "node", "gram"])

    keys = large.select("component", "block", "node", "grams").mapInArrow(
        rare, "component long, block int, node long, gram long")
    held = keys.select("component", "gram", "block").distinct()
    asking = keys.join(outside, "node", "left_semi").withColumnRenamed("block", "home")
    return asking.join(held, ["component", "gram"]).filter("block != home").select("component", "block", "node").distinct()


def _members(grams: DataFrame, blocks: DataFrame) -> DataFrame:
    """``blocks`` with the n-grams of each set; a bitmap keeps most other sets out of the shuffle."""
    wanted = _bitmap(blocks)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, found in _stored(batches, wanted):
            yield pa.record_batch([pa.array(node), found], ["node", "grams"])

    return grams.mapInArrow(chosen, grams.schema).dropDuplicates(["node"]).join(blocks, "node")


def _compare(units: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Links within units (component, block, part); where a unit has two sides, only links between them."""
    task = F.pmod(F.xxhash64("component", "block", "part"), F.lit(buckets)).alias("task")
    return units.select("*", task).groupBy("task").applyInArrow(
        lambda t: _links(t, percent), "component long, block int, node_a long, node_b long")


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Links within the units of one task, as few as connect all linked sets."""
    unit = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("component", "block", "part")], 1)
    order = np.lexsort(unit.T)
    unit, node, side = unit[order], table.column("node").to_numpy()[order], table.column("side").to_numpy()[order]
    grams = table.column("grams")
    starts = np.concatenate(([0], np.flatnonzero((unit[1:] != unit[:-1]).any(1)) + 1, [len(unit)])).tolist()
    moved, to = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for first, end in zip(starts, starts[1:], strict=False):
        if end - first < 2:
            continue
        sets = [np.frombuffer(grams[i].as_buffer(), np.uint64) for i in order[first:end].tolist()]
        label = _connect(sets, np.array([len(found) for found in sets]), side[first:end] if side[first:end].any() else None,
                         percent)
        places = np.flatnonzero(label != np.arange(end - first))
        moved.append(first + places)
        to.append(first + label[places])
    moved, to = np.concatenate(moved), np.concatenate(to)
    return pa.table({"component": unit[moved, 0], "block": unit[moved, 1].astype(np.int32), "node_a": node[moved],
                     "node_b": node[to]})


def _connect(sets: list[np.ndarray], size: np.ndarray, side: np.ndarray | None, percent: int) -> np.ndarray:
    """The first member that links reach from each; ``side``: only links between different sides count."""
    member = np.repeat(np.arange(len(sets)), size)
    union, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 1
    overlap = np.bincount(member[common], minlength=len(sets))
    opened = 100 * overlap >= percent * size
    keep = common & opened[member]
    member, column = member[keep], column[keep]
    label = np.arange(len(sets))
    if not len(member):
        return label
    columns, column = np.unique(column, return_inverse=True)
    both = np.zeros((len(sets), len(sets)), np.float32)
    step = max(256, (1 << 22) // len(sets))
    for low in range(0, len(columns), step):
        part = (column >= low) & (column < low + step)
        matrix = np.zeros((len(sets), min(step, len(columns) - low)), np.float32)
        matrix[member[part], column[part] - low] = 1
        both += matrix @ matrix.T
    both = both.astype(np.int64)
    linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    if side is not None:
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, True)
    while True:
        least = np.where(linked, label[None, :], len(sets)).min(1)
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least
