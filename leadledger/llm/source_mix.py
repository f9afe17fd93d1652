"""Mix sources to target weights with a hypergeometric splitting tree.

Every source is cut into blocks of documents in a random but repeatable order.
The targets fix how many blocks of each source the mix takes.  These quotas are
split between two halves of the output shards as if the blocks had been
shuffled, again and again, until each shard has its own exact quotas.  A shard
then draws the next blocks of each source, disjoint from all others.

Only tables with a row per source, block or shard are gathered; documents stay
where they are and learn their draws from a join on (source, block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadledger.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"


def draw_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
             shards: int = 64, block_words: int = 1 << 20, seed: int = 1, id_column: str = "doc_id",
             text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``docs`` with a struct ``mix``: size, source_size, target, and draws, the shard of every copy taken.

    size counts words.  Sources in code-point order, null last, get ``weights``
    in turn and divide ``share`` of all words; none is taken more than ``most``
    times over, and what it can't use goes to the others by weight.  A document
    has a draw for every full pass over its source, and one more if it lies in
    the part of the last pass that the target needs.  The same rows and seed
    give the same draws.  Null and empty texts have size 0.  Rows that share id,
    source and size are drawn alike.  A column ``mix`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, source_column), 1)

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, f"mix-{name}")
        table.write.parquet(path)
        return spark.read.parquet(path)

    sizes = stored(docs.select(F.col(source_column).alias("source"), size.alias("size"), place.alias("place")), "sizes")
    sources = stored(_targets(sizes, weights, share, most, block_words), "targets")
    sources = stored(_cut(sizes, sources), "quotas")
    blocks = stored(_deal(sources, shards, seed), "blocks")
    marked = (docs.drop("mix").withColumn("_size", size).withColumn("_place", place)
              .join(sources.select(F.col("source").alias("_source"), "number", "blocks", "source_size", "target",
                                   "passes", "cut_block", "cut_place").select(
                  F.struct("*").alias("_own")), F.col(source_column).eqNullSafe(F.col("_own._source")))
              .withColumn("_block", _block(F.col("_place"), F.col("_own.blocks"))))
    rest = (F.col("_block") < F.col("_own.cut_block")) | (
        (F.col("_block") == F.col("_own.cut_block")) & (F.col("_place") <= F.col("_own.cut_place")))
    times = F.col("_own.passes") + F.when(rest, 1).otherwise(0)
    drawn = marked.join(blocks.select(F.struct("*").alias("_dealt")),
                        (F.col("_own.number") == F.col("_dealt.number")) & (F.col("_block") == F.col("_dealt.block")),
                        "left")
    draws = F.coalesce(F.slice(F.col("_dealt.shards"), F.lit(1), times.cast("int")), F.array().cast("array<int>"))
    return drawn.withColumn("mix", F.struct(
        F.col("_size").alias("size"), F.col("_own.source_size").alias("source_size"),
        F.col("_own.target").alias("target"), draws.alias("draws"))).drop(
        "_size", "_place", "_own", "_block", "_dealt")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for every draw, with its ``shard``, in random order within a shard."""
    drawn = draw_mix(docs, **options).withColumn("shard", F.explode("mix.draws")).drop("mix")
    order = F.xxhash64(options.get("id_column", "doc_id"), "shard")
    return drawn.repartition("shard").sortWithinPartitions("shard", order)


def _block(place: Column, blocks: Column) -> Column:
    return F.shiftright(F.shiftright(place, 31) * blocks, 32)


def _targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: int, block_words: int) -> DataFrame:
    """A row for each source with its target; the windows hold one row a source.

    Sources are filled in the order in which a rising common level reaches what
    they can give at most.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights) + 1)
    limit = (F.col("source_size") * most).cast("double")
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - before) / F.sum("weight").over(
        filled.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    return (totals.withColumn("number", number).withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(~full, F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
            .select("source", "number", "source_size", "target",
                    F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).alias("blocks"),
                    F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).alias("passes")))


def _cut(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add where the last pass over a source ends: in ``cut_block``, at ``cut_place``; and the source's quota of blocks."""
    placed = sizes.join(sources.select(F.col("source").alias("_source"), "number", "blocks", (
        F.col("target") - F.col("passes") * F.col("source_size")).alias("rest")),
        F.col("source").eqNullSafe(F.col("_source"))).filter("size > 0").withColumn(
        "block", _block(F.col("place"), F.col("blocks")))
    in_blocks = placed.groupBy("number", "block", "rest").agg(F.sum("size").alias("size"))
    up_to = F.sum("size").over(Window.partitionBy("number").orderBy("block"))
    last = (in_blocks.withColumn("before", up_to - F.col("size"))
            .filter((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("size")))
            .select("number", "block", "before"))
    within = F.sum("size").over(Window.partitionBy("number").orderBy("place"))
    ends = (placed.join(last, ["number", "block"])
            .withColumn("middle", F.col("before") + within - F.col("size") / 2)
            .groupBy("number", F.col("block").alias("cut_block")).agg(
                F.coalesce(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))), F.lit(-1)).alias("cut_place")))
    return sources.join(ends, "number", "left").withColumn(
        "quota", F.col("passes") * F.col("blocks") + F.coalesce(F.col("cut_block") + 1, F.lit(0)))


def _deal(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """(number, block, shards): the shards that draw each block, by pass."""
    quotas = F.transform(F.array_sort(F.collect_list(F.struct("number", "quota"))), lambda s: s["quota"])
    nodes = sources.agg(quotas.alias("quotas")).select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    for _ in range((shards - 1).bit_length()):
        nodes = _split(nodes, seed)
    dealt = nodes.select(F.col("low").alias("shard"), F.posexplode("quotas").alias("number", "quota"))
    end = F.sum("quota").over(Window.partitionBy("number").orderBy("shard"))
    drawn = dealt.withColumn("end", end).filter("quota > 0").select(
        "number", "shard", F.explode(F.sequence(F.col("end") - F.col("quota"), F.col("end") - 1)).alias("drawn"))
    return (drawn.join(sources.select("number", "blocks"), "number")
            .groupBy("number", (F.col("drawn") % F.col("blocks")).alias("block"))
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("drawn", "shard"))), lambda s: s["shard"])
                 .alias("shards")))


def _split(nodes: DataFrame, seed: int) -> DataFrame:
    """Split every node's shards in two halves and its quotas by a multivariate hypergeometric draw.

    Going through all blocks of the node, the next one goes to the lower half
    with the chance (still needed there) / (blocks left).
    """
    drawn = F.expr(f"""
        aggregate(quotas,
            named_struct('need', cast(total * (middle - low) div (high - low) as bigint), 'left', total,
                         'lower', cast(array() as array<bigint>)),
            (node, quota) -> transform(array(aggregate(
                if(quota > 0, sequence(1L, quota), cast(array() as array<bigint>)),
                named_struct('need', node.need, 'left', node.left),
                (s, i) -> named_struct(
                    'need', s.need - if(pmod(xxhash64({seed}L, low, high, s.left), s.left) < s.need, 1L, 0L),
                    'left', s.left - 1L))),
                s -> named_struct('need', s.need, 'left', s.left, 'lower', concat(node.lower, array(node.need - s.need)))
            )[0]).lower""")
    halves = F.array(
        F.struct("low", F.col("middle").alias("high"), F.col("lower").alias("quotas")),
        F.struct(F.col("middle").alias("low"), "high",
                 F.zip_with("quotas", "lower", lambda a, b: a - b).alias("quotas")))
    return (nodes.withColumn("middle", F.expr("low + (high - low + 1) div 2"))
            .withColumn("total", F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b))
            .withColumn("lower", drawn)
            .select(F.explode(F.when(F.col("high") - F.col("low") > 1, halves).otherwise(
                F.array(F.struct("low", "high", "quotas")))).alias("node")).select("node.*"))
