"""Connected components of an edge table in a logarithmic number of rounds."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.session import store

MAX_ROUNDS = 60
LINKS_AT_ONCE = 1 << 20


class ComponentsDidNotSettle(RuntimeError):
    """Raised when components still change after the round limit."""


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component) for every node of ``edges`` (node_a, node_b) that has a neighbour.

    ``component`` is the smallest node reachable.  Every round first lets each
    task contract the links it holds, then links the larger neighbours of every
    node to its smallest neighbour, then the smaller ones, so chains fold up in
    logarithmically many rounds.  Smallest neighbours come from map-side
    combined aggregations and go back through joins, whose hot keys adaptive
    execution splits.  Every round is stored, which ends the lineage.  Edges
    with a null end are ignored.
    """
    links = store(_contract(edges.select(F.greatest("node_a", "node_b").alias("node"),
                                         F.least("node_a", "node_b").alias("to"),
                                         (F.col("node_a") != F.col("node_b")).alias("differ"))
                            .filter("differ").drop("differ")), "links")
    for _ in range(max_rounds):
        tasks = -(-links.count() // LINKS_AT_ONCE)
        links = store(_contract(links.coalesce(max(1, tasks))), "links")
        if _settled(links):
            roots = links.select(F.col("to").alias("node")).distinct()
            return links.select("node", F.col("to").alias("component")).unionByName(
                roots.select("node", F.col("node").alias("component")))
        links = store(_link_smaller(_link_larger(links)), "links")
    raise ComponentsDidNotSettle(f"components did not settle within {max_rounds} rounds")


def _contract(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes, at most one a node for every ``LINKS_AT_ONCE`` links of a task.

    Each node is linked to the smallest one that it reaches by those links.
    """
    at_once = LINKS_AT_ONCE

    def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                rows += batch.num_rows
            if not rows or batch is not None and rows < at_once:
                continue
            table = pa.Table.from_batches(held)
            held, rows = [], 0
            ends = pa.chunked_array(table["node"].chunks + table["to"].chunks).combine_chunks().dictionary_encode()
            order = pc.sort_indices(ends.dictionary)
            nodes, place = ends.dictionary.take(order), np.arange(len(order))
            rank = np.empty(len(order), np.int64)
            rank[order.to_numpy()] = place
            one, other = np.split(rank[ends.indices.to_numpy()], 2)
            label, before = place, None
            while before is None or (label != before).any():
                before, label = label, label.copy()
                least = np.minimum(before[one], before[other])
                np.minimum.at(label, before[one], least)
                np.minimum.at(label, before[other], least)
                while (label[label] != label).any():
                    label = label[label]
            moved = np.flatnonzero(label != place)
            yield pa.record_batch([nodes.take(pa.array(moved)), nodes.take(pa.array(label[moved]))], ["node", "to"])

    return links.mapInArrow(contracted, links.schema)


def _settled(links: DataFrame) -> bool:
    """Whether every node that has a link to a smaller one has no other link."""
    ends = links.select(F.inline(F.array(F.struct(F.col("node").alias("end"), F.lit(1).alias("up")),
                                         F.struct(F.col("to").alias("end"), F.lit(0).alias("up")))))
    ends = ends.groupBy("end").agg(F.max("up").alias("up"), F.count(F.lit(1)).alias("links"))
    return ends.filter("up = 1 and links > 1").count() == 0


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.select(F.inline(F.array(F.struct("node", "to"), F.struct(F.col("to").alias("node"),
                                                                          F.col("node").alias("to")))))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    return (both.filter(F.col("to") > F.col("node")).join(least, "node")
            .select(F.col("to").alias("node"), F.least("least", "node").alias("to")))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    return links.join(least, "node").select(F.inline(F.array(
        F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to"))
    ))).filter(F.col("node") != F.col("to")).distinct()
