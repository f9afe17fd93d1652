"""Format reply trees as chat conversations with a loss mask.

Messages point to the message they answer.  Self-joins that double their reach
each round give every message its depth and the total score on its path from
the root, so a thread of any length takes logarithmically many rounds.  The
leaves of a tree are ranked by that score, and the same hops lead from the
chosen leaves back over all messages of their paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadledger.session import ensure_checkpoint_dir

START, END = "<|im_start|>", "<|im_end|>\n"


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages on the ``branches`` best root-to-leaf paths of every tree: (tree, leaf, depth, role, text).

    ``messages`` has tree, node, parent, score, role and text; (tree, node) is
    unique.  A path's rank is its mean score, then its smallest leaf.  A null
    score counts as 0.  A message whose parent is null or missing is a root.
    Messages that answer each other in a circle have no root and are left out,
    and so are messages without a tree.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    reach = (nodes.join(known, ["tree", "parent"], "left")
             .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).alias("length"),
                     F.col("score").alias("total")).checkpoint())
    inner = nodes.select("tree", F.col("parent").alias("node")).distinct()
    hops, left, before = [], reach.filter("up is not null").count(), None
    while left and left != before:  # only circles are left once a round ends no path
        hops.append(reach.filter("up is not null").select("tree", "node", "up"))
        above = reach.select("tree", F.col("node").alias("up"), F.col("up").alias("_up"),
                             F.col("length").alias("_length"), F.col("total").alias("_total"))
        reach = reach.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("_up").alias("up"), (F.col("length") + F.coalesce("_length", F.lit(0))).alias("length"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total")).checkpoint()
        before, left = left, reach.filter("up is not null").count()
    leaves = reach.filter("up is null").join(inner, ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "node"))
    path = leaves.withColumn("rank", rank).filter(F.col("rank") <= branches).select(
        "tree", F.col("node").alias("leaf"), "node")
    for hop in reversed(hops):
        path = path.join(hop, ["tree", "node"], "left").select(
            "tree", "leaf", F.explode(F.array_compact(F.array("node", "up"))).alias("node"))
    depth = reach.select("tree", "node", F.col("length").alias("depth"))
    return path.join(depth, ["tree", "node"]).join(messages.select("tree", "node", "role", "text"), ["tree", "node"]) \
        .select("tree", "leaf", "depth", "role", "text")


def format_chats(paths: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(tree, leaf, chat, loss_spans) with one conversation for each path of ``best_paths``.

    A turn reads ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and
    a line feed.  Null roles and texts are empty.  ``loss_spans`` holds (start,
    length) in code points of each text by ``learned_role``, which is what a
    model learns to write.  ``escape`` keeps texts from looking like marks.
    """
    role = _one_line(escape(F.coalesce("role", F.lit(""))))
    text = escape(F.coalesce("text", F.lit("")))
    turns = paths.select("tree", "leaf", "depth", (F.col("role") == learned_role).alias("learned"),
                         F.concat(F.lit(START), role, F.lit("\n")).alias("head"), text.alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END)))
    up_to = F.sum(F.char_length("turn")).over(Window.partitionBy("tree", "leaf").orderBy("depth"))
    start = up_to - F.char_length("turn") + F.char_length("head")
    span = F.when(F.col("learned"), F.struct(start.alias("start"), F.char_length("body").cast("long").alias("length")))
    return (turns.withColumn("span", span).groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct("depth", "turn"))).alias("turns"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"))
        .select("tree", "leaf", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("chat"), "loss_spans"))


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on; ``unescape`` takes it out."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _any_lines(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def read_chat(chat: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(chat, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = F.substring(part, F.lit(len(START) + 1), line - len(START) - 1)
        return F.struct(unescape(_any_lines(role)).alias("role"),
                        unescape(F.substring(part, line + 1, F.char_length(part))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learned_texts(chat: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, one by one."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(chat, (s["start"] + 1).cast("int"),
                                                                  s["length"].cast("int"))))
