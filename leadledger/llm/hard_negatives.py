"""Hard negatives for contrastive training: rows of other labels that score close below a positive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.box_tree import LEAST, MOST, highest_products, pack_slabs
from leadledger.session import store


def whole_vectors(rows: DataFrame, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, label, vector): each component x as floor(scale * x).

    Rows with a null id, label or vector, or with a null or non-finite
    component, are left out.  Of rows that share an id, the one with the
    smallest label and vector stays.
    """
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                         F.col(vector_column).alias("vector"), finite.alias("finite")).filter(
        "id is not null and label is not null and finite")
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return usable.select("id", F.struct("label", whole.alias("vector")).alias("row")).groupBy("id").agg(
        F.min("row").alias("row")).select("id", "row.*")


def mine_negatives(rows: DataFrame, anchor: Column, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives.

    ``anchor`` is a condition on ``id`` that picks the anchors.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    inner products.  For each, up to ``negatives`` rows of other labels follow
    whose score is between ``least_percent`` and ``most_percent`` of the
    positive's.  Scores are exact; ties go to smaller ids.  ``whole_vectors``
    says which rows take part.  No rows give no result.
    """
    points = store(whole_vectors(rows, id_column, label_column, vector_column, scale), "whole-vectors")
    slabs = pack_slabs(points)
    anchors = points.filter(anchor).withColumnRenamed("id", "own")
    whole_range = anchors.select("*", F.lit(0).cast("long").alias("part"), F.lit(LEAST).alias("low"), F.lit(MOST).alias("high"))
    near = store(highest_products(slabs, whole_range, positives, True).select(
        "own", F.col("rank").cast("long").alias("part"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    # whole scores between two hundredths of the positive's: the lower limit rounds up, the upper one down
    windows = near.join(anchors, "own").withColumns({
        "low": F.expr(f"-((-{least_percent} * positive_score - pmod(-{least_percent} * positive_score, 100)) div 100)"),
        "high": F.expr(f"({most_percent} * positive_score - pmod({most_percent} * positive_score, 100)) div 100")})
    found = highest_products(slabs, windows, negatives, False)
    return found.join(near, ["own", "part"]).select(
        F.col("own").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
