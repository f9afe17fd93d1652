"""Comparison of stored spend with what the ads API reports now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.operators.staging import stage_rows
from leadledger.operators.validation import type_lines

KEY = ["pull_id", "ad_id", "date"]


def audit_spend(pulls: DataFrame, reported: DataFrame, stored: DataFrame) -> DataFrame:
    """One row for each ad and day of each pull, by what became of its spend and leads.

    ``pulls`` are the complete ones, with what they asked for; ``reported`` their
    elements as insight lines, whose run_id is the pull; ``stored`` the newest
    staged rows with their account_id.  Elements without a valid ad and date are
    left out, and other invalid figures count as 0.
    """
    asked = pulls.select("pull_id", "platform", "account_id", "since", "until")
    in_range = F.col("date").between(F.col("since"), F.col("until"))
    typed = type_lines(reported).filter("ad_id is not null and date is not null")
    api = (stage_rows(typed.withColumn("raw_key", F.col("run_id"))).withColumn("pull_id", F.col("raw_key").cast("bigint"))
           .join(asked.select("pull_id", "since", "until"), "pull_id").filter(in_range))
    # summed by ad-day first, since several pulls may ask for one
    ours = (stored.groupBy("platform", "account_id", "ad_id", "date").agg(F.sum("spend").alias("spend"), F.sum("leads").alias("leads"))
            .join(asked, ["platform", "account_id"]).filter(in_range))

    def side(rows: DataFrame, is_api: bool) -> DataFrame:
        return rows.select(*KEY, F.lit(is_api).alias("api"), F.col("spend").cast("decimal(22,2)").alias("spend"),
                           F.col("leads").cast("bigint").alias("leads"))

    both = side(api, True).unionByName(side(ours, False)).groupBy(*KEY).agg(*[
        F.sum(F.when(F.col("api") == is_api, F.col(name))).cast(kind).alias(f"{prefix}_{name}")
        for name, kind in (("spend", "decimal(22,2)"), ("leads", "bigint")) for prefix, is_api in (("api", True), ("stored", False))])
    same = (F.col("api_spend") == F.col("stored_spend")) & (F.col("api_leads") == F.col("stored_leads"))
    status = (F.when(F.col("stored_spend").isNull(), "missing").when(F.col("api_spend").isNull(), "withdrawn")
              .when(same, "equal").otherwise("changed"))
    return both.join(asked.select("pull_id", "platform"), "pull_id").select(
        "pull_id", "platform", "ad_id", "date", "api_spend", "stored_spend", "api_leads", "stored_leads", status.alias("status"))
