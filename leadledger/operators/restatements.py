"""Restatements: how later pulls change an ad-day's reported values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger.functions.timeutil import utc_date

AD_DAY = ["platform", "ad_id", "date"]


def _per_pull(staged: DataFrame) -> DataFrame:
    """Sums per (batch, ad-day); API-repeated lines are summed."""
    return staged.groupBy("raw_key", *AD_DAY).agg(
        F.sum("spend").alias("spend"),
        F.sum(F.col("leads").cast("bigint")).alias("leads"),
        F.max("loaded_at").alias("loaded_at"))


def restatement_deltas(staged: DataFrame) -> DataFrame:
    """First and final accepted values of each ad-day and their change."""
    order = F.struct("loaded_at", "raw_key")
    vals = F.struct("spend", "leads")
    per = _per_pull(staged).groupBy(*AD_DAY).agg(
        F.count(F.lit(1)).alias("pulls"),
        F.min_by(vals, order).alias("first"),
        F.max_by(vals, order).alias("final"))
    return per.select(
        *AD_DAY, "pulls",
        F.col("first.spend").alias("first_spend"), F.col("final.spend").alias("final_spend"),
        (F.col("final.spend") - F.col("first.spend")).alias("spend_change"),
        F.col("first.leads").alias("first_leads"), F.col("final.leads").alias("final_leads"),
        (F.col("final.leads") - F.col("first.leads")).alias("leads_change"))


def spend_maturity(staged: DataFrame) -> DataFrame:
    """Share of an ad-day's final spend already reported ``lag`` days after it."""
    per = _per_pull(staged)
    w = Window.partitionBy(*AD_DAY)
    final = F.max_by(F.col("spend"), F.struct("loaded_at", "raw_key")).over(w)
    per = per.withColumn("final", final).withColumn(
        "lag", F.datediff(utc_date(F.col("loaded_at")), F.col("date")))
    out = per.groupBy("platform", "lag").agg(
        F.count(F.lit(1)).alias("ad_days"),
        F.sum("spend").alias("reported_spend"),
        F.sum("final").alias("final_spend"))
    return out.select(
        "platform", F.col("lag").cast("int").alias("lag"), "ad_days",
        F.col("reported_spend").cast("decimal(32,2)").alias("reported_spend"),
        F.col("final_spend").cast("decimal(32,2)").alias("final_spend"),
        F.when(F.col("final_spend") != 0,
               F.col("reported_spend").cast("double") / F.col("final_spend").cast("double"))
        .alias("completeness"))
