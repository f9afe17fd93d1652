"""The daily spend fact: date x platform x campaign x ad set with office and ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.functions.names import office_from_name
from leadledger.functions.ratios import click_through_pct, cost_per_lead

FACT_GRAIN = ["date", "platform", "campaign_id", "campaign_name", "ad_set_id"]
# Upsert key: the grain without the campaign name.
FACT_KEY = ["date", "platform", "campaign_id", "ad_set_id"]
FACT_COLUMNS = [
    "date", "platform", "campaign_id", "campaign_name", "ad_set_id", "office", "spend",
    "impressions", "clicks", "leads", "cpl", "ctr_pct", "updated_at",
]
FACT_SCHEMA = (
    "date date, platform string, campaign_id string, campaign_name string, ad_set_id string, "
    "office string, spend decimal(22,2), impressions bigint, clicks bigint, leads bigint, "
    "cpl decimal(22,2), ctr_pct decimal(20,4), updated_at timestamp")


def with_ratios(df: DataFrame, spend_type: str = "decimal(22,2)") -> DataFrame:
    """Add cpl and ctr_pct recomputed from the summed columns."""
    return df.withColumn("cpl", cost_per_lead(F.col("spend"), F.col("leads"), spend_type)) \
             .withColumn("ctr_pct", click_through_pct(F.col("clicks"), F.col("impressions")))


def aggregate_spend(staged: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Sum staged rows to the fact grain and derive office, cpl and ctr_pct.

    API-repeated lines count each time.  ``updated_at`` is the latest
    ``loaded_at`` of the rows summed unless a fixed value is given.  The
    aggregation is partial per input partition first, so a campaign that holds
    a large share of the rows is combined map-side before the shuffle.
    """
    agg = staged.groupBy(*FACT_GRAIN).agg(
        F.sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(F.col("leads").cast("bigint")).alias("leads"),
        F.max("loaded_at").alias("updated_at"),
    )
    if updated_at is not None:
        agg = agg.withColumn("updated_at", updated_at)
    agg = agg.withColumn("office", office_from_name(F.col("campaign_name")))
    return with_ratios(agg).select(*FACT_COLUMNS)
