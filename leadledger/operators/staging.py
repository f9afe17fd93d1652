"""Staging: accepted lines cast to the staging view, windows and replays over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAGED_COLUMNS = [
    "campaign_id", "campaign_name", "ad_set_id", "ad_id", "date", "platform", "spend",
    "impressions", "clicks", "leads", "loaded_at", "raw_key",
]

LOAD_COLUMNS = [
    "campaign_id", "campaign_name", "ad_set_id", "ad_set_name", "ad_id", "ad_name", "date",
    "spend", "impressions", "clicks", "leads", "loaded_at",
]

UNKNOWN_ID = "unknown"


def stage_rows(lines: DataFrame) -> DataFrame:
    """The staging view of typed lines: ids filled, metrics floored at zero.

    spend keeps its 4-place value rounded half up to 2 places (so 1.00495
    gives 1.0050, then 1.01); null or negative metrics become 0; missing ad
    set and ad ids become ``'unknown'`` while campaign_id stays as it is.
    """
    spend2 = F.round(F.col("spend"), 2).cast("decimal(12,2)")
    # greatest() skips nulls, so a null metric becomes 0 as well
    return lines.select(
        F.col("campaign_id"),
        F.col("campaign_name"),
        F.coalesce("ad_set_id", F.lit(UNKNOWN_ID)).alias("ad_set_id"),
        F.coalesce("ad_id", F.lit(UNKNOWN_ID)).alias("ad_id"),
        F.col("date"),
        F.col("platform"),
        F.greatest(spend2, F.lit(0).cast("decimal(12,2)")).alias("spend"),
        F.greatest("impressions", F.lit(0).cast("bigint")).alias("impressions"),
        F.greatest("clicks", F.lit(0).cast("bigint")).alias("clicks"),
        F.greatest(F.coalesce("leads", F.lit(0)), F.lit(0)).cast("int").alias("leads"),
        F.col("landed_at").alias("loaded_at"),
        F.col("raw_key"),
    )


def load_rows(lines: DataFrame) -> DataFrame:
    """Rows of the staging table for one batch: typed fields, 4-place spend."""
    return lines.select(
        "campaign_id", "campaign_name", "ad_set_id", "ad_set_name", "ad_id", "ad_name", "date",
        "spend", "impressions", "clicks", "leads", F.col("landed_at").alias("loaded_at"))


def lookback_filter(staged: DataFrame, as_of: dt.date, lookback_days: int = 7) -> DataFrame:
    """Rows dated from ``as_of - lookback_days`` through ``as_of`` (0 keeps as_of alone)."""
    if lookback_days < 0:
        raise ValueError("lookback_days must be at least 0")
    start = as_of - dt.timedelta(days=lookback_days)
    return staged.filter(F.col("date").between(F.lit(start), F.lit(as_of)))


def newest_pull_only(staged: DataFrame) -> DataFrame:
    """Keep, per (platform, ad_id, date), only rows of the newest batch.

    Newest is the latest ``loaded_at``, ties to the greatest ``raw_key``.
    API-repeated lines of the kept batch all stay.  The window key is one
    ad-day, which at most a handful of pulls share, so no task holds a hot
    group.  Its hash comes first, because ids that begin alike are slow to sort.
    """
    ad_day = ["platform", "ad_id", "date"]
    w = Window.partitionBy(F.xxhash64(*ad_day), *ad_day)
    pull = F.struct("loaded_at", "raw_key")
    return (staged.withColumn("_newest", F.max(pull).over(w))
            .filter(pull == F.col("_newest")).drop("_newest"))


def replay_raw(staged: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Staged rows rebuilt from the raw zone alone, newest accepted pull per ad-day."""
    if start is not None:
        staged = staged.filter(F.col("date") >= F.lit(start))
    if end is not None:
        staged = staged.filter(F.col("date") <= F.lit(end))
    return newest_pull_only(staged).select(*STAGED_COLUMNS)


def union_platforms(staged_sets: dict[str, DataFrame],
                    mappings: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Conform each platform's staged set to one schema and stack them.

    ``mappings[platform]`` maps output column to the source column of that
    platform (identity when absent); ``platform`` always names the source.
    """
    parts = []
    for platform, df in staged_sets.items():
        mapping = (mappings or {}).get(platform, {})
        cols = [F.col(mapping.get(c, c)).alias(c) for c in STAGED_COLUMNS if c != "platform"]
        parts.append(df.select(*cols, F.lit(platform).alias("platform")).select(*STAGED_COLUMNS))
    if not parts:
        raise ValueError("no staged sets to union")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
