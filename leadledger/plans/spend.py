"""Jobs over the landed insight lines: validation, staging and the spend fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.names import PLATFORMS
from leadledger.operators import facts, staging, validation
from leadledger.session import ensure_checkpoint_dir, store
from leadledger.sources.raw_zone import read_raw_lines
from leadledger.sources.tables import read_table


def insight_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_insights")


def validated(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.validate_insights(insight_lines(spark, base_dir))


def verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.batch_verdicts(validated(spark, base_dir))


def typed_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed distinct lines, written once under the checkpoint folder.

    The batch gate and the lines it admits both read these rows; without the
    materialisation each side would scan, de-duplicate and parse every
    payload again.  The gate is then a join against one row per batch, which
    adaptive execution broadcasts or splits when one batch is very large.
    """
    ensure_checkpoint_dir(spark)
    return store(validated(spark, base_dir), "typed-lines")


def staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """stage_ads: the staging view over every accepted batch."""
    lines = typed_once(spark, base_dir)
    return staging.stage_rows(validation.accepted_lines(lines, validation.batch_verdicts(lines)))


def spend_fact(spark: SparkSession, base_dir: str, stage: DataFrame | None = None) -> DataFrame:
    """fct_ad_spend rebuilt from the raw zone (newest accepted pull per ad-day).

    ``stage`` reuses staged rows a job already holds, so one job types the
    landed lines once.
    """
    return facts.aggregate_spend(staging.replay_raw(stage if stage is not None else staged(spark, base_dir)))


# --- registered jobs -------------------------------------------------------

def read_raw_zone_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw_lines(insight_lines(spark, base_dir))


def validate_insights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validated(spark, base_dir).drop("account_id")


def validate_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return verdicts(spark, base_dir).select(
        "raw_key", "run_id", "platform", "landed_at", "lines", "invalid_lines",
        "clicks_over_impressions", "accepted")


def quarantine_invalid_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.quarantine_invalid_rows(insight_lines(spark, base_dir))


def stage_ads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged(spark, base_dir)


def replay_raw_job(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    return staging.replay_raw(staged(spark, base_dir), start, end)


def fct_ad_spend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spend_fact(spark, base_dir)


def lookback_filter_job(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 6, 30),
                        lookback_days: int = 7) -> DataFrame:
    return staging.lookback_filter(staged(spark, base_dir), as_of, lookback_days)


def union_platforms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage each platform's batches separately, then conform and stack them."""
    all_staged = staged(spark, base_dir)
    sets = {p: all_staged.filter(F.col("platform") == p) for p in PLATFORMS}
    # rows of any platform outside the known four pass through unchanged
    others = all_staged.filter(~F.col("platform").isin(*PLATFORMS) | F.col("platform").isNull())
    return staging.union_platforms(sets).unionByName(others.select(*staging.STAGED_COLUMNS))
