"""Jobs for run monitoring, data-quality checks, dimensions and spend reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.names import office_from_name
from leadledger.operators import quality, reports, restatements, runs, staging, validation
from leadledger.plans import spend
from leadledger.sources.tables import read_table

CHECK_AS_OF = dt.datetime(2024, 7, 1, 2, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.log_run(_t(spark, base_dir, "pull_runs"), spend.verdicts(spark, base_dir))


# --- pulls and runs ----------------------------------------------------------

def batch_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.batch_summary(spend.validated(spark, base_dir))


def log_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_log(spark, base_dir)


def run_durations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.run_durations(run_log(spark, base_dir))


def pull_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.pull_gaps(_t(spark, base_dir, "pull_runs"), spend.verdicts(spark, base_dir))


def check_repeated_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.check_repeated_lines(spend.insight_lines(spark, base_dir))


def restatement_deltas_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return restatements.restatement_deltas(spend.staged(spark, base_dir))


def spend_maturity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return restatements.spend_maturity(spend.staged(spark, base_dir))


def detect_schema_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.schema_versions(spend.insight_lines(spark, base_dir))


# --- data quality ------------------------------------------------------------

def staging_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staging tests over the valid lines of every batch, accepted or not."""
    lines = spend.validated(spark, base_dir).filter(validation.is_valid())
    return quality.staging_checks(staging.stage_rows(lines))


def run_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.fact_checks(spend.spend_fact(spark, base_dir), CHECK_AS_OF)


def check_unique_grain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_unique_grain(spend.spend_fact(spark, base_dir))


def check_recency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_recency(spend.spend_fact(spark, base_dir), CHECK_AS_OF)


def unknown_office_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unknown_office_rate(spend.spend_fact(spark, base_dir))


def check_reasonable_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_reasonable_values(spend.spend_fact(spark, base_dir), Decimal("50.00"))


def campaign_name_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.campaign_name_conflicts(spend.staged(spark, base_dir))


# --- dimensions and reports --------------------------------------------------

def office_from_campaign_job(spark: SparkSession, base_dir: str) -> DataFrame:
    names = spend.staged(spark, base_dir).select("campaign_name").distinct()
    return names.select("campaign_name", office_from_name(F.col("campaign_name")).alias("office"))


def parse_campaign_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.parse_campaign_names(spend.staged(spark, base_dir))


def dim_campaign_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dim_campaign(spend.spend_fact(spark, base_dir))


def dim_office_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dim_office(spark, spend.spend_fact(spark, base_dir))


def dim_ad_set_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = spend.typed_once(spark, base_dir)
    accepted = validation.accepted_lines(lines, validation.batch_verdicts(lines))
    return reports.dim_ad_set(accepted, _t(spark, base_dir, "ad_set_offices"))


def map_ad_set_office_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.map_ad_set_office(spend.spend_fact(spark, base_dir), _t(spark, base_dir, "ad_set_offices"))


def office_spend_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.office_spend_daily(map_ad_set_office_job(spark, base_dir))


def cpl_by_campaign_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cpl_by_campaign(spend.spend_fact(spark, base_dir))


def rpt_cpl_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rpt_cpl_daily(spend.spend_fact(spark, base_dir))


def rpt_office_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rpt_office_monthly(spend.spend_fact(spark, base_dir))


def platform_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.platform_comparison(spend.spend_fact(spark, base_dir))


def spend_pacing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.spend_pacing(spend.spend_fact(spark, base_dir), _t(spark, base_dir, "budgets"))


def budget_variance_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.budget_variance_monthly(spend.spend_fact(spark, base_dir), _t(spark, base_dir, "budgets"))
