"""Readers for the input tables, each with an explicit schema.

File sources read every column as nullable and would otherwise infer types;
passing the schema keeps types fixed and lets Parquet prune columns and push
filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "ad_insights": (
        "raw_key string, platform string, account_id string, run_id string, "
        "landed_at timestamp, line_no int, payload string"),
    "pull_runs": (
        "run_id string, dag_id string, platform string, account_id string, "
        "run_date date, started_at timestamp, finished_at timestamp, "
        "status string, raw_key string, error_message string"),
    "crm_leads": (
        "lead_id bigint, created_at timestamp, full_name string, phone string, "
        "email string, fb_lead_id string, landing_url string, counselor_id bigint"),
    "form_leads": (
        "fb_lead_id string, platform string, campaign_id string, ad_set_id string, "
        "ad_id string, submitted_at timestamp"),
    "contacts": "lead_id bigint, contacted_at timestamp, channel string",
    "contracts": (
        "contract_id bigint, lead_id bigint, contract_value decimal(14,2), "
        "signed_at timestamp"),
    "counselor_changes": "counselor_id bigint, office string, effective_at timestamp",
    "ad_set_offices": "platform string, ad_set_id string, office string",
    "api_exchanges": (
        "exchange_id bigint, pull_id bigint, platform string, account_id string, since date, until date, "
        "after_cursor string, requested_at timestamp, http_status int, body string"),
    "budgets": "month date, office string, budget decimal(14,2)",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with its declared schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).crm_leads`` reads one table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
