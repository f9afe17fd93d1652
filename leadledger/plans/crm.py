"""Jobs over the CRM tables, joined to the spend fact where a report needs it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger.operators import crm, crm_reports, history, reports
from leadledger.plans import spend
from leadledger.session import ensure_checkpoint_dir
from leadledger.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def staged_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm.stg_crm_leads(_t(spark, base_dir, "crm_leads"))


def counselor_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.dim_counselor(_t(spark, base_dir, "counselor_changes"))


def leads_with_office(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CRM lead with its counselor's office when the lead was created."""
    leads = _t(spark, base_dir, "crm_leads").select("lead_id", "counselor_id", "created_at")
    return history.office_at(leads, counselor_versions(spark, base_dir), "counselor_id", "created_at")


def attribution(spark: SparkSession, base_dir: str, stage: DataFrame | None = None) -> DataFrame:
    stage = stage if stage is not None else spend.staged(spark, base_dir)
    return crm.attribute_leads(staged_leads(spark, base_dir), _t(spark, base_dir, "form_leads"), stage)


def deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return crm.dedupe_leads(staged_leads(spark, base_dir))


def persons(spark: SparkSession, base_dir: str, stage: DataFrame | None = None) -> DataFrame:
    """fct_leads: one row per deduplicated person."""
    return crm_reports.fct_leads(deduped(spark, base_dir), staged_leads(spark, base_dir),
                                 attribution(spark, base_dir, stage), leads_with_office(spark, base_dir))


# --- registered jobs -------------------------------------------------------

def stg_crm_leads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged_leads(spark, base_dir)


def dedupe_leads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return deduped(spark, base_dir)


def attribute_leads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attribution(spark, base_dir)


def unattributed_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm.unattributed_rate(_t(spark, base_dir, "crm_leads"), attribution(spark, base_dir))


def lead_source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm.lead_source_mix(_t(spark, base_dir, "crm_leads"), attribution(spark, base_dir))


def fct_leads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return persons(spark, base_dir)


def reconcile_leads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm.reconcile_leads(_t(spark, base_dir, "form_leads"), _t(spark, base_dir, "crm_leads"))


def lead_sync_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm.lead_sync_rate(_t(spark, base_dir, "form_leads"), _t(spark, base_dir, "crm_leads"))


def crm_cost_per_lead_job(spark: SparkSession, base_dir: str) -> DataFrame:
    stage = spend.staged(spark, base_dir)
    return crm_reports.crm_cost_per_lead(spend.spend_fact(spark, base_dir, stage), persons(spark, base_dir, stage))


def dim_counselor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return counselor_versions(spark, base_dir)


def lead_office_at_creation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return leads_with_office(spark, base_dir).select("lead_id", "counselor_id", "created_at", "office")


def fct_contracts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm_reports.fct_contracts(_t(spark, base_dir, "contracts"), _t(spark, base_dir, "crm_leads"),
                                     counselor_versions(spark, base_dir))


def speed_to_lead_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm_reports.speed_to_lead(leads_with_office(spark, base_dir), _t(spark, base_dir, "contacts"))


def approx_speed_to_lead_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm_reports.approx_speed_to_lead_quantiles(leads_with_office(spark, base_dir),
                                                      _t(spark, base_dir, "contacts"))


def approx_persons_by_campaign_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm_reports.approx_persons_by_campaign(staged_leads(spark, base_dir), attribution(spark, base_dir))


def uncontacted_leads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm_reports.uncontacted_leads(leads_with_office(spark, base_dir), _t(spark, base_dir, "contacts"))


def counselor_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm_reports.counselor_conversion(leads_with_office(spark, base_dir), _t(spark, base_dir, "contracts"))


def crm_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm_reports.crm_funnel(_t(spark, base_dir, "crm_leads"), _t(spark, base_dir, "contacts"),
                                  _t(spark, base_dir, "contracts"))


def office_monthly_crm_cpl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    stage = spend.staged(spark, base_dir)
    fact = spend.spend_fact(spark, base_dir, stage)
    return crm_reports.office_monthly_crm_cpl(fact, persons(spark, base_dir, stage), reports.dim_campaign(fact))


def rpt_executive_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    stage = spend.staged(spark, base_dir)
    return crm_reports.rpt_executive_summary(spend.spend_fact(spark, base_dir, stage), persons(spark, base_dir, stage),
                                             _t(spark, base_dir, "contracts"))


def campaign_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    stage = spend.staged(spark, base_dir)
    return crm_reports.campaign_revenue(reports.dim_campaign(spend.spend_fact(spark, base_dir, stage)),
                                        attribution(spark, base_dir, stage), _t(spark, base_dir, "contracts"))


def check_orphans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm_reports.check_orphans(
        _t(spark, base_dir, "contacts"), _t(spark, base_dir, "contracts"), _t(spark, base_dir, "crm_leads"),
        _t(spark, base_dir, "form_leads"), _t(spark, base_dir, "counselor_changes"), spend.staged(spark, base_dir))
