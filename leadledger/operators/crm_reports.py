"""Reports that join CRM leads, contacts and contracts to spend.

Every join here is between sides already aggregated or reduced to one row
per key, so no join multiplies spend, leads or contracts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger.functions.names import UNKNOWN_OFFICE, office_from_name
from leadledger.functions.ratios import cost_per_lead
from leadledger.functions.timeutil import hours_between, minutes_between, utc_date, utc_month
from leadledger.operators.history import office_at
from leadledger.operators.selection import exact_median


def _zero() -> F.Column:
    return F.lit(Decimal("0.00"))


def fct_leads(dedupe: DataFrame, stg: DataFrame, attribution: DataFrame, offices: DataFrame) -> DataFrame:
    """One row per person, described by its primary (earliest) lead."""
    primary = dedupe.filter("is_primary").select("lead_id", F.col("group_size").alias("leads_merged"))
    return (primary.join(stg.select("lead_id", "created_at", "counselor_id"), "lead_id")
            .join(attribution, "lead_id", "left")
            .join(offices.select("lead_id", "office"), "lead_id", "left")
            .select("lead_id", "created_at", "counselor_id", "leads_merged", "source_type", "platform",
                    "campaign_id", "ad_set_id", "office"))


def first_contacts(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per lead: the earliest contact at or after creation (null when none).

    Contacts are reduced to distinct (lead, time) first; attempts before the
    lead was created and contacts of unknown leads drop out in the join.
    """
    c = contacts.select("lead_id", "contacted_at").distinct()
    hits = (leads.select("lead_id", "created_at").join(c, "lead_id")
            .filter(F.col("contacted_at") >= F.col("created_at"))
            .groupBy("lead_id").agg(F.min("contacted_at").alias("first_contact")))
    return leads.join(hits, "lead_id", "left")


def speed_to_lead(leads_with_office: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per office: leads, contacted leads, mean and median minutes to first contact.

    The median is exact (the two middle values averaged for an even count)
    and found by bucket refinement over integer microseconds, so no task
    holds all of an office's values even when one office has most leads.
    """
    fc = (first_contacts(leads_with_office, contacts)
          .select(F.coalesce("office", F.lit(UNKNOWN_OFFICE)).alias("office"), "first_contact",
                  (F.unix_micros("first_contact") - F.unix_micros("created_at")).alias("_us"))
          .checkpoint())
    stats = fc.groupBy("office").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("first_contact").alias("contacted"),
        F.avg(F.col("_us").cast("double") / 60_000_000.0).alias("mean_minutes"))
    med = exact_median(fc.filter(F.col("_us").isNotNull()).select("office", "_us"), "office", "_us")
    return stats.join(med.select("office", (F.col("median") / 60_000_000.0).alias("median_minutes")),
                      "office", "left").select("office", "leads", "contacted", "mean_minutes", "median_minutes")


def approx_speed_to_lead_quantiles(leads_with_office: DataFrame, contacts: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 minutes to first contact per office.

    ``percentile_approx`` keeps a bounded summary per office and merges it
    across partitions; with the default accuracy the rank error is 1/10000.
    """
    fc = first_contacts(leads_with_office, contacts).filter(F.col("first_contact").isNotNull())
    fc = fc.withColumn("office", F.coalesce("office", F.lit(UNKNOWN_OFFICE))).withColumn(
        "minutes", minutes_between(F.col("created_at"), F.col("first_contact")))
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return fc.groupBy("office").agg(F.count(F.lit(1)).alias("contacted"), q.alias("_q")).select(
        "office", "contacted", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_persons_by_campaign(stg: DataFrame, attribution: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct phones per attributed campaign and UTC month (HyperLogLog++)."""
    j = (stg.filter(F.col("phone_norm").isNotNull()).select("lead_id", "created_at", "phone_norm")
         .join(attribution.filter(F.col("campaign_id").isNotNull()).select("lead_id", "campaign_id"), "lead_id"))
    out = j.groupBy("campaign_id", utc_month(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.approx_count_distinct("phone_norm", rsd).alias("_persons"))
    return out.select("campaign_id", "month", "leads",
                      F.least("_persons", "leads").cast("bigint").alias("persons"))


def uncontacted_leads(leads_with_office: DataFrame, contacts: DataFrame, hours: int = 24) -> DataFrame:
    """Leads first contacted more than ``hours`` after creation, or never."""
    fc = first_contacts(leads_with_office, contacts).withColumn(
        "hours_to_contact", hours_between(F.col("created_at"), F.col("first_contact")))
    late = F.col("first_contact").isNull() | (
        F.unix_micros("first_contact") - F.unix_micros("created_at") > F.lit(hours * 3_600_000_000))
    return fc.filter(late).select("lead_id", "created_at", "counselor_id", "office", "hours_to_contact")


def counselor_conversion(leads_with_office: DataFrame, contracts: DataFrame) -> DataFrame:
    """Share of each counselor's leads that signed, by office at lead creation."""
    signed = contracts.filter(F.col("lead_id").isNotNull()).select("lead_id").distinct() \
        .withColumn("_signed", F.lit(True))
    j = (leads_with_office.filter(F.col("counselor_id").isNotNull())
         .join(signed, "lead_id", "left")
         .withColumn("office", F.coalesce("office", F.lit(UNKNOWN_OFFICE))))
    out = j.groupBy("counselor_id", "office").agg(
        F.count(F.lit(1)).alias("leads"), F.count("_signed").alias("converted"))
    return out.withColumn("conversion_rate", F.col("converted").cast("double") / F.col("leads").cast("double"))


def crm_funnel(leads: DataFrame, contacts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month of creation: created, contacted and signed leads."""
    fc = first_contacts(leads.select("lead_id", "created_at"), contacts)
    signed = contracts.filter(F.col("lead_id").isNotNull()).select("lead_id").distinct() \
        .withColumn("_signed", F.lit(True))
    j = fc.join(signed, "lead_id", "left")
    return j.groupBy(utc_month(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count("first_contact").alias("contacted"),
        F.count("_signed").alias("signed"))


def crm_cost_per_lead(fact: DataFrame, persons: DataFrame) -> DataFrame:
    """Spend per campaign and day over the deduplicated persons attributed to it."""
    spend = fact.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id", "date").agg(
        F.sum("spend").alias("_spend"), F.sum("leads").alias("_platform_leads"))
    crm = (persons.filter(F.col("campaign_id").isNotNull())
           .groupBy("campaign_id", utc_date(F.col("created_at")).alias("date"))
           .agg(F.count(F.lit(1)).alias("_crm")))
    j = spend.join(crm, ["campaign_id", "date"], "full_outer")
    out = j.select(
        "campaign_id", "date",
        F.coalesce("_spend", _zero()).cast("decimal(32,2)").alias("spend"),
        F.coalesce("_platform_leads", F.lit(0)).cast("bigint").alias("platform_leads"),
        F.coalesce("_crm", F.lit(0)).cast("bigint").alias("crm_leads"))
    return out.withColumn("cpl_crm", cost_per_lead(F.col("spend"), F.col("crm_leads"), "decimal(32,2)"))


def office_monthly_crm_cpl(fact: DataFrame, persons: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Monthly cost per deduplicated CRM lead per office.

    Spend is grouped by each fact row's office; persons by the office read
    from their campaign's current name (dim_campaign), matched on campaign id
    alone, since form leads often name another platform.  Persons whose campaign has no fact rows drop out.
    """
    spend = fact.groupBy(F.trunc("date", "month").alias("month"), "office").agg(F.sum("spend").alias("_spend"))
    camp_office = campaigns.groupBy("campaign_id").agg(
        office_from_name(F.min_by("campaign_name", "platform")).alias("office"))
    crm = (persons.filter(F.col("campaign_id").isNotNull()).select("campaign_id", "created_at")
           .join(camp_office, "campaign_id")
           .groupBy(utc_month(F.col("created_at")).alias("month"), "office")
           .agg(F.count(F.lit(1)).alias("_crm")))
    j = spend.join(crm, ["month", "office"], "full_outer")
    out = j.select("month", "office",
                   F.coalesce("_spend", _zero()).cast("decimal(32,2)").alias("spend"),
                   F.coalesce("_crm", F.lit(0)).cast("bigint").alias("crm_leads"))
    return out.withColumn("cpl_crm", cost_per_lead(F.col("spend"), F.col("crm_leads"), "decimal(32,2)"))


def rpt_executive_summary(fact: DataFrame, persons: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly spend, platform leads, persons, contracts, contract value and CRM cost per lead."""
    spend = fact.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("spend").alias("_spend"), F.sum("leads").alias("_pl"))
    crm = persons.groupBy(utc_month(F.col("created_at")).alias("month")).agg(F.count(F.lit(1)).alias("_persons"))
    signed = contracts.groupBy(utc_month(F.col("signed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("_contracts"), F.sum("contract_value").alias("_value"))
    j = spend.join(crm, "month", "full_outer").join(signed, "month", "full_outer")
    out = j.select(
        "month",
        F.coalesce("_spend", _zero()).cast("decimal(32,2)").alias("spend"),
        F.coalesce("_pl", F.lit(0)).cast("bigint").alias("platform_leads"),
        F.coalesce("_persons", F.lit(0)).cast("bigint").alias("crm_persons"),
        F.coalesce("_contracts", F.lit(0)).cast("bigint").alias("contracts"),
        F.coalesce("_value", _zero()).cast("decimal(24,2)").alias("contract_value"))
    return out.withColumn("cpl_crm", cost_per_lead(F.col("spend"), F.col("crm_persons"), "decimal(32,2)"))


def campaign_revenue(campaigns: DataFrame, attribution: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per platform campaign: spend, attributed leads, their contracts and value.

    Leads and contracts are counted per campaign id first, then joined to the
    campaign rows, so each contract counts once per campaign.
    """
    attributed = attribution.filter(F.col("campaign_id").isNotNull()).select("lead_id", "campaign_id")
    leads = attributed.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_leads"))
    signed = (contracts.filter(F.col("lead_id").isNotNull()).join(attributed, "lead_id")
              .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_contracts"),
                                          F.sum("contract_value").alias("_value")))
    j = campaigns.select("platform", "campaign_id", "spend").join(leads, "campaign_id", "left") \
        .join(signed, "campaign_id", "left")
    return j.select(
        "platform", "campaign_id", F.col("spend").cast("decimal(32,2)").alias("spend"),
        F.coalesce("_leads", F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce("_contracts", F.lit(0)).cast("bigint").alias("contracts"),
        F.coalesce("_value", _zero()).cast("decimal(24,2)").alias("contract_value"))


def fct_contracts(contracts: DataFrame, leads: DataFrame, versions: DataFrame) -> DataFrame:
    """Contracts with the lead's counselor and that counselor's office at signing."""
    with_counselor = contracts.join(leads.select("lead_id", "counselor_id"), "lead_id", "left")
    placed = office_at(with_counselor, versions, "counselor_id", "signed_at", out_col="office_at_signing")
    return placed.select("contract_id", "lead_id", "contract_value", "signed_at", "counselor_id",
                         "office_at_signing")


def check_orphans(contacts: DataFrame, contracts: DataFrame, crm_leads: DataFrame, form_leads: DataFrame,
                  changes: DataFrame, staged: DataFrame) -> DataFrame:
    """Four orphan checks: rows and distinct values pointing to nothing."""
    def orphan(name: str, child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
        keys = parent.select(F.col(parent_col).alias(col)).filter(F.col(col).isNotNull()).distinct()
        per_value = (child.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
                     .join(keys, col, "left_anti"))
        return per_value.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_values")).select(F.lit(name).alias("check_name"), "*")

    return (orphan("contacts.lead_id", contacts, "lead_id", crm_leads, "lead_id")
            .unionByName(orphan("contracts.lead_id", contracts, "lead_id", crm_leads, "lead_id"))
            .unionByName(orphan("form_leads.campaign_id", form_leads, "campaign_id", staged, "campaign_id"))
            .unionByName(orphan("crm_leads.counselor_id", crm_leads, "counselor_id", changes, "counselor_id")))


def lead_cohorts(dedupe: DataFrame, leads: DataFrame, contracts: DataFrame) -> DataFrame:
    """Persons of each monthly cohort, and how many have signed and for what value after each number of months.

    Every age up to the latest contract's month has a row, also without
    contracts.  Contracts of unknown leads or from before the cohort are left out.
    """
    month = utc_month(F.col("created_at"))
    primary = dedupe.filter("is_primary").join(leads.select("lead_id", "created_at"), "lead_id").select(
        "person_lead_id", month.alias("cohort"))
    signed_month = utc_month(F.col("signed_at"))
    signed = (contracts.join(dedupe.select("lead_id", "person_lead_id"), "lead_id").join(primary, "person_lead_id")
              .withColumn("age", F.months_between(signed_month, "cohort").cast("int")).filter("age >= 0"))
    first = signed.groupBy("cohort", "person_lead_id").agg(F.min("age").alias("age")).groupBy("cohort", "age").agg(
        F.count("*").alias("signed"))
    values = signed.groupBy("cohort", "age").agg(F.sum("contract_value").alias("contract_value"))
    latest = contracts.agg(F.max(signed_month).alias("latest"))
    ages = F.greatest(F.coalesce(F.months_between("latest", "cohort"), F.lit(0)), F.lit(0)).cast("int")
    grid = (primary.groupBy("cohort").agg(F.count("*").alias("persons")).join(F.broadcast(latest))  # one row
            .select("cohort", "persons", F.explode(F.sequence(F.lit(0), ages)).alias("age")))
    upto = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(first, ["cohort", "age"], "left").join(values, ["cohort", "age"], "left")
    total = F.coalesce(F.sum("signed").over(upto), F.lit(0))
    return filled.select("cohort", "age", "persons", total.alias("signed"),
                         F.coalesce(F.sum("contract_value").over(upto), _zero()).cast("decimal(24,2)").alias("contract_value"),
                         (total / F.col("persons")).alias("signed_rate"))
