"""CRM leads: staging, person de-duplication, attribution and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger.functions.contacts import clean_name, normalise_email, normalise_phone, query_param
from leadledger.functions.timeutil import utc_date, utc_month
from leadledger.operators.components import connected_components

def stg_crm_leads(leads: DataFrame) -> DataFrame:
    """One row per CRM lead with normalised name, phone, email and UTM values."""
    return leads.select(
        "lead_id", "created_at",
        clean_name(F.col("full_name")).alias("full_name"),
        normalise_phone(F.col("phone")).alias("phone_norm"),
        normalise_email(F.col("email")).alias("email_norm"),
        "fb_lead_id",
        query_param(F.col("landing_url"), "utm_campaign").alias("utm_campaign"),
        query_param(F.col("landing_url"), "utm_content").alias("utm_content"),
        "counselor_id")


def _identifier_edges(stg: DataFrame) -> DataFrame:
    """(lead_id, ident) for every non-null normalised phone and email."""
    phones = stg.filter(F.col("phone_norm").isNotNull()).select(
        "lead_id", F.concat(F.lit("p:"), "phone_norm").alias("ident"))
    emails = stg.filter(F.col("email_norm").isNotNull()).select(
        "lead_id", F.concat(F.lit("e:"), "email_norm").alias("ident"))
    return phones.unionByName(emails).distinct()


def person_labels(stg: DataFrame) -> DataFrame:
    """Connected groups of leads linked by a shared phone or email: (lead_id, label).

    Every lead is linked to the smallest lead of each of its identifiers; the
    label is the smallest lead that links reach.
    """
    shared = _identifier_edges(stg)
    first = shared.groupBy("ident").agg(F.min("lead_id").alias("node_b"))
    links = shared.join(first, "ident").select(F.col("lead_id").alias("node_a"), "node_b")
    found = connected_components(links).withColumnRenamed("node", "lead_id")
    return stg.select("lead_id").join(found, "lead_id", "left").select(
        "lead_id", F.coalesce("component", "lead_id").alias("label"))


def dedupe_leads(stg: DataFrame) -> DataFrame:
    """Per lead: its person's earliest lead (by created_at, then lead_id) and group size."""
    labels = person_labels(stg)
    leads = stg.select("lead_id", "created_at").join(labels, "lead_id")
    persons = leads.groupBy("label").agg(
        F.min_by("lead_id", F.struct("created_at", "lead_id")).alias("person_lead_id"),
        F.count(F.lit(1)).alias("group_size"))
    return leads.join(persons, "label").select(
        "lead_id", "person_lead_id", "group_size",
        (F.col("lead_id") == F.col("person_lead_id")).alias("is_primary"))


def attribute_leads(stg: DataFrame, form_leads: DataFrame, staged: DataFrame) -> DataFrame:
    """Campaign of each lead: form match on platform lead id, else UTM, else organic.

    Form rows are reduced to one per fb_lead_id and the UTM platform lookup to
    one row per campaign id before joining, so no join multiplies leads.
    """
    forms = form_leads.dropDuplicates(["fb_lead_id"]).select(
        "fb_lead_id", F.col("platform").alias("_f_platform"), F.col("campaign_id").alias("_f_campaign"),
        F.col("ad_set_id").alias("_f_ad_set"))
    platforms = staged.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.min("platform").alias("_u_platform")).withColumnRenamed("campaign_id", "utm_campaign")
    joined = (stg.select("lead_id", "fb_lead_id", "utm_campaign", "utm_content")
              .join(forms, "fb_lead_id", "left")
              .join(platforms, "utm_campaign", "left"))
    is_form = F.col("fb_lead_id").isNotNull() & F.col("_f_platform").isNotNull()
    is_utm = ~is_form & F.col("utm_campaign").isNotNull()
    return joined.select(
        "lead_id",
        F.when(is_form, "form").when(is_utm, "utm").otherwise("organic").alias("source_type"),
        F.when(is_form, F.col("_f_platform")).when(is_utm, F.col("_u_platform")).alias("platform"),
        F.when(is_form, F.col("_f_campaign")).when(is_utm, F.col("utm_campaign")).alias("campaign_id"),
        F.when(is_form, F.col("_f_ad_set")).when(is_utm, F.col("utm_content")).alias("ad_set_id"))


def unattributed_rate(leads: DataFrame, attribution: DataFrame) -> DataFrame:
    """Per UTC month of creation: leads, those without a campaign, and their share."""
    j = leads.select("lead_id", "created_at").join(attribution.select("lead_id", "campaign_id"), "lead_id", "left")
    out = j.groupBy(utc_month(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("campaign_id").isNull()).alias("unattributed"))
    return out.withColumn("share", F.col("unattributed").cast("double") / F.col("leads").cast("double"))


def lead_source_mix(leads: DataFrame, attribution: DataFrame) -> DataFrame:
    """Monthly mix of leads by attribution route; shares of a month sum to 1."""
    j = leads.select("lead_id", "created_at").join(attribution.select("lead_id", "source_type"), "lead_id", "left")
    out = j.groupBy(utc_month(F.col("created_at")).alias("month"), "source_type").agg(
        F.count(F.lit(1)).alias("leads"))
    total = F.sum("leads").over(Window.partitionBy("month"))
    return out.withColumn("share", F.col("leads").cast("double") / total.cast("double"))


def reconcile_leads(form_leads: DataFrame, crm_leads: DataFrame) -> DataFrame:
    """Per platform lead id: matched, platform-only or CRM-only."""
    forms = form_leads.dropDuplicates(["fb_lead_id"]).select(
        "fb_lead_id", "platform", "campaign_id", "submitted_at", F.lit(True).alias("_in_form"))
    crm = crm_leads.filter(F.col("fb_lead_id").isNotNull()).groupBy("fb_lead_id").agg(
        F.min("lead_id").alias("lead_id"))
    j = forms.join(crm, "fb_lead_id", "full_outer")
    in_form = F.col("_in_form").isNotNull()
    in_crm = F.col("lead_id").isNotNull()
    return j.select(
        "fb_lead_id",
        F.when(in_form & in_crm, "matched").when(in_form, "platform_only").otherwise("crm_only").alias("status"),
        "lead_id", "platform", "campaign_id", "submitted_at")


def lead_sync_rate(form_leads: DataFrame, crm_leads: DataFrame) -> DataFrame:
    """Share of platform form leads that reached the CRM, per platform and UTC day."""
    forms = form_leads.dropDuplicates(["fb_lead_id"]).select("fb_lead_id", "platform", "submitted_at")
    crm_ids = crm_leads.filter(F.col("fb_lead_id").isNotNull()).select("fb_lead_id").distinct() \
        .withColumn("_hit", F.lit(True))
    j = forms.join(crm_ids, "fb_lead_id", "left")
    out = j.groupBy("platform", utc_date(F.col("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("platform_leads"), F.count_if(F.col("_hit").isNotNull()).alias("matched"))
    return out.withColumn("sync_rate", F.col("matched").cast("double") / F.col("platform_leads").cast("double"))
