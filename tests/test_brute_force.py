"""Jobs without an exact SQL statement, checked against brute force on the sf0.01 tables."""

import json
import os
from collections import defaultdict

import pytest

from leadledger.plans import crm, reports, spend


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_person_linking_equals_union_find(spark, sf01):
    stg = crm.stg_crm_leads_job(spark, sf01).collect()
    parent = {r.lead_id: r.lead_id for r in stg}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in stg:
        for ident in (("p", r.phone_norm), ("e", r.email_norm)):
            if ident[1] is None:
                continue
            if ident in owner:
                parent[find(r.lead_id)] = find(owner[ident])
            else:
                owner[ident] = r.lead_id
    groups = defaultdict(list)
    for r in stg:
        groups[find(r.lead_id)].append((r.created_at, r.lead_id))
    expected = {}
    for members in groups.values():
        first = min(members)[1]
        for _, lead in members:
            expected[lead] = (first, len(members), lead == first)
    got = {r.lead_id: (r.person_lead_id, r.group_size, r.is_primary)
           for r in crm.dedupe_leads_job(spark, sf01).collect()}
    assert got == expected
    assert any(size > 1 for _, size, _ in got.values())


def test_approx_quantiles_are_actual_values_within_rank_error(spark, sf01):
    from leadledger.operators.crm_reports import first_contacts
    from leadledger.functions.timeutil import minutes_between
    from pyspark.sql import functions as F
    leads = crm.leads_with_office(spark, sf01)
    contacts = spark.read.parquet(os.path.join(sf01, "contacts.parquet"))
    fc = first_contacts(leads, contacts).filter(F.col("first_contact").isNotNull())
    exact = defaultdict(list)
    for r in fc.select(F.coalesce("office", F.lit("UNKNOWN")).alias("o"),
                       minutes_between(F.col("created_at"), F.col("first_contact")).alias("m")).collect():
        exact[r.o].append(r.m)
    got = {r.office: r for r in crm.approx_speed_to_lead_quantiles_job(spark, sf01).collect()}
    assert set(got) == set(exact)
    for office, values in exact.items():
        values.sort()
        n = len(values)
        assert got[office].contacted == n
        for q, v in ((0.5, got[office].p50), (0.9, got[office].p90), (0.99, got[office].p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r / n - q) <= 0.01 + 1.0 / n for r in ranks)


def test_approx_persons_within_five_percent(spark, sf01):
    from pyspark.sql import functions as F
    from leadledger.functions.timeutil import utc_month
    stg = crm.staged_leads(spark, sf01)
    attr = crm.attribution(spark, sf01)
    exact = (stg.filter(F.col("phone_norm").isNotNull()).join(attr.filter(F.col("campaign_id").isNotNull()), "lead_id")
             .groupBy("campaign_id", utc_month(F.col("created_at")).alias("month"))
             .agg(F.count_distinct("phone_norm").alias("d"), F.count(F.lit(1)).alias("n")))
    want = {(r.campaign_id, r.month): (r.d, r.n) for r in exact.collect()}
    got = {(r.campaign_id, r.month): (r.persons, r.leads) for r in crm.approx_persons_by_campaign_job(spark, sf01).collect()}
    assert set(got) == set(want)
    close = sum(1 for k, (p, n) in got.items() if abs(p - want[k][0]) <= 0.05 * want[k][0] and p <= n and n == want[k][1])
    assert close >= 0.95 * len(got)


def test_schema_versions_follow_landing_order(spark, sf01):
    lines = spend.insight_lines(spark, sf01).dropDuplicates(["raw_key", "line_no"]).collect()
    fields = defaultdict(set)
    meta = {}
    for r in lines:
        try:
            obj = json.loads(r.payload)
        except ValueError:
            continue
        if isinstance(obj, dict):
            fields[r.raw_key] |= set(obj)
            meta[r.raw_key] = (r.platform, r.landed_at)
    expected = []
    by_platform = defaultdict(list)
    for key, (platform, landed) in meta.items():
        by_platform[platform].append((landed, key))
    for platform, batches in by_platform.items():
        prev, version = None, 0
        for landed, key in sorted(batches):
            cur = sorted(fields[key])
            if cur != prev:
                version += 1
                expected.append((platform, version, cur, sorted(set(cur) - set(prev or cur)),
                                 sorted(set(prev or cur) - set(cur))))
            prev = cur
    got = [(r.platform, r.version, r.fields, r.added, r.removed)
           for r in reports.detect_schema_drift_job(spark, sf01).collect()]
    assert sorted(got) == sorted(expected)
