"""CRM leads: de-duplication, attribution, history and lead reports (made-up people)."""

import datetime as dt
from decimal import Decimal

import pytest

from leadledger.operators import crm, crm_reports, quality

UTC = dt.timezone.utc
LEADS = ("lead_id bigint, created_at timestamp, full_name string, phone string, email string, "
         "fb_lead_id string, landing_url string, counselor_id bigint")


def ts(day, hour=0, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second, tzinfo=UTC)


def leads_df(spark, rows):
    return spark.createDataFrame(rows, LEADS)


def test_dedupe_links_transitively(spark):
    # made-up contacts: A and B share a phone, B and C share an email, D stands alone
    rows = [
        (1, ts(3), "A", "0912345678", None, None, None, None),
        (2, ts(1), "B", "+84 912 345 678", "b@x.vn", None, None, None),
        (3, ts(2), "C", None, " B@X.VN ", None, None, None),
        (4, ts(1), "D", None, None, None, None, None),
        (5, ts(1), "E", "", "", None, None, None),
        (6, ts(1), "F", "0999999999", "f@x.vn", None, None, None),
        (7, ts(1), "G", "0999999999", None, None, None, None),
    ]
    stg = crm.stg_crm_leads(leads_df(spark, rows))
    got = {r.lead_id: (r.person_lead_id, r.group_size, r.is_primary)
           for r in crm.dedupe_leads(stg).collect()}
    assert got[1] == (2, 3, False) and got[2] == (2, 3, True) and got[3] == (2, 3, False)
    assert got[4] == (4, 1, True) and got[5] == (5, 1, True)
    # equal creation times: the smaller lead id is the earliest
    assert got[6] == (6, 2, True) and got[7] == (6, 2, False)


def test_a_long_chain_of_shared_contacts_is_one_person(spark):
    # made-up contacts: each lead shares a phone with the one before and an email with the next
    rows = [(i, ts(1), "x", f"09{(i + 1) // 2:08d}", f"e{i // 2}@x.vn", None, None, None) for i in range(1, 1001)]
    got = crm.dedupe_leads(crm.stg_crm_leads(leads_df(spark, rows))).groupBy("person_lead_id", "group_size").count()
    assert [tuple(r) for r in got.collect()] == [(1, 1000, 1000)]


def test_attribution_prefers_form_then_utm(spark):
    rows = [
        (1, ts(1), "A", None, None, "f1", "https://x.vn/?utm_campaign=c9&utm_content=s9", None),
        (2, ts(1), "B", None, None, "missing", "https://x.vn/?utm_campaign=c2&utm_content=s2", None),
        (3, ts(1), "C", None, None, None, None, None),
        (4, ts(1), "D", None, None, None, "https://x.vn/?utm_campaign=nowhere", None),
    ]
    forms = spark.createDataFrame(
        [("f1", "facebook", "c1", "s1", None, ts(1)), ("f1", "facebook", "c1", "s1", None, ts(1))],
        "fb_lead_id string, platform string, campaign_id string, ad_set_id string, ad_id string, "
        "submitted_at timestamp")
    staged = spark.createDataFrame([("c2", "tiktok"), ("c2", "google")], "campaign_id string, platform string")
    got = {r.lead_id: (r.source_type, r.platform, r.campaign_id, r.ad_set_id)
           for r in crm.attribute_leads(crm.stg_crm_leads(leads_df(spark, rows)), forms, staged).collect()}
    assert got == {1: ("form", "facebook", "c1", "s1"), 2: ("utm", "google", "c2", "s2"),
                   3: ("organic", None, None, None), 4: ("utm", None, "nowhere", None)}


def test_crm_cost_per_lead_ignores_the_platform_a_form_names(spark):
    fact = spark.createDataFrame([(dt.date(2024, 1, 2), "HN", Decimal("30.00"))], "date date, office string, spend decimal(22,2)")
    campaigns = spark.createDataFrame([("google", "c1", "GG_M_HN_2024Q1"), ("tiktok", "c2", "TT_M_DN_2024Q1")],
                                      "platform string, campaign_id string, campaign_name string")
    persons = spark.createDataFrame(
        [("facebook", "c1", ts(3)), ("google", "c1", ts(4)), ("facebook", "c2", ts(4)), (None, None, ts(4)),
         ("zalo", "c9", ts(4))], "platform string, campaign_id string, created_at timestamp")
    got = {r.office: (r.spend, r.crm_leads, r.cpl_crm) for r in crm_reports.office_monthly_crm_cpl(
        fact, persons, campaigns).collect()}
    assert got["HN"] == (Decimal("30.00"), 2, Decimal("15.00"))
    assert got["DN"][:2] == (Decimal("0.00"), 1)
    assert set(got) == {"HN", "DN"}


def test_first_contact_ignores_early_attempts_and_unknown_leads(spark):
    leads = spark.createDataFrame([(1, ts(5), 9, "HN"), (2, ts(5), 9, None)],
                                  "lead_id bigint, created_at timestamp, counselor_id bigint, office string")
    contacts = spark.createDataFrame(
        [(1, ts(4), "call"), (1, ts(6), "call"), (1, ts(6), "call"), (1, ts(5, 12), "zalo"), (3, ts(5), "sms")],
        "lead_id bigint, contacted_at timestamp, channel string")
    s = {r.office: r for r in crm_reports.speed_to_lead(leads, contacts).collect()}
    assert s["HN"].contacted == 1 and s["HN"].mean_minutes == 720.0
    assert s["UNKNOWN"].contacted == 0 and s["UNKNOWN"].median_minutes is None
    late = {r.lead_id: r.hours_to_contact for r in crm_reports.uncontacted_leads(leads, contacts).collect()}
    assert late == {2: None}


def test_uncontacted_boundary_is_24_hours(spark):
    leads = spark.createDataFrame([(1, ts(5), 9, "HN"), (2, ts(5), 9, "HN")],
                                  "lead_id bigint, created_at timestamp, counselor_id bigint, office string")
    contacts = spark.createDataFrame([(1, ts(6), "call"), (2, ts(6, 0, 0, 1), "call")],
                                     "lead_id bigint, contacted_at timestamp, channel string")
    got = [r.lead_id for r in crm_reports.uncontacted_leads(leads, contacts).collect()]
    assert got == [2]


def test_crm_cost_per_lead_never_multiplies_spend(spark):
    d = dt.date(2024, 1, 5)
    fact = spark.createDataFrame(
        [(d, "c1", Decimal("10.00"), 3), (d, "c1", Decimal("5.00"), 1), (d, "c2", Decimal("1.00"), 0)],
        "date date, campaign_id string, spend decimal(22,2), leads bigint")
    persons = spark.createDataFrame(
        [(1, ts(5, 10), "c1"), (2, ts(5, 11), "c1"), (3, ts(6), "c1"), (4, ts(5), None)],
        "lead_id bigint, created_at timestamp, campaign_id string")
    got = {(r.campaign_id, r.date.day): (r.spend, r.platform_leads, r.crm_leads, r.cpl_crm)
           for r in crm_reports.crm_cost_per_lead(fact, persons).collect()}
    assert got == {("c1", 5): (Decimal("15.00"), 4, 2, Decimal("7.50")),
                   ("c1", 6): (Decimal("0.00"), 0, 1, Decimal("0.00")),
                   ("c2", 5): (Decimal("1.00"), 0, 0, None)}


def test_fact_checks_fail_on_dirty_rows(spark):
    d = dt.date(2024, 1, 5)
    now = dt.datetime(2024, 1, 6, tzinfo=UTC)
    rows = [(d, "facebook", "c1", "n1", "s1", "HN", Decimal("-1"), 1, 1, -1, None, None, now),
            (d, "facebook", "c1", "n2", "s1", "XX", None, 1, 1, 1, None, None, now),
            (d, "myspace", None, "n", "s2", "HN", Decimal("1"), 1, 1, 1, None, None, now)]
    from leadledger.operators.facts import FACT_SCHEMA
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    got = {r.test_name: (r.status, r.row_count) for r in quality.fact_checks(fact, now).collect()}
    assert got == {"not_null_date": ("pass", 0), "not_null_platform": ("pass", 0),
                   "not_null_campaign_id": ("fail", 1), "not_null_spend": ("fail", 1),
                   "accepted_platform": ("fail", 1), "accepted_office": ("fail", 1),
                   "unique_grain": ("fail", 1), "spend_non_negative": ("fail", 1),
                   "leads_non_negative": ("fail", 1), "recency": ("pass", 0)}
    grain = quality.check_unique_grain(fact).collect()
    assert [(r.rows, r.names) for r in grain] == [(2, ["n1", "n2"])]
    exact = dt.datetime(2024, 1, 7, 1, tzinfo=UTC)
    assert quality.check_recency(fact, exact).collect()[0].status == "pass"
    assert quality.check_recency(fact, exact + dt.timedelta(microseconds=1)).collect()[0].status == "fail"
    assert quality.check_recency(fact.limit(0), exact).collect()[0].status == "fail"


def test_exact_median_by_bucket_refinement(spark):
    import random

    from leadledger.operators.selection import exact_median
    rnd = random.Random(7)
    rows = [("a", rnd.randrange(0, 10_000_000_000)) for _ in range(501)]
    rows += [("b", v) for v in (5, 5, 5, 9)] + [("c", 42)] + [("d", 3), ("d", 3_600_000_000)]
    rows += [("e", 120_000_000)] * 300 + [("e", 120_000_001)] * 301
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r.median for r in exact_median(df, "g", "v").collect()}
    for g in "abcde":
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = (vals[(n + 1) // 2 - 1] + vals[n // 2]) / 2
        assert got[g] == want
