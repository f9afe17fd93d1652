"""Tables published together, lead days, cohorts and declared tests, on rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from leadledger.operators import crm, crm_reports
from leadledger.operators.person_days import person_days
from leadledger.sources.tables import SCHEMAS

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, 1, tzinfo=UTC)


def groups(leads):
    """Persons among leads by repeated merging: sets of lead ids."""
    found = []
    for lead_id, *_, phone, email in leads:
        mine, ids = {phone, email} - {None}, {lead_id}
        for other in [g for g in found if g[0] & mine]:
            found.remove(other)
            mine |= other[0]
            ids |= other[1]
        found.append((mine, ids))
    return [ids for _, ids in found]


def made_up_leads(spark, count, seed):
    rng = random.Random(seed)
    rows = [(i, START + dt.timedelta(hours=7 * i), None if rng.random() < 0.3 else f"09{rng.randrange(count):08}",
             None if rng.random() < 0.3 else f"p{rng.randrange(count // 2)}@example.test") for i in range(count)]
    leads = spark.createDataFrame([(i, t, "A", p, e, None, None, None) for i, t, p, e in rows], SCHEMAS["crm_leads"])
    return rows, leads


def test_person_days_equal_a_daily_recount(spark):
    rows, leads = made_up_leads(spark, 150, 4)
    stg = crm.stg_crm_leads(leads)
    got = sorted(map(tuple, person_days(stg, crm.dedupe_leads(stg)).collect()))
    want, before = [], []
    for day in sorted({r[1].date() for r in rows}):
        today = {r[0] for r in rows if r[1].date() == day}
        after = groups([r for r in rows if r[1].date() <= day])
        new = sum(g <= today for g in after)
        want.append((day, len(today), len(before), new, len(before) + new - len(after), len(after)))
        before = after
    assert got == want and sum(r[4] for r in got) > 5


def test_cohorts_equal_a_plain_count(spark):
    rows, leads = made_up_leads(spark, 300, 5)
    rng = random.Random(6)
    signed = [(n, rng.choice([None, 9999, *range(300)]), rng.choice([None, Decimal("10.50")]),
               START + dt.timedelta(days=rng.randrange(120))) for n in range(150)]
    dedupe = crm.dedupe_leads(crm.stg_crm_leads(leads))
    got = {(r.cohort, r.age): (r.persons, r.signed, r.contract_value) for r in crm_reports.lead_cohorts(
        dedupe, leads, spark.createDataFrame(signed, SCHEMAS["contracts"])).collect()}
    cohorts, last = {}, max(s[3] for s in signed).month
    for person in groups(rows):
        month = min(rows[i][1] for i in person).month
        mine = [(s[3].month - month, s[2] or 0) for s in signed if s[1] in person and s[3].month >= month]
        cohorts.setdefault(month, []).append(mine)
    want = {(dt.date(2024, month, 1), age): (len(persons), sum(any(a <= age for a, _ in p) for p in persons),
                                             sum(v for p in persons for a, v in p if a <= age))
            for month, persons in cohorts.items() for age in range(max(last - month, 0) + 1)}
    assert got == want
