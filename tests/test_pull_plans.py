"""Plans of pulls and the audit of stored spend equal plain versions; all rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from helpers import base_row, lines_df
from leadledger.operators.pull_plans import Quota, plan_pulls
from leadledger.operators.spend_audit import audit_spend

UTC = dt.timezone.utc
START, DAYS = dt.date(2024, 1, 1), 40
AS_OF = dt.datetime(2024, 7, 1, 2, tzinfo=UTC)


def day(n):
    return START + dt.timedelta(days=n)


def test_every_open_day_is_in_one_pull(spark):
    rng = random.Random(5)
    accounts = [("facebook", "act_1"), ("facebook", "act_2"), ("tiktok", "act_1"), ("zalo", "act_9")]
    batches = [(*rng.choice(accounts[:3]), run, dt.datetime.combine(day(run + rng.choice([0, 0, 3, 9])), dt.time(23), UTC),
                rng.random() < 0.8) for run in rng.choices(range(DAYS + 8), k=45)]
    verdicts = [(p, a, f"raw/{p}/ads/year={day(run):%Y}/month={day(run):%m}/day={day(run):%d}/{n}.json", landed, ok)
                for n, (p, a, run, landed, ok) in enumerate(batches)]
    lines = [(*rng.choice(accounts[:3]), f"ad{rng.randrange(900)}", day(rng.randrange(DAYS))) for _ in range(9000)]
    got = plan_pulls(
        spark.createDataFrame([accounts[3]], "platform string, account_id string"),
        spark.createDataFrame(verdicts, "platform string, account_id string, raw_key string, landed_at timestamp, accepted boolean"),
        spark.createDataFrame(lines, "platform string, account_id string, ad_id string, date date"),
        START, day(DAYS - 1), AS_OF, {"tiktok": Quota(3, dt.timedelta(days=1)), "facebook": Quota(2)}).collect()

    known = {(p, a) for p, a, *_ in batches} | {accounts[3]}
    final = {(p, a, d) for p, a, run, landed, ok in batches if ok for d in range(run - 7, run + 1)
             if landed.date() >= day(d + 7)}
    want = []
    for p, a in known:
        open_days = [d for d in range(DAYS) if (p, a, d) not in final]
        for since in (d for d in open_days if d - 1 not in open_days):
            until = next(d for d in range(since, DAYS) if d + 1 not in open_days)
            ads = len({(i, d) for q, b, i, d in lines if (q, b) == (p, a) and day(since) <= d <= day(until)})
            want.append([p, day(since), a, day(until), ads, max(1, -(-ads // 500))])
    want.sort()
    calls = {}
    for row in want:
        before = calls.get(row[0], 0)
        calls[row[0]] = before + row[5]
        row.append(AS_OF + {"tiktok": dt.timedelta(days=before // 3), "facebook": dt.timedelta(hours=before // 2)}.get(
            row[0], dt.timedelta(hours=before // 200)))
    assert sorted([r.platform, r.since, r.account_id, r.until, r.ad_days, r.calls, r.starts_at.astimezone(UTC)] for r in got) == want
    assert len(want) > 6 and max(row[5] for row in want) > 1


def test_audit_names_what_changed(spark):
    def element(n, spend, ad, **changes):
        return base_row(date_start=day(n).isoformat(), spend=spend, ad_id=ad, **changes)

    lead = [{"action_type": "lead", "value": "2"}]
    reported = lines_df(spark, [
        element(1, "1.00", "same"), element(1, "2.00", "more"), element(1, "1.00", "leads", actions=lead),
        element(1, "1.00", "twice"), element(1, "1.00", "twice"), element(1, "x", "new", campaign_id=5),
        element(30, "1.00", "late"), element(1, "1.00", None), "[]"], run_id="7")
    pulls = spark.createDataFrame([(7, "facebook", "act_1", day(0), day(9)), (8, "facebook", "act_1", day(1), day(1)),
                                   (9, "google", "act_1", day(0), day(9))],
                                  "pull_id bigint, platform string, account_id string, since date, until date")
    stored = spark.createDataFrame(
        [("facebook", account, ad, day(n), Decimal(spend), 0) for account, ad, n, spend in [
            ("act_1", "same", 1, 1), ("act_1", "more", 1, 1), ("act_1", "leads", 1, 1), ("act_1", "twice", 1, 2),
            ("act_1", "gone", 2, 3), ("act_1", "late", 30, 1), ("act_2", "other", 1, 1)]],
        "platform string, account_id string, ad_id string, date date, spend decimal(12,2), leads int")
    rows = audit_spend(pulls, reported, stored).collect()
    assert {r.ad_id: r.status for r in rows if r.pull_id == 7} == {
        "same": "equal", "more": "changed", "leads": "changed", "twice": "equal", "new": "missing", "gone": "withdrawn"}
    assert {r.ad_id: r.status for r in rows if r.pull_id == 8} == dict.fromkeys(["same", "more", "leads", "twice"], "withdrawn")
    assert len(rows) == 10
    new = next(r for r in rows if r.ad_id == "new")
    assert (new.api_spend, new.stored_spend, new.api_leads, new.stored_leads) == (Decimal(0), None, 0, None)
