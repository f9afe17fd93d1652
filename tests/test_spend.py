"""Staging, the spend fact, the ordered refresh and the month-partitioned store."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from helpers import base_row, lines_df
from leadledger.operators import facts, staging, validation
from leadledger.plans import refresh, spend
from leadledger.sources import raw_zone

UTC = dt.timezone.utc


def batch(spark, key, landed, rows, platform="facebook"):
    raw_key = f"raw/{platform}/ads/year=2024/month=01/day=01/{key}.json"
    return lines_df(spark, rows, raw_key=raw_key, landed_at=landed, platform=platform, run_id=key)


def row(day, spend="1.00", ad="a1", adset="s1", campaign="c1", name="FB_M_HN_2024Q1_Lead", leads=None):
    acts = [] if leads is None else [{"action_type": "lead", "value": str(leads)}]
    return base_row(date_start=f"2024-01-{day:02d}", spend=spend, ad_id=ad, adset_id=adset,
                    campaign_id=campaign, campaign_name=name, impressions="100", clicks="2", actions=acts)


def staged_of(lines):
    v = validation.validate_insights(lines)
    return staging.stage_rows(validation.accepted_lines(v, validation.batch_verdicts(v)))


def sequential(staged_rows, lookback=7):
    """Brute force: apply batches one by one in landing order."""
    by_batch = {}
    for r in staged_rows:
        by_batch.setdefault((r.loaded_at, r.raw_key), []).append(r)
    table, latest = {}, {}
    for (landed, _), rows in sorted(by_batch.items()):
        p = rows[0].platform
        if p in latest:
            rows = [r for r in rows if r.date >= latest[p] - dt.timedelta(days=lookback)]
        if not rows:
            continue
        agg = {}
        for r in rows:
            k = (r.date, r.platform, r.campaign_id, r.campaign_name, r.ad_set_id)
            s = agg.setdefault(k, [Decimal(0), 0, 0, 0])
            s[0] += r.spend
            s[1] += r.impressions
            s[2] += r.clicks
            s[3] += r.leads
        keys = [(k[0], k[1], k[2], k[4]) for k in agg]
        if len(keys) != len(set(keys)):
            continue
        for k, s in agg.items():
            table[(k[0], k[1], k[2], k[4])] = (k[3], *s, landed)
            latest[p] = max(latest.get(p, k[0]), k[0])
    return table


def test_stage_rows_round_twice_and_fill_ids(spark):
    lines = lines_df(spark, [base_row(spend="1.00495")])
    r = staging.stage_rows(validation.validate_insights(lines)).collect()[0]
    assert r.spend == Decimal("1.01")
    typed = spark.createDataFrame(
        [("c", "n", None, None, dt.date(2024, 1, 1), "facebook", None, -5, None, None,
          dt.datetime(2024, 1, 2, tzinfo=UTC), "k")],
        "campaign_id string, campaign_name string, ad_set_id string, ad_id string, date date, platform string, "
        "spend decimal(12,4), impressions bigint, clicks bigint, leads int, landed_at timestamp, raw_key string")
    s = staging.stage_rows(typed).collect()[0]
    assert (s.ad_set_id, s.ad_id, s.spend, s.impressions, s.clicks, s.leads) == (
        "unknown", "unknown", Decimal("0.00"), 0, 0, 0)


def test_fact_sums_repeats_and_ratios(spark):
    lines = lines_df(spark, [row(5, spend="1.25", leads=10), row(5, spend="1.25", leads=10),
                             row(5, spend="2.00", ad="a2")])
    fact = facts.aggregate_spend(staging.replay_raw(staged_of(lines))).collect()
    assert len(fact) == 1
    f = fact[0]
    assert f.spend == Decimal("4.50") and f.leads == 20 and f.cpl == Decimal("0.23")
    assert f.impressions == 300 and f.ctr_pct == Decimal("2.0000") and f.office == "HN"


def test_replay_keeps_newest_pull_per_ad_day(spark):
    t1 = dt.datetime(2024, 1, 6, 2, tzinfo=UTC)
    t2 = dt.datetime(2024, 1, 7, 2, tzinfo=UTC)
    lines = batch(spark, "b1", t1, [row(5, "1.00"), row(4, "9.00")]).unionByName(
        batch(spark, "b2", t2, [row(5, "2.00"), row(5, "2.00")]))
    got = sorted((r.date.day, r.spend) for r in staging.replay_raw(staged_of(lines)).collect())
    assert got == [(4, Decimal("9.00")), (5, Decimal("2.00")), (5, Decimal("2.00"))]


def _scenario(spark):
    t = [dt.datetime(2024, 1, d, 2, tzinfo=UTC) for d in range(1, 12)]
    parts = [
        batch(spark, "b01", t[0], [row(1, "1.00"), row(2, "2.00")]),
        batch(spark, "b02", t[1], [row(2, "3.00"), row(20, "1.00")]),
        # rows more than 7 days before the latest date are dropped
        batch(spark, "b03", t[2], [row(2, "7.00"), row(14, "5.00")]),
        # two names for one key inside the window: the batch changes nothing
        batch(spark, "b04", t[3], [row(19, "1.00"), row(19, "1.00", name="Renamed")]),
        # a conflict before the window does not block the batch
        batch(spark, "b05", t[4], [row(3, "1.00"), row(3, "1.00", name="Other"), row(18, "6.00")]),
        # a rejected batch changes nothing
        batch(spark, "b06", t[5], [row(18, "8.00"), row(18, "-1")]),
        # another platform keeps its own window
        batch(spark, "b07", t[6], [row(1, "4.00"), row(2, "4.00")], platform="google"),
        batch(spark, "b08", t[7], [row(20, "2.50", adset="s2")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contents(table):
    return [sorted(map(str, df.collect())) for df in (table.read(), table.run_log(), table.quality_log(), table.applied_batches())]


def fact_of(spark, rows):
    return facts.aggregate_spend(staging.replay_raw(staged_of(lines_df(spark, rows))))


def test_typed_lines_are_stored_as_files(spark, scratch):
    lines_df(spark, [base_row()]).write.parquet(os.path.join(scratch, "ad_insights.parquet"))
    assert spend.typed_once(spark, scratch).inputFiles()


def test_copies_land_once(spark, scratch):
    lines = lines_df(spark, [base_row(), base_row()])
    for _ in range(2):
        raw_zone.land_lines(spark, lines.unionByName(lines).repartition(3), scratch)
        assert sorted(r.line_no for r in raw_zone.read_zone(spark, scratch).collect()) == [0, 1]


@pytest.mark.parametrize("most_sent", [0, 10])
def test_copies_land_once_however_many(spark, scratch, monkeypatch, most_sent):
    monkeypatch.setattr(raw_zone, "MOST_SENT", most_sent)
    lines = lines_df(spark, [base_row(), base_row(), base_row()])
    raw_zone.land_lines(spark, lines.unionByName(lines.filter("line_no < 2")), scratch)
    assert sorted(r.line_no for r in raw_zone.read_zone(spark, scratch).collect()) == [0, 1, 2]
