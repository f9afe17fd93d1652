"""Field rules of landed insight lines, one small line per case."""

import json
from decimal import Decimal

import pytest

from helpers import DROP, base_row, lines_df
from leadledger.operators import quality, staging, validation

PIXEL = "offsite_conversion.fb_pixel_lead"


def typed(spark, payload):
    rows = validation.validate_insights(lines_df(spark, [payload])).collect()
    assert len(rows) == 1
    return rows[0]


def acts(*pairs):
    return [{"action_type": t, "value": v} for t, v in pairs]


def test_base_row_is_valid(spark):
    r = typed(spark, base_row())
    assert r.errors == []
    assert (r.spend, r.impressions, r.clicks, r.leads) == (Decimal("240.7500"), 900, 27, 0)
    assert r.ad_set_id == "s1" and r.ad_set_name == "Set 1" and str(r.date) == "2024-01-15"


@pytest.mark.parametrize("changes,error", [
    ({"spend": "-3"}, "spend"),
    ({"spend": None}, "spend"),
    ({"spend": "nan"}, "spend"),
    ({"spend": "inf"}, "spend"),
    ({"spend": "100000000"}, "spend"),
    ({"spend": "99999999.99995"}, "spend"),
    ({"spend": "-0.00001"}, "spend"),
    ({"spend": "1,234.50"}, "spend"),
    ({"spend": ""}, "spend"),
    ({"impressions": "-2"}, "impressions"),
    ({"clicks": "-2"}, "clicks"),
    ({"clicks": "3.7"}, "clicks"),
    ({"clicks": "27\n"}, "clicks"),
    ({"spend": "1.5\n"}, "spend"),
    ({"date_start": "2024-01-15\n"}, "date_start"),
    ({"campaign_id": 123}, "campaign_id"),
    ({"adset_id": None}, "adset_id"),
    ({"ad_name": DROP}, "ad_name"),
    ({"date_start": "2024-02-30"}, "date_start"),
    ({"date_start": "20240215"}, "date_start"),
    ({"leads": 5, "actions": acts(("lead", -4))}, "leads"),
    ({"actions": acts(("link_click", "x"), ("lead", "2"))}, "actions"),
    ({"actions": acts(("video_view", None))}, "actions"),
])
def test_rule_failures(spark, changes, error):
    r = typed(spark, base_row(**changes))
    assert r.errors == [error]
    assert r.spend is None or error != "spend"


def test_string_spend_and_number_forms(spark):
    assert typed(spark, base_row(spend="8.25")).spend == Decimal("8.2500")
    assert typed(spark, base_row(spend=3.7)).spend == Decimal("3.7000")
    assert typed(spark, base_row(spend="1.00495")).spend == Decimal("1.0050")
    assert typed(spark, base_row(clicks=3.7)).clicks == 3


@pytest.mark.parametrize("actions,expected", [
    ([], 0),
    (acts(("onsite_web_lead", "8"), ("video_view", "300"), ("lead", "6")), 6),
    (acts(("onsite_web_lead", "8"), (PIXEL, "11"), ("landing_page_view", "12")), 11),
    (acts(("landing_page_view", "12"), ("onsite_web_lead", "8")), 8),
    (acts((PIXEL, "0"), ("lead", "10")), 0),
    (acts(("lead", "2"), ("lead", "5")), 5),
    ([7, {"action_type": "lead", "value": "2"}], 2),
    ([{"action_type": "lead"}, {"action_type": "onsite_web_lead", "value": "3"}], 0),
    (acts(("lead", 2.9)), 2),
])
def test_lead_priority(spark, actions, expected):
    r = typed(spark, base_row(actions=actions))
    assert r.errors == []
    assert r.leads == expected


def test_leads_field_is_ignored_and_missing_actions_give_zero(spark):
    r = typed(spark, base_row(leads=5, actions=DROP))
    assert r.errors == [] and r.leads == 0


def test_unknown_fields_are_dropped(spark):
    r = typed(spark, base_row(date_stop="2024-01-15", account_currency="USD"))
    assert r.errors == []


@pytest.mark.parametrize("payload", ['"n/a"', "[1, 2]", '{"campaign_id": "c1"', "not json",
                                     '{"a": 1, "a": 2}'])
def test_malformed_lines(spark, payload):
    r = typed(spark, payload)
    assert r.errors == ["malformed"]
    assert r.campaign_id is None and r.spend is None


def test_errors_are_sorted_and_all_reported(spark):
    r = typed(spark, {"error": {"code": 17}})
    assert r.errors == sorted(["ad_id", "ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name",
                               "clicks", "date_start", "impressions", "spend"])


def test_copies_count_once_and_batch_gate(spark):
    good = base_row()
    over = base_row(clicks="5", impressions="4")
    lines = lines_df(spark, [good, good])
    doubled = lines.unionByName(lines)
    v = validation.validate_insights(doubled)
    assert v.count() == 2
    verdict = validation.batch_verdicts(v).collect()[0]
    assert verdict.lines == 2 and verdict.accepted
    bad = validation.batch_verdicts(validation.validate_insights(lines_df(spark, [good, over]))).collect()[0]
    assert bad.clicks_over_impressions == 1 and not bad.accepted
    zero_impr = base_row(clicks="5", impressions="0")
    ok = validation.batch_verdicts(validation.validate_insights(lines_df(spark, [zero_impr]))).collect()[0]
    assert ok.accepted


def test_one_bad_line_rejects_the_batch(spark):
    lines = lines_df(spark, [base_row(), base_row(spend="-1")])
    v = validation.validate_insights(lines)
    verdict = validation.batch_verdicts(v).collect()[0]
    assert verdict.invalid_lines == 1 and not verdict.accepted
    assert validation.accepted_lines(v, validation.batch_verdicts(v)).count() == 0
    q = validation.quarantine_invalid_rows(lines).collect()
    assert [(r.line_no, r.errors) for r in q] == [(1, ["spend"])]


@pytest.mark.parametrize("after", [" trailing", "{}", "}", ",{}", ",0", "],[0", ",0],[0"])
def test_text_after_the_object_is_malformed(spark, after):
    # deliberately broken lines made up for the test
    assert typed(spark, json.dumps(base_row()) + after).errors == ["malformed"]


def test_blanks_around_the_object_are_fine(spark):
    assert typed(spark, " \n" + json.dumps(base_row()) + "\r\n").errors == []


def parses(found):
    """How often the plan of ``found`` parses a payload."""
    return found._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def test_quarantine_parses_a_line_once(spark):
    assert parses(validation.quarantine_invalid_rows(lines_df(spark, [base_row()]))) == 1


def test_staging_checks_parse_a_line_once(spark):
    valid = validation.validate_insights(lines_df(spark, [base_row()])).filter(validation.is_valid())
    assert parses(quality.staging_checks(staging.stage_rows(valid))) == 1
