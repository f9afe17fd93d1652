"""Reports of platforms that name their fields in their own way."""

from decimal import Decimal

import pytest

from helpers import base_row, lines_df
from leadledger.functions.insight_fields import FIELDS
from leadledger.functions.platform_spec import PlatformSpec
from leadledger.operators.validation import load_platform_reports, validate_insights

OTHER = {"spend": "metrics.cost", "date_start": "day", "adset_id": "group", "actions": "results"}
NAMES = {name: OTHER.get(name, name) for name in FIELDS}


def renamed(**changes):
    return {OTHER.get(name, name): value for name, value in base_row(**changes).items()}


def test_a_new_platform_needs_only_its_names(spark):
    cases = [{}, {"spend": "x", "adset_id": 5}, {"date_start": "soon", "clicks": "-1"}, {"actions": [{"action_type": "lead", "value": "3"}]},
             {"actions": [{"action_type": "lead", "value": "-3"}]}, {"actions": [{"action_type": "lead", "value": "x"}]}]
    theirs = [renamed(**c) for c in cases] + ["[1]", base_row()]
    lines = lines_df(spark, theirs, platform="other", raw_key="k1").unionByName(lines_df(spark, [base_row()], raw_key="k2"))
    got = {(r.raw_key, r.line_no): r for r in load_platform_reports(lines, {"other": PlatformSpec(NAMES)}).collect()}
    plain = validate_insights(lines_df(spark, [base_row(**c) for c in cases], platform="other", raw_key="k1")).collect()
    for want in plain:
        row = got["k1", want.line_no]
        assert row.errors == sorted(OTHER.get(name, name) for name in want.errors)
        assert [v for k, v in row.asDict().items() if k != "errors"] == [v for k, v in want.asDict().items() if k != "errors"]
    assert got["k1", 6].errors == ["malformed"]
    assert got["k1", 7].errors == ["day", "group", "metrics.cost"]
    assert got["k2", 0].errors == [] and len(got) == 9


def test_rules_of_the_caller(spark):
    spec = PlatformSpec(NAMES, rules={"spend": "spend < 100", "clicks": "clicks <= impressions"}, lead_types=("signup",))
    lines = lines_df(spark, [renamed(spend="100", clicks="901"), renamed(spend="99"), renamed(spend="x", clicks="1"),
                             renamed(spend="1", actions=[{"action_type": "lead", "value": 1}, {"action_type": "signup", "value": 2}])],
                     platform="other")
    got = sorted(load_platform_reports(lines, {"other": spec}).collect(), key=lambda r: r.line_no)
    assert [(r.spend, r.clicks, r.leads, r.errors) for r in got] == [
        (None, None, 0, ["clicks", "metrics.cost"]), (Decimal(99), 27, 0, []), (None, 1, 0, ["metrics.cost"]), (Decimal(1), 27, 2, [])]


@pytest.mark.parametrize("mapping,changes", [
    ({k: v for k, v in NAMES.items() if k != "spend"}, {}), (NAMES | {"cost": "cost"}, {}), (NAMES | {"clicks": "impressions"}, {}),
    (NAMES | {"clicks": "it's"}, {}), (NAMES, {"rules": {"cost": "spend > 0"}}), (NAMES, {"lookback_days": -1})])
def test_incomplete_mappings_are_refused(mapping, changes):
    with pytest.raises(ValueError):
        PlatformSpec(mapping, **changes)
