"""The fast reader takes lines in the usual form and leaves all others to the general rules."""

import json

from helpers import base_row
from leadledger.functions.insight_fields import FIELDS, LEAD_ACTION_TYPES
from leadledger.functions.plain_lines import plain_fields
from leadledger.operators.validation import validate_insights


def test_usual_lines_are_read_and_odd_ones_left(spark):
    row = base_row()
    usual = row if isinstance(row, str) else json.dumps(row)
    lead = [{"action_type": "lead", "value": 7}, {"action_type": "x", "value": "1"}]
    taken = [usual, f" {usual}\n", json.dumps(json.loads(usual) | {"actions": lead, "clicks": 3, "spend": 1.25})]
    # lines made up for the test: repeated key, more after the object, half a surrogate, a constant that JSON lacks
    left = [usual[:-1] + ',"z":1,"z":2}', usual + "1", usual[:-1] + ',"z":"\\ud800"}', usual[:-1] + ',"z":NaN}',
            usual[:-1] + ',"z":' + "1" * 1500 + "}", usual[:-1] + ',"z":' + "[" * 1200 + "]" * 1200 + "}", "[1]", "", None]
    lines = spark.createDataFrame(list(enumerate(taken + left)), "n int, payload string")
    found = lines.select("n", plain_fields(lines.payload, {name: name for name in FIELDS}, LEAD_ACTION_TYPES).alias("p"))
    rows = [r.p for r in found.orderBy("n").collect()]
    assert [p is not None for p in rows] == [True] * len(taken) + [False] * len(left)
    assert rows[0] == rows[1] and (rows[2].leads, rows[2].clicks, str(rows[2].spend)) == (7, 3, "1.2500")


def test_spend_is_rounded_and_a_long_year_spoils_no_other_line(spark):
    row = base_row()
    row = json.loads(row) if isinstance(row, str) else row
    # made up for the test: more than four places, a day that no calendar has, and a text that looks like a number's place
    payloads = [json.dumps(row | change) for change in (
        {"spend": "1.00495"}, {"spend": 0.12344}, {"date_start": "20240115"}, {"ad_name": ":5"}, {"spend": "99999999.99999"})]
    lines = spark.createDataFrame(list(enumerate(payloads)), "n int, payload string").coalesce(1)
    found = lines.select("n", plain_fields(lines.payload, {name: name for name in FIELDS}, LEAD_ACTION_TYPES).alias("p"))
    rows = [r.p for r in found.orderBy("n").collect()]
    assert [str(p.spend) for p in rows[:2]] == ["1.0050", "0.1234"]
    assert rows[2] is None and rows[3].ad_name == ":5" and rows[4] is None


def test_payloads_are_not_shuffled_to_drop_copies(spark):
    lines = spark.createDataFrame([], "raw_key string, platform string, account_id string, run_id string, "
                                      "landed_at timestamp, line_no int, payload string")
    plan = validate_insights(lines)._jdf.queryExecution().executedPlan().toString()
    assert 0 <= plan.index("Exchange") < plan.index("ArrowEvalPython") and plan.count("Exchange") == 1
