"""Builders of small insight lines for tests (all values are made up for the tests)."""

import datetime as dt
import json

LANDED = dt.datetime(2024, 1, 20, 2, 0, tzinfo=dt.timezone.utc)


def base_row(**changes):
    row = {
        "campaign_id": "c1", "campaign_name": "FB_M1_HN_2024Q1_Lead", "adset_id": "s1",
        "adset_name": "Set 1", "ad_id": "a1", "ad_name": "Ad 1", "date_start": "2024-01-15",
        "spend": "240.75", "impressions": "900", "clicks": "27", "actions": [],
    }
    for key, value in changes.items():
        if value is DROP:
            row.pop(key, None)
        else:
            row[key] = value
    return row


class _Drop:
    pass


DROP = _Drop()


def lines_df(spark, payloads, raw_key="raw/facebook/ads/year=2024/month=01/day=20/b1.json",
             landed_at=LANDED, platform="facebook", account="act_1", run_id="r1"):
    rows = []
    for i, p in enumerate(payloads):
        text = p if isinstance(p, str) else json.dumps(p)
        rows.append((raw_key, platform, account, run_id, landed_at, i, text))
    return spark.createDataFrame(
        rows, "raw_key string, platform string, account_id string, run_id string, landed_at timestamp, "
              "line_no int, payload string")
