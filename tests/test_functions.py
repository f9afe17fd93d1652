"""Column helpers: exact ratios, campaign names and contact normalisation."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadledger.functions import names, ratios


def one(spark, col, schema, row):
    return spark.createDataFrame([row], schema).select(col.alias("x")).collect()[0].x


@pytest.mark.parametrize("spend,leads,expected", [
    ("1.25", 10, Decimal("0.13")), ("1.24", 10, Decimal("0.12")), ("0.05", 2, Decimal("0.03")),
    ("10.00", 0, None), ("0.00", 3, Decimal("0.00")), ("99999999.99", 3, Decimal("33333333.33")),
])
def test_cost_per_lead_rounds_half_up(spark, spend, leads, expected):
    got = one(spark, ratios.cost_per_lead(F.col("s").cast("decimal(22,2)"), F.col("l")),
              "s string, l bigint", (spend, leads))
    assert got == expected


@pytest.mark.parametrize("clicks,impr,expected", [
    (1, 3, Decimal("33.3333")), (2, 3, Decimal("66.6667")), (1, 8, Decimal("12.5000")),
    (1, 160000, Decimal("0.0006")), (5, 0, None), (123456789, 987654321012, Decimal("0.0125")),
])
def test_click_through_rate(spark, clicks, impr, expected):
    got = one(spark, ratios.click_through_pct(F.col("c"), F.col("i")), "c bigint, i bigint", (clicks, impr))
    assert got == expected


def test_half_up_at_exact_half_with_huge_denominator(spark):
    # 1 / 20000 = 0.00005 exactly -> 0.0001 at 4 places; 10^13 scale keeps it exact
    got = one(spark, ratios.half_up_ratio(F.col("n"), F.col("d"), 4, "decimal(20,4)"),
              "n bigint, d bigint", (500000000, 10_000_000_000_000))
    assert got == Decimal("0.0001")


@pytest.mark.parametrize("name,office", [
    ("A_B_DN", "DN"), ("A_B_dn", "UNKNOWN"), ("A_DN", "UNKNOWN"), (None, "UNKNOWN"),
    ("A_B_ DN", "UNKNOWN"), ("FB_EduAus_HCM_2024Q1_Lead", "HCM"), ("Promo 10 | HCM", "UNKNOWN"),
])
def test_office_from_name(spark, name, office):
    assert one(spark, names.office_from_name(F.col("n")), "n string", (name,)) == office


@pytest.mark.parametrize("name,valid,objective", [
    ("FB_EduAus_HCM_2024Q1_Lead", True, "Lead"), ("TT_EduSG_HN_2024Q1", True, None),
    ("FB_EduUS_hn_2024Q2_View", False, None), ("FB_EduIE_ HCM_2024Q1_Conv", False, None),
    ("FB_EduNZ_HCM_2024Q2_Lead_Extra", False, None), ("GG_EduJP_DN_2024Q5_Lead", False, None),
    ("XX_Edu_DN_2024Q1_Lead", False, None), ("ZL_EduCan_DN_2024Q1_Message", True, "Message"),
])
def test_parse_campaign_name(spark, name, valid, objective):
    row = spark.createDataFrame([(name,)], "n string").select(
        *[c.alias(k) for k, c in names.parse_name_columns(F.col("n")).items()]).collect()[0]
    assert row.is_valid is valid
    assert row.objective == objective
    if valid:
        assert row.year == 2024 and row.quarter in (1, 2) and row.platform_code in names.PLATFORM_CODES
    else:
        assert row.market is None and row.year is None
