"""Data-quality checks: each returns its violations; no violations means pass.

Suites compute every test of a table in one aggregate pass (``count_if`` per
test) and unpivot the counts to one row per test.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadledger.functions.names import OFFICES, PLATFORMS, UNKNOWN_OFFICE
from leadledger.functions.timeutil import ts_literal
from leadledger.operators.facts import FACT_GRAIN, FACT_KEY

CHECK_COLUMNS = ["table_name", "test_name", "status", "row_count"]


def _suite(table_name: str, counts: DataFrame, order: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot failure counts, one row for all or for each of ``keys``, into one row per test."""
    stack = ", ".join(f"'{name}', cast(`{name}` AS bigint)" for name in order)
    rows = counts.select(*keys, F.expr(f"stack({len(order)}, {stack}) AS (test_name, row_count)"))
    return rows.select(
        *keys, F.lit(table_name).alias("table_name"), "test_name",
        F.when(F.col("row_count") == 0, "pass").otherwise("fail").alias("status"),
        F.col("row_count").cast("bigint").alias("row_count"))


def _failures(tests: dict[str, Column]) -> list[Column]:
    """How many rows fail each test; a null condition passes."""
    return [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in tests.items()]


def _staging_tests(platforms: Iterable[str] = PLATFORMS) -> dict[str, Column]:
    return {
        "not_null_campaign_id": F.col("campaign_id").isNull(),
        "not_null_date": F.col("date").isNull(),
        "not_null_platform": F.col("platform").isNull(),
        "not_null_spend": F.col("spend").isNull(),
        "accepted_platform": ~F.col("platform").isin(*platforms),
        "spend_non_negative": F.col("spend") < 0,
        "leads_non_negative": F.col("leads") < 0,
        "clicks_leq_impressions": (F.col("clicks") > F.col("impressions")) & (F.col("impressions") != 0),
    }


def staging_checks(staged: DataFrame) -> DataFrame:
    """The eight staging tests over staged rows."""
    tests = _staging_tests()
    return _suite("stage_ads", staged.agg(*_failures(tests)), list(tests))


def _fact_tests(platforms: Iterable[str] = PLATFORMS) -> dict[str, Column]:
    return {
        "not_null_date": F.col("date").isNull(),
        "not_null_platform": F.col("platform").isNull(),
        "not_null_campaign_id": F.col("campaign_id").isNull(),
        "not_null_spend": F.col("spend").isNull(),
        "accepted_platform": ~F.col("platform").isin(*platforms),
        "accepted_office": ~F.col("office").isin(*OFFICES, UNKNOWN_OFFICE),
        "spend_non_negative": F.col("spend") < 0,
        "leads_non_negative": F.col("leads") < 0,
    }


def fact_checks(fact: DataFrame, as_of: dt.datetime, recency_hours: int = 25) -> DataFrame:
    """The ten fact tests, including the key uniqueness and freshness tests."""
    row_tests = _fact_tests()
    limit = ts_literal(as_of - dt.timedelta(hours=recency_hours))
    row_counts = fact.agg(
        *_failures(row_tests),
        F.max("updated_at").alias("_newest"))
    counts = row_counts.withColumn(
        "recency", F.when(F.col("_newest").isNull() | (F.col("_newest") < limit), 1).otherwise(0))
    dup_keys = fact.groupBy(*FACT_KEY).count().filter(F.col("count") > 1).agg(
        F.count(F.lit(1)).alias("unique_grain"))
    return _suite("fct_ad_spend", counts, list(row_tests) + ["recency"]).unionByName(
        _suite("fct_ad_spend", dup_keys, ["unique_grain"]))


def batch_checks(staged: DataFrame, brought: DataFrame, verdicts: DataFrame,
                 platforms: Iterable[str] = PLATFORMS) -> DataFrame:
    """The staging tests of every batch, and the fact tests of the rows that accepted ones bring to the merge.

    ``staged`` holds the valid lines of all batches, ``brought`` the fact rows
    of accepted ones; both name their raw_key.  A batch is as fresh as its
    landing, so only one that brings no rows fails on recency.
    """
    keys = ("run_id", "raw_key", "platform")
    batches = verdicts.select(*keys, "accepted")
    tests, fact_tests = _staging_tests(platforms), _fact_tests(platforms)
    of_lines = batches.join(staged.groupBy("raw_key").agg(*_failures(tests)), "raw_key", "left").fillna(0, list(tests))
    repeated = (brought.groupBy("raw_key", *FACT_KEY).count().groupBy("raw_key")
                .agg(F.count_if(F.col("count") > 1).alias("unique_grain")))
    of_rows = (batches.filter("accepted").join(brought.groupBy("raw_key").agg(*_failures(fact_tests)), "raw_key", "left")
               .withColumn("recency", F.col("not_null_date").isNull().cast("int")).join(repeated, "raw_key", "left"))
    names = [*fact_tests, "recency", "unique_grain"]
    return _suite("stage_ads", of_lines, list(tests), keys).unionByName(
        _suite("fct_ad_spend", of_rows.fillna(0, names), names, keys))


def check_unique_grain(fact: DataFrame) -> DataFrame:
    """Fact keys held by more than one row, with the campaign names involved."""
    return (fact.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("campaign_name")).alias("names"))
        .filter(F.col("rows") > 1))


def check_recency(fact: DataFrame, as_of: dt.datetime, hours: int = 25) -> DataFrame:
    """One row: the newest update and whether it is within ``hours`` of ``as_of``."""
    limit = ts_literal(as_of - dt.timedelta(hours=hours))
    return fact.agg(F.max("updated_at").alias("newest")).select(
        "newest",
        F.when(F.col("newest").isNotNull() & (F.col("newest") >= limit), "pass").otherwise("fail")
        .alias("status"))


def unknown_office_rate(fact: DataFrame) -> DataFrame:
    """Per platform: share of rows and of spend whose office is UNKNOWN."""
    unknown = F.col("office") == UNKNOWN_OFFICE
    out = fact.groupBy("platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unknown).alias("unknown_rows"),
        F.sum("spend").cast("decimal(32,2)").alias("spend"),
        F.coalesce(F.sum(F.when(unknown, F.col("spend"))), F.lit(Decimal("0")))
        .cast("decimal(32,2)").alias("unknown_spend"))
    return out.select(
        "platform", "rows", "unknown_rows",
        (F.col("unknown_rows").cast("double") / F.col("rows").cast("double")).alias("row_share"),
        "spend", "unknown_spend",
        F.when(F.col("spend") != 0, F.col("unknown_spend").cast("double") / F.col("spend").cast("double"))
        .alias("spend_share"))


def check_reasonable_values(fact: DataFrame, max_cpl: Decimal = Decimal("50.00")) -> DataFrame:
    """Fact rows with no spend, negative leads or a cost per lead at or above ``max_cpl``."""
    rules = {
        "cpl_below_max": F.col("cpl") >= F.lit(max_cpl),
        "leads_non_negative": F.col("leads") < 0,
        "spend_positive": ~(F.col("spend") > 0),
    }
    failed = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(rules.items())]))
    return (fact.withColumn("failed", failed).filter(F.size("failed") > 0)
            .select(*FACT_GRAIN, "spend", "leads", "cpl", "failed"))


def campaign_name_conflicts(staged: DataFrame) -> DataFrame:
    """Campaigns reported under more than one exact name, with the latest name."""
    latest = F.max_by("campaign_name", F.struct("loaded_at", "raw_key", "campaign_name"))
    return (staged.groupBy("platform", "campaign_id").agg(
        F.array_sort(F.collect_set("campaign_name")).alias("names"),
        latest.alias("latest_name"))
        .filter(F.size("names") > 1))


def schema_versions(lines: DataFrame) -> DataFrame:
    """Versions of each platform's top-level field set, in landing order.

    Field sets are reduced to the distinct sets per batch before any
    per-batch collection, so a large batch contributes a handful of rows.
    The version sequence is a window over batch-level rows (one per pull).
    """
    # json_object_keys is null for anything but a JSON object; repeated keys still count
    keyed = (lines.dropDuplicates(["raw_key", "line_no"])
             .select("raw_key", "platform", "landed_at",
                     F.array_sort(F.array_distinct(F.json_object_keys("payload"))).alias("keys"))
             .filter(F.col("keys").isNotNull()))
    sets = keyed.groupBy("raw_key", "platform", "landed_at", "keys").agg(F.count(F.lit(1)).alias("_n"))
    batches = sets.groupBy("raw_key", "platform", "landed_at").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("keys")))).alias("fields"))
    w = Window.partitionBy("platform").orderBy("landed_at", "raw_key")
    prev = F.lag("fields").over(w)
    changes = (batches.withColumn("prev", prev)
               .withColumn("opens", F.col("prev").isNull() | (F.col("prev") != F.col("fields")))
               .withColumn("version", F.sum(F.col("opens").cast("int")).over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    empty = F.array().cast("array<string>")
    return changes.filter("opens").select(
        "platform", F.col("version").cast("int").alias("version"),
        F.col("landed_at").alias("detected_at"),
        F.sha2(F.array_join("fields", ","), 256).alias("schema_hash"),
        "fields",
        F.when(F.col("prev").isNull(), empty).otherwise(F.array_sort(F.array_except("fields", "prev")))
        .alias("added"),
        F.when(F.col("prev").isNull(), empty).otherwise(F.array_sort(F.array_except("prev", "fields")))
        .alias("removed"))
