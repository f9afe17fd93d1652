"""Plans of API pulls: which account-days still change, and when the quotas let them be pulled."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger.functions.platform_spec import LOOKBACK_DAYS
from leadledger.functions.timeutil import ts_literal
from leadledger.sources.raw_zone import run_date_of

ADS_A_CALL = 500


@dataclass(frozen=True)
class Quota:
    """How many calls a platform takes in each period."""

    calls: int = 200
    period: dt.timedelta = dt.timedelta(hours=1)


QUOTAS = {"tiktok": Quota(1000, dt.timedelta(days=1))}


def final_days(batches: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """(platform, account_id, date): days that an accepted batch reported once they had stopped changing.

    A batch reports the ``days`` before its run date and that date itself; a
    day's figures stop changing ``days`` later.
    """
    end = run_date_of(F.col("raw_key"))
    start, last = F.date_sub(end, days), F.least(end, F.date_sub(F.to_date("landed_at"), days))
    reported = batches.filter("accepted").select("platform", "account_id", start.alias("start"), last.alias("last"))
    return reported.filter("start <= last").select(
        "platform", "account_id", F.explode(F.sequence("start", "last")).alias("date")).distinct()


def plan_pulls(pull_runs: DataFrame, batches: DataFrame, lines: DataFrame, start: dt.date, end: dt.date, as_of: dt.datetime,
               quotas: Mapping[str, Quota] = QUOTAS) -> DataFrame:
    """One pull for each longest run of an account's days in [start, end] that aren't final, with its earliest start.

    ``batches`` are verdicts; ``lines`` the typed lines of accepted batches, which
    tell how many calls a pull will take.  The running sum of calls by platform
    has one row for each pull, and quotas keep those few.
    """
    account = ["platform", "account_id"]
    accounts = pull_runs.select(*account).unionByName(batches.select(*account)).distinct()
    calendar = accounts.select(*account, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    ads = (lines.filter(F.col("date").between(F.lit(start), F.lit(end))).select(*account, "date", "ad_id").distinct()
           .groupBy(*account, "date").agg(F.count(F.lit(1)).alias("ads")))
    open_days = calendar.join(final_days(batches), [*account, "date"], "left_anti").join(ads, [*account, "date"], "left")
    place = F.row_number().over(Window.partitionBy(*account).orderBy("date"))
    pulls = open_days.withColumn("run", F.date_sub("date", place)).groupBy(*account, "run").agg(
        F.min("date").alias("since"), F.max("date").alias("until"), F.coalesce(F.sum("ads"), F.lit(0)).alias("ad_days"))
    pulls = pulls.withColumn("calls", F.greatest(F.ceil(F.col("ad_days") / ADS_A_CALL), F.lit(1)).cast("bigint"))
    earlier = F.coalesce(F.sum("calls").over(Window.partitionBy("platform").orderBy("since", "account_id").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))

    def wait(quota: Quota):
        return F.floor(F.col("earlier") / quota.calls) * F.lit(quota.period // dt.timedelta(microseconds=1))

    delay = wait(Quota())
    for platform, quota in quotas.items():
        delay = F.when(F.col("platform") == platform, wait(quota)).otherwise(delay)
    return pulls.withColumn("earlier", earlier).select(
        *account, "since", "until", "ad_days", "calls",
        F.timestamp_micros(F.unix_micros(ts_literal(as_of)) + delay).alias("starts_at"))
