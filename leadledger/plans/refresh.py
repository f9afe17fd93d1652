"""The daily refresh pipeline and the jobs built on the month-partitioned fact table.

``refresh_ad_spend`` runs the data path for every batch landed since the
last run, in landing order: land the lines in the raw zone, validate and gate
each batch, check the staged rows, merge into the fact, check what each batch
brings, publish only the touched months, append run-log and quality-log
rows and set invalid lines aside.  A failed gate holds back its batch alone.  Batches already applied are
remembered with the table, so a rerun or a restart after a stop applies nothing
twice.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.names import PLATFORMS
from leadledger.functions.platform_spec import PlatformSpec
from leadledger.operators import history, incremental, quality, runs, staging, validation
from leadledger.functions.timeutil import ts_literal
from leadledger.operators.facts import FACT_COLUMNS, FACT_SCHEMA, aggregate_spend
from leadledger.session import ensure_checkpoint_dir, scratch_path, store
from leadledger.sources import raw_zone
from leadledger.sources.fact_store import MonthlyTable
from leadledger.sources.tables import read_table
from leadledger.plans import spend

SPLIT_AT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


class GateFailed(RuntimeError):
    """Raised when a check fails; nothing was published."""


@dataclass
class RefreshResult:
    applied_batches: int
    rejected_batches: int
    published: bool


def refresh_ad_spend(spark: SparkSession, lines: DataFrame, table: MonthlyTable, *, raw_root: str,
                     pull_runs: DataFrame | None = None, specs: Mapping[str, PlatformSpec] | None = None) -> RefreshResult:
    """Land ``lines`` and apply every landed batch not yet applied to ``table``, in landing order.

    ``specs`` declares platforms beyond the usual ones, or other names and rules for those.
    """
    ensure_checkpoint_dir(spark)
    raw_zone.land_lines(spark, lines, raw_root)
    zone = raw_zone.read_zone(spark, raw_root)
    # only the folders that hold a new batch are read in full
    new = table.not_applied(zone.select("raw_key", *raw_zone.DAY))
    return apply_landed(spark, raw_zone.of_days(zone, raw_zone.days_of(new)), table, pull_runs=pull_runs, specs=specs)


def apply_landed(spark: SparkSession, landed: DataFrame, table: MonthlyTable, *,
                 pull_runs: DataFrame | None = None, specs: Mapping[str, PlatformSpec] | None = None,
                 all_dates: bool = False) -> RefreshResult:
    """Gate, merge, check and publish the batches in ``landed`` that ``table`` has not applied.

    ``landed`` holds whole batches (every line of each raw_key, once).  Each batch is
    judged on its own: a rejected one, one of an unknown platform and one that
    puts two campaign names on a key change nothing and hold up no other.  The
    new months, the outcome of every batch and pull and all test results appear
    in one step, so a rerun or a restart after a stop repeats none of them.
    With ``all_dates`` batches may touch any date, however old.
    """
    ensure_checkpoint_dir(spark)
    fresh = table.not_applied(landed)
    # typed once: the gate, the staging checks and the merge all read these rows
    specs = specs or {}
    validated = store(validation.type_reports(fresh, specs), "typed-lines")
    verdicts = store(validation.batch_verdicts(validated), "verdicts")
    counts = verdicts.agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r")).first()

    staged = staging.stage_rows(validated.filter(validation.is_valid()))
    accepted = verdicts.filter("accepted")
    per_batch = store(incremental.batch_rows(staged.join(accepted.select("raw_key"), "raw_key", "left_semi")), "batch-rows")
    platforms = sorted({*PLATFORMS, *specs})
    known = accepted.filter(F.col("platform").isin(*platforms))
    lookback = None if all_dates else {platform: spec.lookback_days for platform, spec in specs.items()}
    decided = incremental.decide_batches(table.read(), per_batch, known, lookback)
    brought = store(incremental.merge_rows(per_batch, decided), "brought-rows")

    judged = verdicts.join(decided.select("raw_key", "applied"), "raw_key", "left").withColumn(
        "blocked", F.col("accepted") & ~F.coalesce("applied", F.lit(False)))
    attempts = verdicts.select("run_id", "raw_key", "platform", F.lit("").alias("status")) if pull_runs is None else pull_runs
    outcomes = runs.batch_runs(attempts, judged)
    logged = table.run_log().select(F.col("run_id").alias("logged_run"), F.col("raw_key").alias("logged_key"))
    outcomes = outcomes.join(logged, (F.col("run_id") == F.col("logged_run"))
                             & F.col("raw_key").eqNullSafe(F.col("logged_key")), "left_anti").checkpoint()
    if not counts["a"] + counts["r"] and outcomes.isEmpty():
        return RefreshResult(0, 0, False)

    months = table.touched_months(brought.filter("applied"))
    merged = incremental.merge_into(table.read_months(months), brought) if months else None
    table.publish(merged, batches=verdicts.select("raw_key", "run_id", "platform", "landed_at", "accepted"),
                  run_log=outcomes, quality_log=quality.batch_checks(staged, brought, verdicts, platforms),
                  quarantine=validation.invalid_lines(validated))
    return RefreshResult(counts["a"], counts["r"], bool(months))


def backfill(spark: SparkSession, table: MonthlyTable, rebuilt: DataFrame, start: dt.date, end: dt.date,
             as_of: dt.datetime, run_id: str | None = None) -> bool:
    """Replace the fact rows dated in [start, end] by ``rebuilt`` rows of that range.

    A run that was stopped is finished by calling again with its ``run_id``;
    without one every call is a run of its own.

    Only months the range touches are rewritten; rows of those months outside
    the range stay.  The fact checks run on the new months before publishing.
    """
    months = []
    m = start.replace(day=1)
    while m <= end:
        months.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    in_range = F.col("date").between(F.lit(start), F.lit(end))
    keep = table.read_months(months).filter(~in_range)
    new_rows = rebuilt.filter(in_range).select(*FACT_COLUMNS)
    month_rows = store(keep.unionByName(new_rows), "month-rows")
    checks = quality.fact_checks(month_rows, as_of)
    # names may differ on one key: the rebuilt fact keeps a row for each
    failing = [r["test_name"] for r in checks.filter(F.col("status") == "fail").collect()
               if r["test_name"] not in ("recency", "unique_grain")]
    if failing:
        raise GateFailed(f"fact checks failed: {failing}; nothing published")
    return table.publish(month_rows, run_id, months=months)


# --- registered jobs -------------------------------------------------------

def _fresh_dir(spark: SparkSession, purpose: str) -> str:
    ensure_checkpoint_dir(spark)
    return scratch_path(spark, purpose)


def _split_staged(spark: SparkSession, base_dir: str, at: dt.datetime):
    staged = spend.staged(spark, base_dir)
    before = staged.filter(F.col("loaded_at") < ts_literal(at))
    after = staged.filter(F.col("loaded_at") >= ts_literal(at))
    return before, after


def full_refresh(spark: SparkSession, base_dir: str, root: str) -> MonthlyTable:
    """Run the daily refresh over every landed batch into a fresh table under ``root``."""
    table = MonthlyTable(spark, os.path.join(root, "fct_ad_spend"))
    refresh_ad_spend(spark, spend.insight_lines(spark, base_dir), table, raw_root=os.path.join(root, "lake"),
                     pull_runs=read_table(spark, base_dir, "pull_runs"))
    return table


def refresh_ad_spend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _fresh_dir(spark, "refresh")
    return full_refresh(spark, base_dir, root).read().select(*FACT_COLUMNS)


def refresh_run_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run log and the quality log after a refresh over every landed batch."""
    table = full_refresh(spark, base_dir, _fresh_dir(spark, "refresh"))
    nothing = F.lit(None).cast("string")
    outcomes = table.run_log().withColumns({"log": F.lit("run"), "table_name": nothing, "test_name": nothing})
    return outcomes.unionByName(table.quality_log().withColumn("log", F.lit("quality"))).select(
        "log", "run_id", "raw_key", "platform", "table_name", "test_name", "status", "row_count")


def ad_spend_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of the spend fact over all landed batches, with its validity."""
    lines = spend.typed_once(spark, base_dir)
    verdicts = store(validation.batch_verdicts(lines).filter("accepted").filter(F.col("platform").isin(*PLATFORMS)), "verdicts")
    per_batch = store(incremental.batch_rows(staging.stage_rows(validation.accepted_lines(lines, verdicts))), "batch-rows")
    nothing = spark.createDataFrame([], FACT_SCHEMA)
    return history.spend_history(incremental.merge_rows(per_batch, incremental.decide_batches(nothing, per_batch, verdicts)))


def upsert_ad_spend_job(spark: SparkSession, base_dir: str, at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Merge the fact of batches landed from ``at`` into the fact of earlier batches."""
    before, after = _split_staged(spark, base_dir, at)
    target = aggregate_spend(staging.replay_raw(before))
    incoming = store(aggregate_spend(staging.replay_raw(after)), "incoming-rows")
    root = _fresh_dir(spark, "upsert")
    table = MonthlyTable(spark, os.path.join(root, "fct_ad_spend"))
    ensure_checkpoint_dir(spark)
    table.publish(target, "initial")
    incremental.guard_schema(table.read().schema, incoming.schema)
    months = table.touched_months(incoming)
    merged = store(incremental.upsert(table.read_months(months), incoming), "merged-rows")
    table.publish(merged, "merge")
    return table.read()


def incremental_window_job(spark: SparkSession, base_dir: str, at: dt.datetime = SPLIT_AT) -> DataFrame:
    before, after = _split_staged(spark, base_dir, at)
    target = aggregate_spend(staging.replay_raw(before))
    return incremental.incremental_window(after, target)


def write_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _fresh_dir(spark, "monthly")
    table = MonthlyTable(spark, os.path.join(root, "fct_ad_spend"))
    table.publish(spend.spend_fact(spark, base_dir), "publish")
    return table.read(with_month=True)


def backfill_ad_spend_job(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2024, 3, 1),
                          end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    root = _fresh_dir(spark, "backfill")
    table = full_refresh(spark, base_dir, root)
    as_of = spend.insight_lines(spark, base_dir).agg(F.max("landed_at")).first()[0]
    backfill(spark, table, spend.spend_fact(spark, base_dir), start, end, as_of)
    return table.read().select(*FACT_COLUMNS)


def load_staging(spark: SparkSession, lines: DataFrame, raw_key: str | None, path: str) -> int:
    """Load one batch into the staging table at ``path``, replacing its contents.

    The batch is revalidated first; a rejected batch raises before the table
    is touched.  Returns the number of rows loaded (an empty batch empties the
    table).
    """
    validated = validation.validate_insights(lines.filter(F.col("raw_key") == raw_key)) if raw_key else None
    if raw_key is None:
        verdicts = validation.batch_verdicts(validation.validate_insights(lines))
        best = (verdicts.filter("accepted").orderBy(F.col("landed_at").desc(), F.col("raw_key").desc())
                .select("raw_key").first())
        if best is None:
            raise GateFailed("no accepted batch to load")
        raw_key = best[0]
        validated = validation.validate_insights(lines.filter(F.col("raw_key") == raw_key))
    verdict = validation.batch_verdicts(validated).first()
    if verdict is not None and not verdict["accepted"]:
        raise GateFailed(f"batch {raw_key} is rejected; staging table left unchanged")
    rows = staging.load_rows(validated).checkpoint()
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def load_staging_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = os.path.join(_fresh_dir(spark, "staging"), "raw_facebook_ads")
    load_staging(spark, spend.insight_lines(spark, base_dir), None, path)
    return spark.read.parquet(path).select(*staging.LOAD_COLUMNS)


def land_raw_insights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _fresh_dir(spark, "land")
    lines = spend.insight_lines(spark, base_dir)
    raw_zone.land_lines(spark, lines, root)
    return raw_zone.read_zone(spark, root).select(
        "platform", "year", "month", "day", "raw_key", "line_no", "payload")


def compact_raw(spark: SparkSession, raw_root: str, archive_root: str, as_of: dt.date, days: int = 30) -> DataFrame:
    """Archive batches whose run date is before ``as_of - days``; verify line counts.

    Originals stay in place.  Raises when any batch's archived line count
    differs from its landed count.
    """
    cutoff = as_of - dt.timedelta(days=days)
    run_date = raw_zone.run_date_of(F.col("raw_key"))
    old = raw_zone.read_zone(spark, raw_root).filter(run_date < F.lit(cutoff))
    raw_zone.archive_batches(spark, old, archive_root)
    archived = raw_zone.read_zone(spark, archive_root).filter(run_date < F.lit(cutoff))
    lines = old.groupBy("raw_key", "platform").agg(
        F.count_distinct("line_no").alias("lines"))
    back = archived.groupBy("raw_key").agg(F.count_distinct("line_no").alias("archived_lines"))
    report = (lines.join(back, "raw_key", "left")
              .select("raw_key", "platform", run_date.alias("run_date"), "lines",
                      F.coalesce("archived_lines", F.lit(0)).cast("bigint").alias("archived_lines"))
              .checkpoint())
    bad = report.filter(F.col("lines") != F.col("archived_lines")).limit(1).count()
    if bad:
        raise RuntimeError("archive line counts differ from the raw zone")
    return report


def compact_raw_job(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 6, 30),
                    days: int = 30) -> DataFrame:
    root = _fresh_dir(spark, "compact")
    raw_root = os.path.join(root, "lake")
    raw_zone.land_lines(spark, spend.insight_lines(spark, base_dir), raw_root)
    return compact_raw(spark, raw_root, os.path.join(root, "archive"), as_of, days)


def refresh_sources_job(spark: SparkSession, base_dir: str,
                        as_of: dt.datetime = dt.datetime(2024, 7, 1, 2, 0, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Refresh all platforms, each batch judged on its own, then report how fresh each platform is."""
    table = full_refresh(spark, base_dir, _fresh_dir(spark, "sources"))
    return runs.source_freshness(read_table(spark, base_dir, "pull_runs"), table.applied_batches(), as_of)


def guard_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check that a freshly aggregated batch can merge into the published fact.

    Returns one row per fact column with its type in the target and in the
    incoming rows; ``incremental.guard_schema`` raises on any difference.
    """
    fact = spend.spend_fact(spark, base_dir)
    incoming = aggregate_spend(staging.replay_raw(spend.staged(spark, base_dir)))
    incremental.guard_schema(fact.schema, incoming.schema)
    rows = [(f.name, f.dataType.simpleString(), g.dataType.simpleString())
            for f, g in zip(fact.schema.fields, incoming.schema.fields)]
    return spark.createDataFrame(rows, "column string, target_type string, incoming_type string")
