"""Validation of landed insight lines and the per-batch load gate.

A batch is every line landed under one ``raw_key`` (one pull of one ad
account).  Lines are typed once; a batch may be loaded only when none of its
lines breaks a field rule and no valid line reports more clicks than
impressions.  One bad line rejects the whole batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.functions import insight_fields as fields
from leadledger.functions.plain_lines import plain_fields
from leadledger.functions.platform_spec import OWN_NAMES, PlatformSpec

LINE_KEY = ["raw_key", "line_no"]
MALFORMED = "malformed"

VALIDATED_COLUMNS = [
    "raw_key", "line_no", "run_id", "platform", "account_id", "landed_at", "campaign_id", "campaign_name",
    "ad_set_id", "ad_set_name", "ad_id", "ad_name", "date", "spend", "impressions", "clicks",
    "leads", "errors",
]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (raw_key, line_no).

    Rows repeating a line key are whole-row copies, so a plain ``distinct``
    is exact here.  Rows are dealt out by their key first: copies are few, and
    combining them ahead of the shuffle would hold most lines of a task in memory.
    """
    return lines.repartition(*LINE_KEY).distinct()


def _given(bindings: Mapping[str, str], body: str) -> str:
    """``body`` as an expression that may use each of ``bindings`` by its name; later ones may use earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _struct(values: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f"'{name}', {value}" for name, value in values.items())})"


def _by_rules(spec: PlatformSpec) -> str:
    """All typed fields of a payload and the sorted ``errors``, as one expression that parses it once."""
    named = spec.fields
    bindings = {
        "_list": fields.parsed_list("payload"),
        "_v": fields.only_object("_list", "payload"),
        "_f": _struct({name: fields.read_field(named[name]) for name in fields.FIELDS}),
        "_n": _struct({
            "day": fields.date_value("_f.date_start"),
            "cost": fields.spend_value(named["spend"], "_f.spend"),
            "shown": fields.count_value(named["impressions"], "_f.impressions"),
            "clicked": fields.count_value(named["clicks"], "_f.clicks"),
            "acts": fields.action_entries(named["actions"])}),
        "_a": _struct({
            "readable": "NOT coalesce(exists(_n.acts, x -> x.val IS NULL), false)",
            "leads": fields.leads_value(named["actions"], "_f.actions", "_n.acts", spec.lead_types)})}

    checks: dict[str, tuple[str, str]] = {name: fields.string_field(f"_f.{name}") for name in fields.STRING_FIELDS}
    checks["date_start"] = "_n.day IS NOT NULL", "_n.day"
    checks["spend"] = (f"coalesce(_n.cost >= 0 AND round(_n.cost, 4) < {fields.SPEND_LIMIT}, false)",
                       "try_cast(round(_n.cost, 4) AS decimal(12,4))")
    checks["impressions"] = "coalesce(_n.shown >= 0, false)", "_n.shown"
    checks["clicks"] = "coalesce(_n.clicked >= 0, false)", "_n.clicked"
    checks["leads"] = "_a.readable AND _a.leads BETWEEN 0 AND 2147483647", "try_cast(_a.leads AS int)"
    # a leads failure is reported only when the actions themselves were readable
    broken = {name: f"NOT ({ok})" for name, (ok, _) in checks.items()} | {
        "actions": "NOT _a.readable", "leads": "_a.readable AND _a.leads NOT BETWEEN 0 AND 2147483647"}
    listed = ", ".join(f"CASE WHEN {bad} THEN '{named.get(name, name)}' END" for name, bad in broken.items())
    values = {name: f"CASE WHEN _v IS NOT NULL AND {ok} THEN {found} END" for name, (ok, found) in checks.items()}
    values["errors"] = (f"CASE WHEN _v IS NULL THEN array('{MALFORMED}') "
                        f"ELSE sort_array(array_except(array({listed}), array(cast(null AS string)))) END")
    return _given(bindings, _struct(values))


def type_lines(raw: DataFrame, spec: PlatformSpec = OWN_NAMES) -> DataFrame:
    """Type every line (narrow, no shuffle) and list the rules it breaks, by the names that ``spec`` gives its fields.

    Keeps the lineage columns and ``payload``; the typed columns follow the
    staging names (``adset_*`` becomes ``ad_set_*``, ``date_start`` becomes
    ``date``).  Non-object payloads get ``errors = ['malformed']``.
    """
    raw = raw.withColumn("_plain", plain_fields(F.col("payload"), spec.fields, spec.lead_types))
    # a generated column is computed once, where a plain one would take the place of every later reference
    ruled = F.when(F.col("_plain").isNull(), F.array(F.expr(_by_rules(spec)))).otherwise(F.array(F.lit(None)))
    typed = raw.select("*", F.explode(ruled).alias("_ruled"))
    rename = {"adset_id": "ad_set_id", "adset_name": "ad_set_name", "date_start": "date"}
    names = [*fields.STRING_FIELDS, "date_start", "spend", "impressions", "clicks", "leads"]
    lines = typed.select(
        "raw_key", "line_no", "run_id", "platform", "account_id", "landed_at", "payload",
        *[F.coalesce(f"_plain.{name}", f"_ruled.{name}").alias(rename.get(name, name)) for name in names],
        F.coalesce("_ruled.errors", F.array().cast("array<string>")).alias("errors"))
    return _apply_rules(lines, spec) if spec.rules else lines


def _apply_rules(lines: DataFrame, spec: PlatformSpec) -> DataFrame:
    """Empty the fields that break a rule of ``spec`` and add their names to the errors."""
    broken = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.expr(rule), F.lit(True)), F.lit(spec.fields[name])) for name, rule in spec.rules.items()]))
    columns = {"adset_id": "ad_set_id", "adset_name": "ad_set_name", "date_start": "date", "actions": "leads"}
    emptied = {columns.get(name, name): F.when(~F.array_contains("_broken", spec.fields[name]), F.col(columns.get(name, name)))
               for name in spec.rules}
    return lines.withColumn("_broken", broken).withColumns(
        emptied | {"errors": F.array_sort(F.array_union("errors", "_broken"))}).drop("_broken")


def validate_insights(raw: DataFrame) -> DataFrame:
    """Typed fields and sorted rule violations, one row per distinct line.

    Lines are typed where they are read, and copies dropped afterwards: typed
    rows are much smaller than payloads to shuffle.
    """
    return distinct_lines(type_lines(raw).select(*VALIDATED_COLUMNS))


def load_platform_reports(raw: DataFrame, specs: Mapping[str, PlatformSpec]) -> DataFrame:
    """``validate_insights`` for lines whose platforms name their fields as ``specs`` says.

    A platform without a spec uses the names of ``fields.FIELDS``.  Each spec
    reads its own platform's lines, which the raw zone keeps in folders of their own.
    """
    return distinct_lines(type_reports(raw, specs).select(*VALIDATED_COLUMNS))


def type_reports(raw: DataFrame, specs: Mapping[str, PlatformSpec]) -> DataFrame:
    """Every line typed by the spec of its platform, copies included; only invalid lines keep their payloads."""
    others = raw.filter(F.col("platform").isNull() | ~F.col("platform").isin(*specs)) if specs else raw
    out = type_lines(others)
    for platform, spec in specs.items():
        out = out.unionByName(type_lines(raw.filter(F.col("platform") == platform), spec))
    return out.withColumn("payload", F.when(~is_valid(), F.col("payload")))


def is_valid(errors_col: str = "errors"):
    return F.size(F.col(errors_col)) == 0


def batch_verdicts(validated: DataFrame) -> DataFrame:
    """The load gate: one row per batch with its line counts and ``accepted``."""
    valid = is_valid()
    over = valid & (F.col("clicks") > F.col("impressions")) & (F.col("impressions") > 0)
    return (validated.groupBy("raw_key").agg(
        F.first("run_id").alias("run_id"),
        F.first("platform").alias("platform"),
        F.first("account_id").alias("account_id"),
        F.first("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).alias("invalid_lines"),
        F.count_if(over).alias("clicks_over_impressions"),
    ).withColumn("accepted", (F.col("invalid_lines") == 0) & (F.col("clicks_over_impressions") == 0)))


def accepted_lines(validated: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Lines of accepted batches.  The verdict side holds one row per batch."""
    keep = verdicts.filter("accepted").select("raw_key")
    return validated.join(keep, "raw_key", "left_semi")


def invalid_lines(typed: DataFrame) -> DataFrame:
    """The invalid lines of ``type_lines`` or ``type_reports`` with their payloads and reasons."""
    return typed.filter(~is_valid()).select("raw_key", "line_no", "run_id", "platform", "landed_at", "payload", "errors")


def quarantine_invalid_rows(raw: DataFrame) -> DataFrame:
    """Every invalid line with its payload and reasons, for repair and replay."""
    return distinct_lines(invalid_lines(type_lines(raw)))
