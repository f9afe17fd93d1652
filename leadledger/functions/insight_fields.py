"""Typing of one landed insight line, as SQL expressions over a parsed variant.

Each line is parsed once with ``try_parse_json`` (null for invalid JSON and
for repeated keys).  Field rules then read the variant's own types, because a
typed JSON reader would silently turn numbers into strings and back.

Rules (a failing field is reported by its input name and typed as null):

* campaign_id, campaign_name, adset_id, adset_name, ad_id, ad_name and
  date_start must be JSON strings (empty allowed); date_start a real
  ``yyyy-MM-dd`` day.
* spend: a JSON number or a plain decimal string, at least 0, and below 10^8
  once rounded half up to 4 places.
* impressions, clicks: a JSON number (truncated toward zero) or an optionally
  signed digit string, at least 0.
* actions: non-object elements are skipped; each value must be a number
  (truncated) or a signed digit string, a missing value meaning 0, otherwise
  the line fails on ``actions``.  Leads are the last value of the first type
  present among the lead types below, else 0; negative leads fail ``leads``.
  A ``leads`` field in the payload is ignored.
"""

from __future__ import annotations

# Lead action types in priority order: the first one present wins.
LEAD_ACTION_TYPES = ("offsite_conversion.fb_pixel_lead", "lead", "onsite_web_lead")

# Identifier and name fields that must arrive as JSON strings.
STRING_FIELDS = ("campaign_id", "campaign_name", "adset_id", "adset_name", "ad_id", "ad_name")

# Every field that typing reads.
FIELDS = (*STRING_FIELDS, "date_start", "spend", "impressions", "clicks", "actions")

SPEND_LIMIT = "100000000"
_NUMERIC = "({t} IN ('BIGINT','INT','SMALLINT','TINYINT','DOUBLE','FLOAT') OR {t} LIKE 'DECIMAL%')"
# \z, not $, which would let a final line feed through
_SIGNED_DIGITS = r"'^[+-]?[0-9]+\\z'"
_PLAIN_DECIMAL = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\z'"


def parsed_list(payload: str) -> str:
    """A list of the payload and its length, as a variant, when the payload may be a JSON object.

    The parser ignores what follows a complete value, so ``only_object`` checks
    that the length is the second and last element.
    """
    return (f"CASE WHEN {payload} rlike '^[ \\t\\r\\n]*[{{]' "
            f"THEN try_parse_json(concat('[', {payload}, ',', length({payload}), ']')) END")


def only_object(parsed: str, payload: str) -> str:
    """The payload as a variant when it is one JSON object and nothing else, else null."""
    return (f"CASE WHEN try_variant_get({parsed}, '$[1]', 'int') = length({payload}) AND variant_get({parsed}, '$[2]') IS NULL "
            f"THEN variant_get({parsed}, '$[0]') END")


def parsed_object(payload: str) -> str:
    """``only_object`` of a payload that is parsed here, once."""
    return f"transform(array({parsed_list(payload)}), v -> {only_object('v', payload)})[0]"


def vtype(path: str, var: str = "_v") -> str:
    """SQL type name of the value at ``path`` (VOID for JSON null, NULL when missing)."""
    return f"schema_of_variant(variant_get({var}, '{path}'))"


def is_numeric(type_sql: str) -> str:
    return _NUMERIC.format(t=type_sql)


def field_path(name: str) -> str:
    """Path of a top-level field, whose name may hold dots."""
    return f'$["{name}"]'


def read_field(name: str) -> str:
    """A top-level field as a struct: its type, and its text if it is a JSON string."""
    t = vtype(field_path(name))
    return f"named_struct('t', {t}, 's', CASE WHEN {t} = 'STRING' THEN variant_get(_v, '{field_path(name)}', 'string') END)"


def string_field(column: str) -> tuple[str, str]:
    """(ok, value) expressions for a required JSON string field, read into ``column`` by ``read_field``."""
    return f"{column}.s IS NOT NULL", f"{column}.s"


def date_value(column: str) -> str:
    return (f"CASE WHEN {column}.s rlike '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\\\z' "
            f"THEN try_to_date({column}.s, 'yyyy-MM-dd') END")


def spend_value(name: str, column: str) -> str:
    return (f"CASE WHEN {column}.s rlike {_PLAIN_DECIMAL} THEN try_cast({column}.s AS decimal(38,18)) "
            f"WHEN {is_numeric(column + '.t')} THEN try_variant_get(_v, '{field_path(name)}', 'decimal(38,18)') END")


def count_value(name: str, column: str) -> str:
    return (f"CASE WHEN {column}.s rlike {_SIGNED_DIGITS} THEN try_cast({column}.s AS bigint) "
            f"WHEN {is_numeric(column + '.t')} THEN try_variant_get(_v, '{field_path(name)}', 'bigint') END")


def action_entries(name: str) -> str:
    """Object elements of the list of actions as structs (typ, val); val null when invalid."""
    vt = "schema_of_variant(variant_get(e, '$.value'))"
    sv = "try_variant_get(e, '$.value', 'string')"
    val = (f"CASE WHEN {vt} IS NULL THEN cast(0 AS bigint) "
           f"WHEN {vt} = 'STRING' THEN CASE WHEN {sv} rlike {_SIGNED_DIGITS} THEN try_cast({sv} AS bigint) END "
           f"WHEN {is_numeric(vt)} THEN try_variant_get(e, '$.value', 'bigint') END")
    return (f"transform(filter(try_variant_get(_v, '{field_path(name)}', 'array<variant>'), "
            "e -> schema_of_variant(e) LIKE 'OBJECT%'), "
            f"e -> named_struct('typ', try_variant_get(e, '$.action_type', 'string'), 'val', {val}))")


def leads_from_entries(entries: str, lead_types: tuple[str, ...]) -> str:
    picks = ", ".join(
        f"try_element_at(filter({entries}, x -> x.typ = '{t}'), -1).val" for t in lead_types)
    return f"coalesce({picks}, cast(0 AS bigint))"


def leads_value(name: str, column: str, entries: str, lead_types: tuple[str, ...] = LEAD_ACTION_TYPES) -> str:
    """The number of leads, of any size and sign.

    A non-list ``actions`` value is read as a scalar lead count: a number is
    truncated, a digit string parsed, anything else counts 0.
    """
    return (f"CASE WHEN {column}.t LIKE 'ARRAY%' THEN {leads_from_entries(entries, lead_types)} "
            f"ELSE coalesce({count_value(name, column)}, cast(0 AS bigint)) END")
