"""A fast reader for insight lines in the usual form; ``insight_fields`` has the rules for all others."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json as pa_json
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadledger.functions.insight_fields import STRING_FIELDS

PLAIN_TYPE = ("campaign_id string, campaign_name string, adset_id string, adset_name string, ad_id string, ad_name string, "
              "date_start date, spend decimal(12,4), impressions bigint, clicks bigint, leads int")


def plain_fields(payload: Column, names: Mapping[str, str], lead_types: tuple[str, ...]) -> Column:
    """The typed fields of a line that breaks no rule, else null.

    Null says nothing about a line: its fields may be valid in a rarer form.
    Whatever this reader and Spark's JSON parser could see differently (half
    surrogates, very long numbers and names, deep nesting) gives null too.

    Lines are read as whole columns.  Their forms, which are the lines without
    their texts and numbers, are few; each form is judged once.
    """
    day_name, spend_name, shown_name, clicks_name, actions_name = (
        names[name] for name in ("date_start", "spend", "impressions", "clicks", "actions"))
    texts = [*(names[name] for name in STRING_FIELDS), day_name]
    numbers = [spend_name, shown_name, clicks_name]
    read_as = pa.schema([(name, pa.string()) for name in (*texts, *numbers)] + [
        (actions_name, pa.list_(pa.struct([("action_type", pa.string()), ("value", pa.string())])))])
    types = [pa.string()] * 6 + [pa.date32(), pa.decimal128(12, 4), pa.int64(), pa.int64(), pa.int32()]
    fields = [pa.field(part.split()[0], kind) for part, kind in zip(PLAIN_TYPE.split(", "), types, strict=True)]
    # the quote that ends a key follows a character of it, one that starts a text never does
    key_end = r'([^\s{,\[:])":[ ]?'
    count = "^[0-9]{1,18}$"
    cost = r"^([0-9]{1,8}(\.[0-9]{1,4})?|[0-9]{1,7}\.[0-9]{5,18})$"  # no more than 8 digits even when rounded up

    def refuse(_):
        raise ValueError

    def unique(pairs):
        found = dict(pairs)
        return found if len(found) == len(pairs) else refuse(pairs)

    def is_usual(form: bytes | None) -> bool:
        """Whether a form has every field once and in a type that needs no further rules."""
        try:
            text = str(form or b"", "utf-8")
            if "\\ud" in text or "\\uD" in text or text.count("[") + text.count("{") > 900:
                return False
            found = json.loads(text, object_pairs_hook=unique, parse_constant=refuse)
            actions = found.get(actions_name, [])
            return (all(type(found[name]) is str for name in texts) and all(type(found[name]) in (str, int) for name in numbers)
                    and type(actions) is list and all(
                        type(action["action_type"]) is str and type(action["value"]) in (str, int) for action in actions))
        except (AttributeError, LookupError, RecursionError, TypeError, ValueError):
            return False

    def valid(values: pa.Array, pattern: str) -> np.ndarray:
        return pc.fill_null(pc.match_substring_regex(values, pattern), False).to_numpy(zero_copy_only=False)

    def read(lines: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        """The columns of lines in a usual form, and which of those lines are usual in their values as well."""
        # bare numbers become texts, since a column has one type
        quoted = pc.replace_substring_regex(lines, r'([^\s{,\[:]":[ ]?)(-?[0-9][-+.0-9eE]*)', r'\1"\2"')
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(quoted)], pa.int32()), quoted), "\n")[0].as_buffer()
        table = pa_json.read_json(pa.BufferReader(text), pa_json.ReadOptions(use_threads=False, block_size=text.size + 1),
                                  pa_json.ParseOptions(explicit_schema=read_as, unexpected_field_behavior="ignore"))
        found = {name: table[name].combine_chunks() for name in read_as.names}
        if table.num_rows != len(lines):
            refuse(lines)
        good = valid(found[day_name], "^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & valid(found[spend_name], cost)
        good &= valid(found[shown_name], count) & valid(found[clicks_name], count)

        days = found[day_name].dictionary_encode()
        known = pa.array([_day(day) for day in days.dictionary.to_pylist()], pa.date32()).take(days.indices)
        good &= known.is_valid().to_numpy(zero_copy_only=False)

        line = pc.list_parent_indices(found[actions_name]).to_numpy()
        actions = found[actions_name].flatten()
        kinds, values = actions.field("action_type"), actions.field("value")
        good[line[~valid(values, count)]] = False
        held = _numbers(values, valid(values, count), pa.int64()).fill_null(0).to_numpy()
        leads = np.zeros(len(lines), np.int64)
        for kind in reversed(lead_types):
            of_kind = pc.equal(kinds, kind).to_numpy(zero_copy_only=False)
            leads[line[of_kind]] = held[of_kind]  # the last one of a kind stays
        good &= leads <= 2147483647
        spend = pc.round(_numbers(found[spend_name], good, pa.decimal128(38, 18)), 4, "half_towards_infinity")
        return [*(found[name] for name in texts[:-1]), known, spend.cast(pa.decimal128(12, 4)),
                _numbers(found[shown_name], good, pa.int64()), _numbers(found[clicks_name], good, pa.int64()),
                pa.array(np.where(good, leads, 0), pa.int32())], good

    def _day(text: str | None) -> date | None:
        try:
            return date.fromisoformat(text)
        except (TypeError, ValueError):
            return None

    def _numbers(values: pa.Array, good: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pc.if_else(pa.array(good), values, None).cast(kind)

    def fields_of(lines: pa.Array) -> pa.Array:
        nothing = pa.nulls(len(lines), pa.struct(fields))
        try:
            lines.validate(full=True)
            forms = pc.replace_substring_regex(lines, key_end + r'"[^"\\\x00-\x1f]*"', r'\1":""')
            forms = pc.replace_substring_regex(forms, key_end + r"(0|[1-9][0-9]{0,17})(\.[0-9]{1,18})?", r'\1":0').dictionary_encode()
            short = pc.fill_null(pc.less(pc.binary_length(lines), 40_000), False).to_numpy(zero_copy_only=False)
            judged = np.array([*(is_usual(form) for form in forms.dictionary.cast(pa.binary()).to_pylist()), False])
            usual = np.flatnonzero(judged[forms.indices.fill_null(-1).to_numpy()] & short)
            if not len(usual):
                return nothing
            columns, good = read(lines.take(pa.array(usual)))
        except ValueError:  # one line can spoil the reading of all, so those around it are read without it
            half = len(lines) // 2
            return pa.concat_arrays([fields_of(lines[:half]), fields_of(lines[half:])]) if half else nothing
        place = np.full(len(lines), -1)
        place[usual[good]] = np.flatnonzero(good)
        odd = place < 0
        at = pa.array(place, mask=odd)
        return pa.StructArray.from_arrays([column.take(at) for column in columns], fields=fields, mask=pa.array(odd))

    @F.arrow_udf(PLAIN_TYPE)
    def typed(lines: pa.Array) -> pa.Array:
        return fields_of(lines)

    return typed(payload)
