"""How a platform reports its insights, as data that callers declare."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from leadledger.functions.insight_fields import FIELDS, LEAD_ACTION_TYPES

LOOKBACK_DAYS = 7


@dataclass(frozen=True)
class PlatformSpec:
    """Names, rules and lookback of one platform's reports.

    ``fields`` gives the platform's name of every field in ``FIELDS``.
    ``rules`` holds further SQL conditions by field, over the typed columns; a
    field whose condition is false is an error, one whose condition is null is
    not.  Leads are counted from the first of ``lead_types`` among the actions.
    A refresh accepts dates up to ``lookback_days`` before the platform's latest one.
    """

    fields: Mapping[str, str]
    rules: Mapping[str, str] = field(default_factory=dict)
    lead_types: tuple[str, ...] = LEAD_ACTION_TYPES
    lookback_days: int = LOOKBACK_DAYS

    def __post_init__(self):
        if missing := [name for name in FIELDS if not self.fields.get(name)]:
            raise ValueError(f"the mapping lacks {missing}")
        if unknown := sorted({*self.fields, *self.rules} - set(FIELDS)):
            raise ValueError(f"no such fields: {unknown}")
        if len(set(self.fields.values())) < len(self.fields):
            raise ValueError("two fields have one source name")
        if odd := [name for name in (*self.fields.values(), *self.lead_types) if re.search(r"""["'\\?]""", name)]:
            raise ValueError(f"names can't hold quotes, backslashes or question marks: {odd}")
        if self.lookback_days < 0:
            raise ValueError("lookback_days must be at least 0")


OWN_NAMES = PlatformSpec({name: name for name in FIELDS})
