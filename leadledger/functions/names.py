"""Campaign naming convention: office tag and full name parsing.

Names follow ``PLATFORM_MARKET_OFFICE_YYYYQn`` with an optional
``_OBJECTIVE``; matching is exact (case, blanks and Unicode form matter).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offices of the consultancy, as written in campaign names.
OFFICES = ("HCM", "HN", "DN")
UNKNOWN_OFFICE = "UNKNOWN"
# Platform codes used as the first part of a campaign name.
PLATFORM_CODES = ("FB", "GG", "TT", "ZL")
# Campaign objectives allowed as the optional last part.
OBJECTIVES = ("Lead", "Conv", "View", "Message", "Traffic")
# Platforms whose insights the pipeline accepts.
PLATFORMS = ("facebook", "google", "tiktok", "zalo")

NAME_PATTERN = (
    "^(" + "|".join(PLATFORM_CODES) + ")_([A-Za-z0-9]+)_(" + "|".join(OFFICES)
    + ")_([0-9]{4})Q([1-4])(?:_(" + "|".join(OBJECTIVES) + r"))?\z"
)


def office_from_name(name: Column) -> Column:
    """Third '_' part of the name when it is exactly an office, else UNKNOWN."""
    part = F.split_part(name, F.lit("_"), F.lit(3))
    return F.when(part.isin(*OFFICES), part).otherwise(F.lit(UNKNOWN_OFFICE))


def parse_name_columns(name: Column) -> dict[str, Column]:
    """Parsed naming fields; all null (and is_valid false) when the name breaks the convention."""
    valid = F.coalesce(name.rlike(NAME_PATTERN), F.lit(False))

    def part(i: int) -> Column:
        return F.when(valid, F.regexp_extract(name, NAME_PATTERN, i))

    objective = part(6)
    return {
        "platform_code": part(1),
        "market": part(2),
        "office": part(3),
        "year": part(4).cast("int"),
        "quarter": part(5).cast("int"),
        "objective": F.when(objective != "", objective),
        "is_valid": valid,
    }
