"""Data tests that callers declare as data, on any tables.

A suite is checked against the tables before anything runs.  All tests of a
table that look at single rows, and its freshness, share one pass over it; a
uniqueness test adds an aggregation of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.functions.timeutil import ts_literal

KINDS = ("not_null", "accepted_values", "expression", "unique", "recency")


class InvalidSuite(ValueError):
    """Raised when a suite names an unknown table, column or test."""


@dataclass(frozen=True)
class DataTest:
    """``target`` is a column, a condition (expression) or columns joined by commas (unique)."""

    table: str
    kind: str
    target: str
    values: Sequence = ()


def check_suite(suite: Sequence[DataTest], tables: dict[str, DataFrame]) -> None:
    """Refuse a suite that can't run as declared."""
    for test in suite:
        if test.table not in tables:
            raise InvalidSuite(f"unknown table {test.table!r}")
        if test.kind not in KINDS:
            raise InvalidSuite(f"unknown test {test.kind!r} on {test.table}")
        table = tables[test.table]
        if test.kind == "expression":
            try:
                found = table.select(F.expr(test.target)).schema[0].dataType.simpleString()
            except AnalysisException as error:
                raise InvalidSuite(f"{test.target!r} can't be read on {test.table}: {error.getCondition()}") from error
            if found != "boolean":
                raise InvalidSuite(f"{test.target!r} on {test.table} is no condition")
        elif unknown := [c for c in _columns(test) if c not in table.columns]:
            raise InvalidSuite(f"unknown columns {unknown} of {test.table}")


def _columns(test: DataTest) -> list[str]:
    return [c.strip() for c in test.target.split(",")] if test.kind == "unique" else [test.target]


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _failures(test: DataTest, as_of: dt.datetime, recency_hours: int) -> Column:
    if test.kind == "recency":
        newest = F.max(_quoted(test.target))
        stale = newest.isNull() | (newest < ts_literal(as_of - dt.timedelta(hours=recency_hours)))
        return F.when(stale, 1).otherwise(0).cast("bigint")
    fails: dict[str, Callable[[], Column]] = {
        "not_null": lambda: _quoted(test.target).isNull(),
        "accepted_values": lambda: _quoted(test.target).isNotNull() & ~F.coalesce(
            _quoted(test.target).isin(*test.values) if test.values else F.lit(False), F.lit(False)),
        "expression": lambda: ~F.coalesce(F.expr(test.target), F.lit(True))}
    return F.count_if(fails[test.kind]())


def run_suite(suite: Sequence[DataTest], tables: dict[str, DataFrame], as_of: dt.datetime,
              recency_hours: int = 25) -> DataFrame:
    """One row per test: table_name, test_name, target, status and the number of failures."""
    check_suite(suite, tables)
    if not suite:
        raise InvalidSuite("the suite has no tests")
    results = []
    for name in dict.fromkeys(test.table for test in suite):
        tests = [test for test in suite if test.table == name]
        shared = [test for test in tests if test.kind != "unique"]
        if shared:
            counted = tables[name].agg(*[_failures(t, as_of, recency_hours).alias(f"n{i}") for i, t in enumerate(shared)])
            results.append(counted.select(F.explode(F.array(*[
                _result(test, F.col(f"n{i}")) for i, test in enumerate(shared)])).alias("r")).select("r.*"))
        for test in tests:
            if test.kind == "unique":
                repeated = tables[name].groupBy(*map(_quoted, _columns(test))).agg(F.count("*").alias("rows in group"))
                results.append(repeated.agg(F.count_if(F.col("rows in group") > 1).alias("n")).select(
                    _result(test, F.col("n")).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, results)


def _result(test: DataTest, failures: Column) -> Column:
    return F.struct(F.lit(test.table).alias("table_name"), F.lit(test.kind).alias("test_name"), F.lit(test.target).alias("target"),
                    F.when(failures == 0, "pass").otherwise("fail").alias("status"), failures.alias("row_count"))
