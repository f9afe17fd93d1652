"""How persons appear and merge from day to day while CRM leads arrive.

A person is a connected group of phones and emails, so it is enough to follow
those: each is born with its first lead, and a lead with both joins two groups.
The younger of two joined groups ends that day.  All days follow from one pass
over the distinct pairs in order of time.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger.functions.timeutil import utc_date

#: Distinct pairs of a phone and an email that one task joins.
PAIRS = 1_000_000


def _joins(pairs: pa.Table) -> pa.Table:
    """(date, born): the day of every join of two groups, and the day on which the younger one began."""
    parent: dict[str, str] = {}
    born, out = {}, []

    def root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for row in pairs.sort_by("date").to_pylist():
        ends = []
        for node, since in ((row["phone"], row["phone_born"]), (row["email"], row["email_born"])):
            parent.setdefault(node, node)
            born.setdefault(node, since)
            ends.append(root(node))
        elder, younger = sorted(ends, key=lambda node: (born[node], node))
        if elder != younger:
            parent[younger] = elder
            out.append((row["date"], born[younger]))
    dates, births = zip(*out, strict=True) if out else ((), ())
    return pa.table([pa.array(dates, pa.date32()), pa.array(births, pa.date32())], ["date", "born"])


def person_days(stg: DataFrame, dedupe: DataFrame) -> DataFrame:
    """One row per day with leads: persons before and after it, new ones, and earlier ones that merged.

    ``dedupe`` names the person of every lead; pairs of one person meet in one
    task, however the leads are spread.
    """
    # ship this module's code with the task so workers need not import the package
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    leads = stg.select("lead_id", utc_date(F.col("created_at")).alias("date"),
                       F.concat(F.lit("p"), "phone_norm").alias("phone"), F.concat(F.lit("e"), "email_norm").alias("email"))
    born = leads.select("date", F.explode(F.array_compact(F.array("phone", "email"))).alias("node")).groupBy("node").agg(
        F.min("date").alias("born"))
    alone = leads.filter("phone IS NULL AND email IS NULL").select(F.col("date").alias("born"))
    pairs = (leads.filter("phone IS NOT NULL AND email IS NOT NULL").join(dedupe.select("lead_id", "person_lead_id"), "lead_id")
             .groupBy("phone", "email").agg(F.min("date").alias("date"), F.first("person_lead_id").alias("person")))
    for end in ("phone", "email"):
        pairs = pairs.join(born.select(F.col("node").alias(end), F.col("born").alias(f"{end}_born")), end)
    pairs = pairs.checkpoint()
    tasks = pairs.count() // PAIRS + int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joins = pairs.groupBy(F.pmod(F.xxhash64("person"), F.lit(tasks)).alias("task")).applyInArrow(_joins, "date date, born date")

    births = born.select("born").unionByName(alone).groupBy(F.col("born").alias("date")).agg(F.count("*").alias("births"))
    ends = joins.groupBy("date").agg(F.count_if(F.col("born") == F.col("date")).alias("young"),
                                     F.count_if(F.col("born") < F.col("date")).alias("merged_persons"))
    days = (leads.groupBy("date").agg(F.count("*").alias("leads")).join(births, "date", "left").join(ends, "date", "left")
            .fillna(0, ["births", "young", "merged_persons"]).withColumn("new_persons", F.col("births") - F.col("young")))
    # one row per day of the calendar
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("new_persons") - F.col("merged_persons")
    return days.withColumn("persons_after", F.sum(change).over(upto)).select(
        "date", "leads", (F.col("persons_after") - change).alias("persons_before"), "new_persons", "merged_persons",
        "persons_after")
