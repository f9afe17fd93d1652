"""leadledger: ad-spend and CRM lead analytics as Spark DataFrame jobs.

The library lands raw ad-platform insight lines, validates and stages them,
keeps a daily spend fact with cost per lead and click-through rate through
repeatable upserts, gates every refresh with data-quality checks, and joins
spend to CRM leads for attribution, reconciliation and office reporting.

Layout:
    sources/    table readers, raw-zone landing/reading, month-partitioned store
    functions/  Column -> Column helpers (JSON coercion, names, contacts, ratios)
    operators/  DataFrame -> DataFrame operators (validation, facts, CRM, reports)
    plans/      jobs of (spark, base_dir) that wire the tables to the operators
    streaming/  Structured Streaming versions of landing and the fact refresh
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
