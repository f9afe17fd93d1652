"""Keep the spend fact current from newly landed lines, as a stream.

Lines arrive in landing order, and a batch may span triggers.  Spark's own
streaming state holds the lines of open batches in groups of bounded size; a
batch is complete, and leaves the state, once a line has landed later than it by
the clock's step of a millisecond.  Complete batches are applied whole and in
landing order like those of the daily refresh.  A landing job that has finished
a day can close its last batches by a line without a raw_key, which only moves
the clock.  The target remembers applied batches, so neither a replayed trigger
nor a new checkpoint applies one twice.  One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadledger.plans.refresh import apply_landed
from leadledger.sources.fact_store import MonthlyTable

#: Lines of a batch that share one entry of the streaming state.
GROUP = 1000
_KEYS = ["raw_key", "platform", "account_id", "run_id", "landed_at"]


def complete_batches(lines: DataFrame) -> DataFrame:
    """The lines of every batch, once it is known to be complete."""
    grouped = (lines.withWatermark("landed_at", "1 millisecond")
               .groupBy(*_KEYS, F.floor(F.col("line_no") / GROUP).alias("part"))
               .agg(F.collect_set(F.struct("line_no", "payload")).alias("lines")))
    return grouped.select(*_KEYS, F.explode("lines").alias("line")).select(*_KEYS, "line.*")


def start_spend_stream(spark: SparkSession, lines: DataFrame, table: MonthlyTable, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming refresh of ``table`` from a streaming DataFrame of landed lines."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        # a filter on the stream would be moved ahead of the clock, which lines without a batch must reach
        apply_landed(spark, batch.filter("raw_key IS NOT NULL"), table)

    writer = (complete_batches(lines).writeStream.outputMode("append").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
