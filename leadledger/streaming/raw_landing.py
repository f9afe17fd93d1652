"""Land insight lines into the raw zone continuously as pulls arrive.

Each micro-batch is appended with ``raw_zone.land_lines``, which skips lines
already landed, so a micro-batch replayed after a restart writes nothing
twice; the checkpoint records which input files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadledger.sources import raw_zone


def start_raw_landing(spark: SparkSession, lines: DataFrame, raw_root: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that lands ``lines`` (a streaming DataFrame of insight lines)."""
    def land(batch: DataFrame, epoch_id: int) -> None:
        raw_zone.land_lines(spark, batch, raw_root)

    writer = lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
