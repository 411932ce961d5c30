"""Hourly route volume maintained while the feed streams in.

The feed lands as Parquet files in arrival order.  Each micro-batch is
cleaned exactly as the batch job cleans the feed, then counted per UTC hour
of *collection* and source.  Rows may arrive up to 72 hours after their
collection; the watermark on ``collected_at`` keeps hour counts open for
that long plus a margin, so every late row still counts, and state for
older hours is dropped.

The running totals are written in update mode through ``foreachBatch``: a
batch replaces the partitions ``(hour, source)`` whose totals it changed.
Re-running a batch after a failure rewrites the same totals, so the table is
exactly-once even though the sink is at-least-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bgpscope.operators import cleaning
from bgpscope.schemas import ROUTE_FEED

WATERMARK_DELAY = "4 days"


def hourly_counts(feed: DataFrame, watermark_delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming (or batch) hourly route counts per source of clean routes."""
    routes = cleaning.accepted_routes(feed)
    # Only a window carries the watermark that lets old hours go.
    return (routes.withWatermark("collected_at", watermark_delay)
            .groupBy(F.window("collected_at", "1 hour").alias("hour"), "source")
            .agg(F.count(F.lit(1)).alias("total")).select(F.col("hour.start").alias("hour"), "source", "total"))


def _write_totals(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("hour_us", F.unix_micros("hour"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour_us", "source").parquet(table))
    return write


def start_hourly_volume(spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        processing_time: str = "1 minute") -> StreamingQuery:
    """Start the stream from ``landing`` into ``table``; returns the running query."""
    reader = spark.readStream.schema(ROUTE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = hourly_counts(reader.parquet(landing))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_write_totals(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_hourly_volume(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("hour", "source", "total")
