"""Quarantine of sales with a missing key, kept as sheet files arrive.

A plain Structured Streaming query: file source, the same rejection rule as
the batch quarantine, and the parquet file sink, whose commit log makes each
rejected row land exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from edustar.plans.quality import rejected_sales
from edustar.sources.sheets import REVENUE_SCHEMA
from edustar.streaming.landing import arriving_rows


def run_dropped_stream(
    spark: SparkSession, revenue_dir: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> None:
    """Process every revenue file now in ``revenue_dir`` (resuming from ``checkpoint``) into ``out``."""
    rows = arriving_rows(spark, REVENUE_SCHEMA, revenue_dir, files_per_trigger)
    query = (
        rejected_sales(rows)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"quarantine stream failed: {query.exception()}")
