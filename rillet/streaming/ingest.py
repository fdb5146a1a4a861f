"""Append-only ingestion of landing files into clean, typed Parquet tables.

The Parquet file sink commits each micro-batch in its own metadata log, and the source
records which files each batch took, so a job stopped at any point and started again
neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rillet.sources import strict_records, water_records
from rillet.streaming.common import EXPORT_LINE_SCHEMA, WATER_LINE_SCHEMA, read_landing


def _run(query_writer, wait: bool):
    query = query_writer.start()
    if wait:
        query.awaitTermination()
    return query


def ingest_export_files(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        max_files_per_batch: int | None = None, wait: bool = True):
    """Strictly kept export lines (line_id, source_file, landed_at, category, amount) from
    every file in ``landing`` not yet ingested, appended to the Parquet table ``table``.
    Returns the streaming query (already finished when ``wait``)."""
    lines = read_landing(spark, landing, EXPORT_LINE_SCHEMA, max_files_per_batch)
    kept = strict_records(lines, keep=("line_id", "source_file", "landed_at")).drop("payment")
    writer = (kept.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(availableNow=True))
    return _run(writer, wait)


def ingest_water_files(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       max_files_per_batch: int | None = None, wait: bool = True):
    """Typed water-panel rows (keyed by source_file, line_no) from every CSV file in
    ``landing`` not yet loaded, appended to the Parquet table ``table``."""
    lines = read_landing(spark, landing, WATER_LINE_SCHEMA, max_files_per_batch)
    typed = water_records(lines, keep=("source_file", "line_no"))
    writer = (typed.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(availableNow=True))
    return _run(writer, wait)
