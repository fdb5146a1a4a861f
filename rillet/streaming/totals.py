"""Stateful streaming aggregates published as an idempotent update log.

Each micro-batch's changed rows are written to ``<table>/batch_id=<n>``; a replayed batch
overwrites exactly its own folder, so the log is exactly-once even though the sink is
``foreachBatch``. The current result is the row of each key from its latest batch.
Running state lives in the query checkpoint, so a restart continues the totals without
counting any line twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import field, parse_iso_date, split_fields, trim_line
from rillet.sources import strict_records
from rillet.streaming.common import EXPORT_LINE_SCHEMA, read_landing



def _publish(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))
    return write


def latest_per_key(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest published row of every key in an update log."""
    log = spark.read.parquet(table)
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def stream_category_totals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           max_files_per_batch: int | None = None) -> None:
    """Revenue and kept-line count per category over every export line streamed so far
    (re-sent copies count each time); updated categories are published after each batch."""
    lines = read_landing(spark, landing, EXPORT_LINE_SCHEMA, max_files_per_batch)
    totals = (strict_records(lines).groupBy("category")
              .agg(F.sum("amount").alias("total_amount"), F.count("*").alias("n_lines")))
    (totals.writeStream.outputMode("update").foreachBatch(_publish(table))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())


def _publish_daily(table: str, closed: str | None, lateness_days: int):
    publish = _publish(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, batch_id)
        if closed is None:
            return
        spark = batch.sparkSession
        log = spark.read.parquet(table).where(F.col("batch_id") <= batch_id)
        # Spark drops a late line by the watermark of two batches back, so only days behind
        # the watermark set by the batches before this one can no longer change.
        newest = log.where(F.col("batch_id") < batch_id).agg(F.max("sale_date")).first()[0]
        if newest is None:
            return
        done = F.col("sale_date") < F.date_sub(F.lit(newest), lateness_days)
        latest = F.max_by(F.struct("revenue", "n_lines"), F.col("batch_id")).alias("_v")
        days = (log.where(done).groupBy("sale_date").agg(latest)
                .select("sale_date", "_v.revenue", "_v.n_lines"))
        try:
            earlier = spark.read.parquet(closed).where(F.col("batch_id") < batch_id)
            days = days.join(earlier.select("sale_date"), "sale_date", "left_anti")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # No day has been emitted yet.
        days.write.mode("overwrite").parquet(os.path.join(closed, f"batch_id={batch_id}"))
    return write


def stream_daily_revenue(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         lateness_days: int = 2, max_files_per_batch: int | None = 1,
                         closed: str | None = None) -> None:
    """Daily revenue of strictly kept, dated export lines with an event-time watermark.

    The watermark trails the latest sale date seen in earlier batches by ``lateness_days``;
    lines dated before it are dropped and their day's state is released. A day dated
    exactly ``lateness_days`` before the latest sale still counts: sale dates are whole
    days and Spark drops events at or before the watermark, so the delay is set half a day
    longer than the allowance.

    ``table`` receives every update of a day's running total (the current result is the
    latest row per day). With ``closed``, each day is also emitted there exactly once with
    its final total, in the first batch that starts with the latest sale seen more than
    ``lateness_days`` past it; Spark drops every later line for that day, so the total
    cannot change afterwards. Days still open when the input ends are not emitted there.
    Replayed batches overwrite their own output.
    """
    lines = read_landing(spark, landing, EXPORT_LINE_SCHEMA, max_files_per_batch)
    kept = strict_records(lines, keep=("line",))
    first_field = field(split_fields(trim_line("line")), 1)
    dated = (kept.withColumn("sale_date", parse_iso_date(first_field, trim=False))
             .where(F.col("sale_date").isNotNull())
             .withColumn("event_time", F.col("sale_date").cast("timestamp")))
    delay = f"{lateness_days * 24 + 12} hours"
    daily = (dated.withWatermark("event_time", delay).groupBy("event_time")
             .agg(F.sum("amount").alias("revenue"), F.count("*").alias("n_lines"))
             .select(F.to_date("event_time").alias("sale_date"), "revenue", "n_lines"))
    (daily.writeStream.outputMode("update").foreachBatch(_publish_daily(table, closed, lateness_days))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())
