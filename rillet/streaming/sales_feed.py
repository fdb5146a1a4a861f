"""Loads plain export files as they land into a store of sales by day.

Layout under ``store``; every batch replaces its own output, so a batch that is run again
after a stop leaves the store as it was:

* ``quarantine/batch_id=<n>`` - malformed lines with their file and the rule they break;
* ``sales/batch_id=<n>/day=<day>`` - each sale once, however often its line was delivered;
* ``daily/batch_id=<n>`` - new revenue of the days that the batch adds sales to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import field, number_value, parse_iso_date
from rillet.session import grouped_listing, reliable_checkpoint
from rillet.sources.export_lines import FIELDS, drop_reason_of, with_strict_fields
from rillet.streaming.common import read_store, read_text_landing, run_to_end

UNDATED = "undated"  # the day of sales without a valid date
SALES_SCHEMA = "line string, amount double, batch_id long, day string"
DAILY_SCHEMA = "day string, n_sales long, revenue double, batch_id long"


def load_sales_feed(spark: SparkSession, landing: str, store: str, checkpoint: str,
                    max_files_per_batch: int | None = None) -> DataFrame:
    """Load every text file below ``landing`` that was not loaded yet, and return the revenue
    of all days: ``sale_date`` (NULL for sales without a valid date), ``n_sales``, ``revenue``.

    Lines of equal text are one sale, in whatever files and batches they arrive.
    """
    with grouped_listing(spark):
        lines = read_text_landing(spark, landing, max_files_per_batch).select(
            F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
        run_to_end(lines, checkpoint, _load_batch(store))
        return daily_revenue_of(spark, store)


def daily_revenue_of(spark: SparkSession, store: str) -> DataFrame:
    """The stored revenue of every day."""
    latest = F.max_by(F.struct("n_sales", "revenue"), "batch_id").alias("now")
    return read_store(spark, os.path.join(store, "daily"), DAILY_SCHEMA).groupBy("day").agg(latest).select(
        F.try_to_date("day", "yyyy-MM-dd").alias("sale_date"), "now.*")


def _load_batch(store: str):
    sales_path = os.path.join(store, "sales")

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = parse_iso_date(field(FIELDS, 1), trim=False).cast("string")
        read = reliable_checkpoint(with_strict_fields(batch).select(
            "line", "file", drop_reason_of().alias("reason"), F.coalesce(day, F.lit(UNDATED)).alias("day"),
            number_value(field(FIELDS, 5)).alias("amount")))
        (read.where("reason is not null").select("file", "line", "reason")
         .write.mode("overwrite").parquet(os.path.join(store, "quarantine", f"batch_id={batch_id}")))

        known = read_store(spark, sales_path, SALES_SCHEMA).where(F.col("batch_id") < batch_id).select("day", "line")
        new = read.where("reason is null").groupBy("day", "line").agg(F.first("amount").alias("amount")).join(
            known, ["day", "line"], "left_anti")
        (new.hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
         .parquet(os.path.join(sales_path, f"batch_id={batch_id}")))

        stored = read_store(spark, sales_path, SALES_SCHEMA).where(F.col("batch_id") <= batch_id)
        changed = stored.where(F.col("batch_id") == batch_id).select("day").distinct()
        (stored.join(changed, "day", "left_semi").groupBy("day")
         .agg(F.count("*").alias("n_sales"), F.sum("amount").alias("revenue"))
         .write.mode("overwrite").parquet(os.path.join(store, "daily", f"batch_id={batch_id}")))

    return load
