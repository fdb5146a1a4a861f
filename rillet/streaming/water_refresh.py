"""Keeps a stored water panel current from CSV files that arrive over time.

Layout under ``store``; every batch replaces its own output, so running one again changes
nothing:

* ``quarantine/batch_id=<n>`` - lines that do not load, with their file and the reason;
* ``updates/batch_id=<n>`` - the last loaded line of each country and year in the batch;
* ``panel``, ``top_consumers``, ``yearly_trend``, ``at_risk`` - the refreshed panel and its
  reports, replaced by every refresh.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import name_key
from rillet.plans.water import at_risk, top_consumers, yearly_trend
from rillet.session import grouped_listing, reliable_checkpoint
from rillet.sinks import write_parquet
from rillet.sources.water_csv import CELLS, WATER_MEASURES, bind_to_headers, cell_problem, typed_cells
from rillet.streaming.common import read_store, read_text_landing, run_to_end

PLACE = ("file", "block", "row")  # where a line stands: later places win
UPDATE_SCHEMA = ("country_key string, year int, file string, block long, row long, "
                 + ", ".join(f"{m} double" for m in WATER_MEASURES) + ", batch_id long")


def refresh_water_panel(spark: SparkSession, landing: str, base: DataFrame, store: str, checkpoint: str,
                        file_name: Column | None = None, max_files_per_batch: int | None = None) -> DataFrame:
    """Load the CSV files below ``landing`` that were not loaded yet, then store and return the
    panel: one row per ``country_key`` and ``year`` of ``base`` or the files.

    Where lines loaded, all measures come from the last one, by ``file_name`` (a column over
    the file's ``_metadata``; its path if not given) and place in the file, and ``from_files``
    is true. Otherwise they come from the greatest of the rows in ``base``.
    """
    name = F.col("_metadata.file_path") if file_name is None else file_name
    with grouped_listing(spark):
        lines = read_text_landing(spark, landing, max_files_per_batch).select(
            F.col("value").alias("line"), name.alias("file"), F.col("_metadata.file_block_start").alias("block"))
        run_to_end(lines, checkpoint, _load_batch(store))
        updates = read_store(spark, os.path.join(store, "updates"), UPDATE_SCHEMA)
    path = os.path.join(store, "panel")
    write_parquet(merged_panel(base, updates), path)
    panel = spark.read.parquet(path)
    named = panel.withColumnRenamed("country_key", "country")
    for output, report in (("top_consumers", top_consumers), ("yearly_trend", yearly_trend), ("at_risk", at_risk)):
        write_parquet(report(named), os.path.join(store, output))
    return panel


def merged_panel(base: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per country and year: the last update, or else the greatest row of ``base``."""
    nowhere = [F.lit(None).cast(t).alias(c) for c, t in zip(PLACE, ("string", "long", "long"))]
    old = base.where("country is not null and year is not null").select(
        name_key("country").alias("country_key"), "year", F.lit(False).alias("from_files"), *nowhere, *WATER_MEASURES)
    new = updates.select("country_key", "year", F.lit(True).alias("from_files"), *PLACE, *WATER_MEASURES)
    last = F.max(F.struct("from_files", *PLACE, *WATER_MEASURES)).alias("last")
    return old.union(new).groupBy("country_key", "year").agg(last).select(
        "country_key", "year", "last.from_files", *[f"last.{m}" for m in WATER_MEASURES])


def _load_batch(store: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumn("row", F.monotonically_increasing_id())
        read = reliable_checkpoint(bind_to_headers(placed, keep=("block", "row")).select(
            "line", *PLACE, cell_problem(CELLS, F.col("complete")).alias("reason"), *typed_cells()))
        (read.where("reason is not null").select("file", "line", "reason")
         .write.mode("overwrite").parquet(os.path.join(store, "quarantine", f"batch_id={batch_id}")))
        last = F.max(F.struct(*PLACE, *WATER_MEASURES)).alias("last")
        (read.where("reason is null").groupBy(name_key("country").alias("country_key"), "year").agg(last)
         .select("country_key", "year", "last.*")
         .write.mode("overwrite").parquet(os.path.join(store, "updates", f"batch_id={batch_id}")))

    return load
