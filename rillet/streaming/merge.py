"""Keep a stored per-category revenue table current by merging landing files into it.

Layout under ``store``:

* ``snapshots/<id>/`` - immutable Parquet snapshots of the totals table;
* ``merge_log/`` - appended rows for the merged lines: a file, a run of consecutive line ids
  in it, the merge version and the snapshot that version produced.

A merge reads the newest version from the log, skips lines the log already covers, folds
the other lines' per-category totals into the newest snapshot with a full outer join, writes
a new snapshot and only then appends their runs to the log. The log append is the commit:
a merge interrupted before it leaves the old version current, and running it again gives
the same table. A file may arrive in any number of batches: each line counts once.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from rillet.session import reliable_checkpoint
from rillet.sources import strict_records
from rillet.streaming.common import read_store


TOTALS_SCHEMA = StructType([
    StructField("category", StringType()),
    StructField("total_amount", DoubleType()),
    StructField("n_lines", LongType()),
    StructField("last_file", StringType()),
    StructField("last_landed_at", TimestampType()),
])
LOG_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("first_line", LongType()),
    StructField("last_line", LongType()),
    StructField("version", LongType()),
    StructField("snapshot", StringType()),
])


def _log_path(store: str) -> str:
    return os.path.join(store, "merge_log")


def _read_log(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, _log_path(store), LOG_SCHEMA)


def _current(spark: SparkSession, store: str) -> tuple[int, DataFrame]:
    head = (_read_log(spark, store).orderBy(F.col("version").desc()).select("version", "snapshot")
            .limit(1).collect())
    if not head:
        return 0, spark.createDataFrame([], TOTALS_SCHEMA)
    return head[0]["version"], spark.read.schema(TOTALS_SCHEMA).parquet(head[0]["snapshot"])


def current_totals(spark: SparkSession, store: str) -> DataFrame:
    """The stored totals table as of the last committed merge."""
    return _current(spark, store)[1].select("category", "total_amount", "n_lines", "last_file")


def file_totals(lines: DataFrame) -> DataFrame:
    """Per-category totals of a set of export lines, with the latest contributing file."""
    kept = strict_records(lines, keep=("source_file", "landed_at"))
    per_file = kept.groupBy("category", "source_file", "landed_at").agg(
        F.sum("amount").alias("s"), F.count("*").alias("n"))
    newest = F.max(F.struct("landed_at", "source_file"))
    return per_file.groupBy("category").agg(
        F.sum("s").alias("total_amount"), F.sum("n").alias("n_lines"),
        newest.alias("_newest")).select(
        "category", "total_amount", "n_lines", F.col("_newest.source_file").alias("last_file"),
        F.col("_newest.landed_at").alias("last_landed_at"))


def _line_runs(lines: DataFrame) -> DataFrame:
    """Runs of consecutive line ids per file."""
    order = Window.partitionBy("source_file").orderBy("line_id")
    return (lines.select("source_file", "line_id").distinct()
            .withColumn("run", F.col("line_id") - F.row_number().over(order))
            .groupBy("source_file", "run").agg(F.min("line_id").alias("first_line"), F.max("line_id").alias("last_line"))
            .drop("run"))


def merge_category_totals(spark: SparkSession, store: str, lines: DataFrame) -> int:
    """Merge the export lines not yet merged into the store; returns the number of files they
    come from (0 when every line was already merged)."""
    log = _read_log(spark, store).select(F.col("source_file").alias("file"), "first_line", "last_line")
    merged_before = ((F.col("source_file") == F.col("file"))
                     & F.col("line_id").between(F.col("first_line"), F.col("last_line")))
    # Pinned before the log changes, so the set of lines cannot shift under the merge. A file
    # may also arrive twice in one batch.
    new_lines = reliable_checkpoint(lines.join(log, merged_before, "left_anti").dropDuplicates(["source_file", "line_id"]))
    runs = reliable_checkpoint(_line_runs(new_lines))
    n_files = runs.select("source_file").distinct().count()
    if n_files == 0:
        return 0
    fresh = file_totals(new_lines)
    version, old = _current(spark, store)
    o, n = old.alias("o"), fresh.alias("n")
    newest = F.greatest(F.struct(F.col("o.last_landed_at"), F.col("o.last_file")),
                        F.struct(F.col("n.last_landed_at"), F.col("n.last_file")))
    merged = (o.join(n, F.col("o.category") == F.col("n.category"), "full_outer")
              .select(F.coalesce("o.category", "n.category").alias("category"),
                      (F.coalesce("o.total_amount", F.lit(0.0)) + F.coalesce("n.total_amount", F.lit(0.0)))
                      .alias("total_amount"),
                      (F.coalesce("o.n_lines", F.lit(0)) + F.coalesce("n.n_lines", F.lit(0)))
                      .cast("long").alias("n_lines"),
                      newest.alias("_newest"))
              .select("category", "total_amount", "n_lines",
                      F.col("_newest.last_file").alias("last_file"),
                      F.col("_newest.last_landed_at").alias("last_landed_at")))
    snapshot = os.path.join(store, "snapshots", uuid.uuid4().hex)
    merged.write.mode("errorifexists").parquet(snapshot)
    entries = runs.select("source_file", "first_line", "last_line", F.lit(version + 1).cast("long").alias("version"),
                               F.lit(snapshot).alias("snapshot"))
    entries.coalesce(1).write.mode("append").parquet(_log_path(store))
    return n_files


def merge_files_batch(spark: SparkSession, store: str):
    """A ``foreachBatch`` function merging each micro-batch of landing files into ``store``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_category_totals(spark, store, batch)
    return merge
