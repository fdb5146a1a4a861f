"""Shared pieces of the streaming jobs: input schemas, the landing-folder readers and stores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EXPORT_LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("landed_at", TimestampType()),
    StructField("source_file", StringType()),
    StructField("line", StringType()),
])

WATER_LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("source_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])


def read_landing(spark: SparkSession, landing: str, schema: StructType,
                 max_files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving anywhere below ``landing``, oldest first. The
    file list already taken is kept in the query's checkpoint, so every file is read
    exactly once across restarts."""
    reader = (spark.readStream.schema(schema).option("latestFirst", False)
              .option("recursiveFileLookup", True))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(landing).select(*schema.fieldNames())


def read_text_landing(spark: SparkSession, landing: str, max_files_per_batch: int | None = None) -> DataFrame:
    """A stream of the lines (``value``) of plain text files arriving anywhere below
    ``landing``, oldest first; every file is read exactly once across restarts."""
    reader = spark.readStream.option("latestFirst", False).option("recursiveFileLookup", True).option("lineSep", "\n")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.text(landing)


def run_to_end(stream: DataFrame, checkpoint: str, load: Callable[[DataFrame, int], None]) -> None:
    """Hand everything that has arrived to ``load`` in numbered batches, then stop. A batch
    that was interrupted is repeated with the same rows and number."""
    (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_store(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored Parquet table, empty as long as nothing was written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
