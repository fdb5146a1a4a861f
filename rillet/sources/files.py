"""File readers. Every reader takes any URI Spark can open (local, HDFS, object stores)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` as one ``value`` row."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = False,
                   schema: StructType | str | None = None, **options) -> DataFrame:
    """Delimited text. With a schema nothing is inferred (no extra pass over the data);
    without one, types are inferred and headerless columns are named ``_c0``, ``_c1``..."""
    reader = spark.read.option("sep", sep).option("header", header)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A stored Parquet dataset; filters and column choices reach the scan."""
    return spark.read.parquet(path)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
