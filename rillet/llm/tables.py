"""Reading the corpus tables of a folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import rillet


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table stored as ``<name>.parquet`` in a folder.

    Python workers started from here on also look for this package where the session's own
    Python found it, so a local session may be started from any folder.
    """
    home = str(Path(rillet.__file__).resolve().parent.parent)
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(":")
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = ":".join([home, *filter(None, paths)])
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
