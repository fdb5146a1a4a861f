"""Grouped summaries. Every aggregate here is algebraic, so Spark computes a partial
aggregate per input partition before the shuffle and only one row per key and partition
crosses the network - hot keys are collapsed map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, by: list[str], sums: dict[str, str] | None = None,
              means: dict[str, str] | None = None, counts: dict[str, str] | None = None,
              rows: str | None = None) -> DataFrame:
    """One pass computing several aggregates per key; each dict maps output name to input
    column. ``counts`` counts non-NULL values (not distinct); ``rows`` counts all rows."""
    exprs = [F.sum(c).alias(name) for name, c in (sums or {}).items()]
    exprs += [F.avg(c).alias(name) for name, c in (means or {}).items()]
    exprs += [F.count(c).alias(name) for name, c in (counts or {}).items()]
    if rows:
        exprs.append(F.count(F.lit(1)).alias(rows))
    return df.groupBy(*by).agg(*exprs)


def frequency(df: DataFrame, by: list[str], name: str = "count") -> DataFrame:
    """Rows per key; keys without rows do not appear."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """The number of rows as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def dataset_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and column names of a dataset, as one row."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"))
