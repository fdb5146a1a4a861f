"""Data-quality checks: repeated rows and names written several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def repeated_rows(df: DataFrame, columns: list[str], count_col: str = "n_copies") -> DataFrame:
    """Distinct full rows occurring at least twice, with their number of occurrences.
    Grouping treats two NULLs as equal and NaN as equal to NaN."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))
              .where(F.col(count_col) >= 2))


def spelling_variants(df: DataFrame, raw: str, key: Column, key_col: str,
                      count_col: str = "n_rows") -> DataFrame:
    """Raw values whose matching key is shared by another distinct raw value.

    Rows are first counted per raw value (map-side), the key is computed once per distinct
    raw value, and only keys with several raw spellings are kept.
    """
    per_raw = (df.where(F.col(raw).isNotNull())
               .groupBy(raw).agg(F.count(F.lit(1)).alias(count_col))
               .withColumn(key_col, key))
    spellings = F.count(F.lit(1)).over(Window.partitionBy(key_col))
    return (per_raw.withColumn("_spellings", spellings).where(F.col("_spellings") >= 2)
            .select(key_col, raw, count_col))
