"""Record-level cleaning of raw text lines: blank lines, short records, field picking and
numeric checks. Each step is a narrow transformation (no shuffle) that Spark fuses into one
code-generated stage with the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions import field, is_strict_number, parse_double_strict, split_fields, trim_line


def drop_blank(lines: DataFrame, column: str = "value") -> DataFrame:
    """Drop lines that are empty once control characters and blanks are trimmed."""
    return lines.where(trim_line(column) != "")


def with_fields(lines: DataFrame, column: str = "value", sep: str = "\t",
                out: str = "fields") -> DataFrame:
    """Add the trimmed line split on ``sep`` (no quote handling) as an array column."""
    return lines.withColumn(out, split_fields(trim_line(column), sep))


def require_fields(df: DataFrame, at_least: int = 6, fields: str = "fields") -> DataFrame:
    """Keep records with at least ``at_least`` fields; extra fields are allowed."""
    return df.where(F.size(fields) >= at_least)


def pick_fields(df: DataFrame, positions: dict[str, int], fields: str = "fields",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Project 1-based field positions of an array column to named string columns."""
    return df.select(*keep, *[field(fields, pos).alias(name) for name, pos in positions.items()])


def require_numeric(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Silently drop records whose ``column`` is not a number (strict rule) and parse it."""
    return (df.where(is_strict_number(column))
              .withColumn(out or column, parse_double_strict(column)))
