"""Projection, renaming and threshold filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import round_half_up


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by a mapping; other columns pass through and absent names are ignored."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def project(df: DataFrame, keep: list[str], rounded: dict[str, int] | None = None) -> DataFrame:
    """Select ``keep`` columns as they are, then ``rounded`` columns each to its own places."""
    return df.select(*keep, *[round_half_up(c, n).alias(c) for c, n in (rounded or {}).items()])


def threshold_condition(above: dict[str, float] | None = None,
                        below: dict[str, float] | None = None) -> Column:
    """Conjunction of strict ``>`` and ``<`` tests; NaN counts as larger than every number
    (Spark's ordering), so it passes ``>`` and fails ``<``. A NULL operand makes the result
    NULL, which a filter treats as failing. Wrap in ``coalesce(.., False)`` for use as a
    value.

    NaN is tested for by name because Parquet statistics may leave it out: a plain ``>``
    pushed into the scan would skip row groups that hold NaN beside low values."""
    tests = [(F.col(c) > F.lit(x)) | F.isnan(c) for c, x in (above or {}).items()]
    tests += [F.col(c) < F.lit(x) for c, x in (below or {}).items()]
    cond = None
    for t in tests:
        cond = t if cond is None else cond & t
    return F.lit(True) if cond is None else cond


def filter_thresholds(df: DataFrame, above: dict[str, float] | None = None,
                      below: dict[str, float] | None = None) -> DataFrame:
    """Rows passing every threshold; the ``<`` tests are pushed down to Parquet scans."""
    return df.where(threshold_condition(above, below))
