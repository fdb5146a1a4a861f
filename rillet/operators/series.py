"""Helpers for per-entity series (a country's years, a city's days)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def least_squares(df: DataFrame, by: list[str], x: str, y: str, center: float = 0.0) -> DataFrame:
    """Ordinary least-squares line of ``y`` on ``x`` per group.

    Points are first reduced to one row per (group, x) with a map-side partial aggregate, so
    a group with many points never gathers them in one task; the normal equations are then
    summed per group with ``x`` shifted by ``center`` to keep the sums well conditioned.
    Returns ``n_points``, ``n_x`` (distinct x values), ``slope`` and ``level`` (fitted value at
    ``x = center``); slope and level are NULL when fewer than two distinct x values exist.
    """
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    per_x = (pts.groupBy(*by, x)
             .agg(F.count(F.lit(1)).alias("_c"), F.sum(y).alias("_sy"))
             .withColumn("_dx", F.col(x).cast("double") - F.lit(center)))
    sums = per_x.groupBy(*by).agg(
        F.sum("_c").alias("n_points"),
        F.count(F.lit(1)).alias("n_x"),
        F.sum(F.col("_c") * F.col("_dx")).alias("_sx"),
        F.sum(F.col("_c") * F.col("_dx") * F.col("_dx")).alias("_sxx"),
        F.sum("_sy").alias("_sy"),
        F.sum(F.col("_dx") * F.col("_sy")).alias("_sxy"))
    n = F.col("n_points").cast("double")
    denom = n * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(F.col("n_x") >= 2, (n * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / denom)
    out = sums.withColumn("slope", slope)
    out = out.withColumn("level", (F.col("_sy") - F.col("slope") * F.col("_sx")) / n)
    return out.select(*by, "n_points", "n_x", "slope", "level")
