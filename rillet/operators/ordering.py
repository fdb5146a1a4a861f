"""Ordering, top-k and ranking.

Global sorts are range-partitioned by Spark; a sort followed by a limit becomes a
distributed top-k (``TakeOrderedAndProject``) that keeps only k rows per task. Per-group
top-n uses a rank filter that Spark pushes below the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import reliable_checkpoint


def _asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def _desc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def rank_by(df: DataFrame, measure: str, ties: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Largest ``measure`` first (NULL last); ties by the ``ties`` keys ascending."""
    return df.orderBy(_desc(measure), *[_asc(t) for t in ties])


def sort_by(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending on every key, NULL first."""
    return df.orderBy(*[_asc(k) for k in keys])


def top_k(df: DataFrame, measure: str, k: int, ties: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The k rows with the largest ``measure``; rows tied at the cut are not all kept."""
    return rank_by(df, measure, ties).limit(k)


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given, else in input order."""
    return (sort_by(df, *order_by) if order_by else df).limit(n)


def top_n_per_group(df: DataFrame, by: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def ranked_top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k numbered 1..k. Only k rows ever reach the numbering step."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def running_total(df: DataFrame, order: list[Column], value: str, total_col: str,
                  before_col: str | None = None, position_col: str | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` along a global order, computed without a single-task window.

    The rows are range-partitioned on the order (adaptive execution merges neighbouring
    ranges when they are small, which keeps partition ids in order) and pinned in the
    shared checkpoint folder;
    each partition's total (one row per partition, a fixed small number) gives the offset at
    which the partition starts, and a per-partition window adds its local running sum.
    ``before_col`` receives the sum of all rows strictly before the row and ``position_col``
    its 1-based position.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = reliable_checkpoint(ranged.withColumn("_part", F.spark_partition_id()))
    offsets = (tagged.groupBy("_part")
               .agg(F.sum(value).alias("_part_sum"), F.count(F.lit(1)).alias("_part_rows")))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select(
        "_part",
        F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_sum_offset"),
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_row_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (tagged.join(F.broadcast(offsets), "_part")
           .withColumn(total_col, F.col("_sum_offset") + F.sum(value).over(upto)))
    if before_col:
        prior = local.rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn(before_col,
                             F.col("_sum_offset") + F.coalesce(F.sum(value).over(prior), F.lit(0)))
    if position_col:
        out = out.withColumn(position_col,
                             (F.col("_row_offset") + F.row_number().over(local)).cast("int"))
    return out.drop("_part", "_sum_offset", "_row_offset")
