"""Exact and approximate quantiles per group.

The exact method never gathers a group in one task. Rows are first counted per
(group, value) with a map-side partial aggregate, so a group contributes one row per
*distinct* value. A distributed running count along (group, value) - range partitions
plus per-partition offsets - then gives every distinct value its rank interval within its
group, so even a group holding most of the data is spread over many tasks. The two
values around each requested position are picked by a grouped aggregate and
interpolated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.joins import join_lookup
from rillet.operators.ordering import running_total


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: dict[str, float],
                    count_col: str | None = None) -> DataFrame:
    """Linear-interpolation quantiles: for n sorted values x0..x(n-1), the p-quantile is the
    value at position p*(n-1), interpolated between neighbours. NULL values are ignored;
    groups without values are absent; NULL group keys form their own group."""
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt")))
    order = [F.col(c).asc_nulls_first() for c in by] + [F.col(value).asc()]
    ranked = running_total(counts, order, "_cnt", "_end", before_col="_start")
    groups = ranked.groupBy(*by).agg(F.min("_start").alias("_g0"), F.sum("_cnt").alias("_n"))
    located = join_lookup(ranked, groups, by, null_safe=True)
    start = F.col("_start") - F.col("_g0")  # first 0-based position of this value in its group
    end = F.col("_end") - F.col("_g0")

    def value_at(pos: Column) -> Column:
        return F.max(F.when((start <= pos) & (pos < end), F.col(value)))

    aggs = [F.first("_n").alias("_n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        aggs += [value_at(F.floor(pos)).alias(f"_{name}_lo"),
                 value_at(F.ceil(pos)).alias(f"_{name}_hi")]
    picked = located.groupBy(*by).agg(*aggs)
    cols = [*by]
    for name, p in probs.items():
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        pos = F.lit(p) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        cols.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    if count_col:
        cols.append(F.col("_n").cast("long").alias(count_col))
    return picked.select(*cols)


def approx_quantiles(df: DataFrame, by: list[str], value: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile summaries (``percentile_approx``): bounded memory per group,
    merged map-side; the rank error is at most n / ``accuracy``. Each result is one of the
    group's values."""
    names, ps = list(probs), list(probs.values())
    q = F.percentile_approx(F.col(value), ps, accuracy).alias("_q")
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(q)
    return out.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
