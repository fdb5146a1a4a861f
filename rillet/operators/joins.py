"""Joins with lookup tables, whose stored size decides whether they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillet.session import reliable_checkpoint


def join_lookup(big: DataFrame, lookup: DataFrame, on: list[str] | str, how: str = "inner",
                null_safe: bool = False) -> DataFrame:
    """Join a (usually aggregated) lookup table to a large one.

    The lookup is first written to the shared checkpoint folder, which pins its result and
    tells Spark its size in bytes. Within ``spark.sql.autoBroadcastJoinThreshold`` Spark
    broadcasts it, so the large side is never shuffled; beyond it both sides are shuffled on
    the join keys.
    With ``null_safe`` the keys match when both are NULL (the lookup's key columns are then
    dropped from the result).
    """
    pinned = reliable_checkpoint(lookup)
    if not null_safe:
        return big.join(pinned, on=on, how=how)
    keys = [on] if isinstance(on, str) else list(on)
    renamed = pinned.withColumnsRenamed({k: f"_lookup_{k}" for k in keys})
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"_lookup_{k}"])
        cond = c if cond is None else cond & c
    return big.join(renamed, cond, how).drop(*[f"_lookup_{k}" for k in keys])
