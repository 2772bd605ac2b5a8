"""Point-in-time (as-of) lookup of dimension versions.

For each fact row, pick among dimension rows with the same lookup key and a
start at or before the event time the one with the greatest start.  Stored
end columns are deliberately ignored: the end of each candidate is
recomputed per lookup key as the next start of that key, so the lookup stays
exact even when one source id appears under several dimension keys.

Plan: one window (``lead``) over the dimension per lookup key, then an
equi-join on the key with a range condition ``start <= t < next_start``.
Every fact row matches at most one range, so the join emits one row per
fact and needs no nested-loop join or top-1 aggregate.  Each side is read
once.  Adaptive execution broadcasts ranges that prove small, and splits the
partition of a hot lookup key (one corporate customer with a large share of
the facts) over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next_start(
    dim: DataFrame, key: str, start: str, tiebreak: Sequence[str] = (), next_name: str = "_next_start"
) -> DataFrame:
    """Add the next start of the same lookup key (NULL for the last).

    Rows sharing a start are ordered by ``tiebreak``; the earlier ones get an
    empty range, so the last in that order wins.
    """
    w = Window.partitionBy(key).orderBy(F.col(start), *[F.col(c) for c in tiebreak])
    return dim.withColumn(next_name, F.lead(start).over(w))


def asof_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    event_time: Column,
    dim_start: str,
    take: Sequence[str],
    how: str = "inner",
    tiebreak: Sequence[str] = (),
    prefix: str = "_d_",
) -> DataFrame:
    """Attach ``take`` columns of the version valid at ``event_time``.

    ``how`` is ``inner`` (facts without a version are dropped) or ``left``
    (kept with NULLs).  ``dim_key`` rows with a NULL key never match.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    ranges = with_next_start(
        dim.where(F.col(dim_key).isNotNull()).select(dim_key, dim_start, *take, *[t for t in tiebreak if t not in take]),
        dim_key,
        dim_start,
        tiebreak,
    ).select(
        F.col(dim_key).alias(f"{prefix}key"),
        F.col(dim_start).alias(f"{prefix}start"),
        F.col("_next_start").alias(f"{prefix}next"),
        *[F.col(c).alias(f"{prefix}{c}") for c in take],
    )
    joined = facts.withColumn("_ev", event_time).join(ranges, _range_cond(fact_key, prefix), how)
    return joined.select(*facts.columns, *[F.col(f"{prefix}{c}").alias(c) for c in take])


def _range_cond(fact_key: str, prefix: str) -> Column:
    ev = F.col("_ev")
    return (
        (F.col(fact_key) == F.col(f"{prefix}key"))
        & (F.col(f"{prefix}start") <= ev)
        & (F.col(f"{prefix}next").isNull() | (ev < F.col(f"{prefix}next")))
    )
