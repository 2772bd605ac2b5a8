"""Rule-based record linkage between two systems.

A rule pairs rows of the two sides that agree exactly on a set of key
columns, within the same partition (for example the same snapshot).  When
several rows on either side share a key value, exactly one pair is made: the
lowest id on the left with the lowest id on the right ("two by two
candidates give one pair, not two").

Instead of joining all m x n candidates and ranking them, each side is first
reduced to its lowest id per key with a hash aggregate (partial aggregation
before the shuffle), then the two reduced sides are equi-joined 1:1.  A key
shared by millions of rows therefore costs one row per map task, never a
quadratic candidate list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_id_pairs(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    keys: Sequence[str],
    partition: Sequence[str] = (),
) -> DataFrame:
    """One pair per ``(partition, keys)`` value present on both sides.

    Rows with a NULL in any key column never match.  Returns
    ``partition + keys + [left_id, right_id]``.
    """
    group = [*partition, *keys]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    left_low = left.where(not_null).groupBy(*group).agg(F.min(left_id).alias(left_id))
    right_low = right.where(not_null).groupBy(*group).agg(F.min(right_id).alias(right_id))
    return left_low.join(right_low, group, "inner").select(*group, left_id, right_id)


def unmatched_rows(
    side: DataFrame, pairs: DataFrame, id_col: str, partition: Sequence[str] = ()
) -> DataFrame:
    """Rows of one side whose ``(partition, id)`` is in no pair."""
    on = [*partition, id_col]
    return side.join(pairs.select(*on), on, "left_anti")
