"""Drill-across: put separately aggregated measures side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drill_across(
    aggregates: Sequence[DataFrame], keys: Sequence[str], zero_fill: dict[str, object]
) -> DataFrame:
    """Align aggregates on the union of their keys.

    Every input holds at most one row per key.  Instead of a distinct key
    union followed by one outer join per aggregate, the inputs are stacked
    (``unionByName`` with missing columns as NULL) and reduced in one hash
    aggregate: ``max`` returns the single non-NULL value each measure has
    per key, keeping its type.  Measures absent for a key become the
    ``zero_fill`` value.  Keys present in no input have no row.
    """
    stacked = aggregates[0]
    for agg in aggregates[1:]:
        stacked = stacked.unionByName(agg, allowMissingColumns=True)
    measures = [c for c in zero_fill]
    reduced = stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in measures])
    dtypes = dict(reduced.dtypes)
    return reduced.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(zero_fill[c]).cast(dtypes[c])).alias(c) for c in measures],
    )


def side_by_side(one_row_frames: Sequence[DataFrame]) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row.

    The frames are stacked (missing columns as NULL) and reduced with one
    global aggregate, so no cross join is planned.
    """
    stacked = one_row_frames[0]
    for f in one_row_frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = [c for f in one_row_frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
