"""Row-level reductions: exact dedupe and newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats count once; every other row is kept.

    Planned as a hash aggregate over all columns: the partial aggregate
    collapses copies inside each map task before the shuffle, so even a
    row repeated millions of times costs one shuffled row per task.
    """
    return df.distinct()


def drop_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key`` for tables whose rows equal in ``key`` are exact
    copies of each other (redelivered rows).

    Same result as :func:`distinct_rows` on such tables, but planned as an
    aggregate on the key only, so columns no later step reads are pruned
    from the Parquet scan instead of being read just to compare copies.
    Copies are collapsed map-side before the shuffle.
    """
    return df.dropDuplicates(list(key))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """For each key, the row with the greatest ``order_col``.

    Uses ``max_by`` over a struct so the reduction is a partial + final hash
    aggregate (map-side combine) rather than a window that would pull every
    row of a hot key into one task.  ``tiebreak`` columns break ties on
    ``order_col`` (greatest wins) so the choice is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in (order_col, *tiebreak)])
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def newest_rows_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """All rows of each key that carry that key's greatest ``order_col``."""
    newest = df.groupBy(*keys).agg(F.max(order_col).alias("_newest"))
    return (
        df.join(newest, list(keys), "inner")
        .where(F.col(order_col) == F.col("_newest"))
        .drop("_newest")
    )


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Row number within each key group by ``order`` (1-based, bigint)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))
