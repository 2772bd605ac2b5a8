"""Data-quality checks.

Row checks return the violating rows (or violating values with their row
counts); a check passes when its result is empty.  Table checks return one
small result row per checked object.  Keyed checks aggregate first (map-side
partial aggregation), so a value repeated on a third of the rows costs one
row per task, not one task holding a third of the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_of_literal
from ledgerloom.operators.drill import side_by_side

# Email shape local@domain.tld; Java's \s without the Unicode flag is ASCII
# whitespace, so any surrounding space makes the value invalid.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL, as stored (repeats kept)."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` in two or more rows, with ``row_count``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Value combinations in two or more rows (NULLs group together)."""
    return (
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact comparison)."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys absent from the parent, with row counts.

    The child is reduced to one row per key before the anti join, so the
    join shuffles distinct keys only.
    """
    keys = (
        child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return keys.join(parents, col, "left_anti")


def check_scd2_overlap(
    dim: DataFrame, key: str, start: str = "valid_from_ts", end: str = "valid_to_ts", strict: bool = False
) -> DataFrame:
    """Versions whose end runs past the next version's start.

    An end equal to the next start passes.  By default a NULL end with a
    successor is not reported (``strict=True`` reports it too).
    """
    w = Window.partitionBy(key).orderBy(start)
    nxt = dim.select(key, start, end).withColumn("next_valid_from_ts", F.lead(start).over(w))
    bad = F.col(end).isNotNull() & (F.col(end) > F.col("next_valid_from_ts"))
    if strict:
        bad = bad | (F.col(end).isNull() & F.col("next_valid_from_ts").isNotNull())
    return nxt.where(bad)


def check_regex(df: DataFrame, col: str, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Rows whose non-NULL ``col`` does not match ``pattern`` in full."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).rlike(pattern))


def check_minimum(df: DataFrame, table: str, col: str, bound: float = 0) -> DataFrame:
    """One row: smallest value, rows below ``bound``, and whether it passed."""
    return df.agg(
        F.min(col).alias("min_value"),
        F.count_if(F.col(col) < F.lit(bound)).alias("below_zero_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(col).alias("column_name"),
        "min_value",
        "below_zero_rows",
        F.coalesce(F.col("min_value") >= F.lit(bound), F.lit(False)).alias("passed"),
    )


def check_freshness(
    df: DataFrame, table: str, now: dt.datetime, col: str = "loaded_at", max_age_seconds: int = 172_800
) -> DataFrame:
    """One row: newest ``col``, its age at ``now`` in whole seconds, passed."""
    now_col = as_of_literal(now)
    return df.agg(F.max(col).alias("max_loaded_at")).select(
        F.lit(table).alias("table_name"),
        "max_loaded_at",
        F.floor((F.unix_micros(now_col) - F.unix_micros("max_loaded_at")) / F.lit(1_000_000))
        .cast("bigint")
        .alias("age_seconds"),
    ).withColumn("passed", F.coalesce(F.col("age_seconds") < max_age_seconds, F.lit(False)))


def check_snapshot_history(df: DataFrame, table: str, key: str, ts: str = "loaded_at", min_batches: int = 3) -> DataFrame:
    """One row: distinct batches, most rows of one key, and whether the
    history is deep enough for type-2 dimensions (>= ``min_batches``
    batches and some key with >= 2 rows)."""
    batches = df.agg(F.count_distinct(ts).alias("batch_count"))
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("max_rows_per_key"))
    return side_by_side([batches, per_key]).select(
        F.lit(table).alias("table_name"),
        "batch_count",
        F.coalesce("max_rows_per_key", F.lit(0).cast("bigint")).alias("max_rows_per_key"),
        ((F.col("batch_count") >= min_batches) & (F.coalesce("max_rows_per_key", F.lit(0)) >= 2)).alias(
            "passed"
        ),
    )
