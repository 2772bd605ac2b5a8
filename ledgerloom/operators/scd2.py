"""Type-2 slowly changing dimensions from periodic full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.keys import surrogate_key, timestamp_text


def tracked_values(columns: Sequence[str]):
    """The tracked values as an array of texts, NULL as empty.

    Two snapshots are "the same version" when these are equal, so a NULL
    that becomes an empty string does not start a version.
    """
    return F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def scd2_from_snapshots(
    snapshots: DataFrame,
    key: str,
    tracked: Sequence[str],
    ts: str = "loaded_at",
    surrogate_name: str = "surrogate_key",
) -> DataFrame:
    """Collapse snapshots of each ``key`` into validity intervals.

    A snapshot starts a version when it is the key's first or its tracked
    values differ from the key's previous snapshot (A, B, A is three
    versions).  Adds ``valid_from_ts`` (the starting snapshot's ``ts``),
    ``valid_to_ts`` (the next version's start, NULL for the last),
    ``is_current``, ``version_number`` (bigint from 1) and the surrogate
    ``md5(key | valid_from_ts)``.  Non-tracked columns come from the starting
    snapshot.  A key that vanishes from later snapshots stays current.

    Values are compared after the shuffle, which so carries each of them once.
    Both window passes use the same ``partitionBy(key).orderBy(ts)`` spec,
    so the dimension costs one shuffle; each key holds at most one row per
    snapshot, so no task receives an unbounded group.
    """
    w = Window.partitionBy(key).orderBy(ts)
    cols = [c for c in snapshots.columns if c != ts]
    before = [f"_previous_{c}" for c in tracked]
    compared = snapshots.select(
        "*", F.row_number().over(w).alias("_number"), *[F.lag(c).over(w).alias(b) for c, b in zip(tracked, before)]
    )
    starts = compared.where((F.col("_number") == 1) | (tracked_values(before) != tracked_values(tracked))).select(*cols, ts)
    versions = starts.select(
        *cols,
        F.col(ts).alias("valid_from_ts"),
        F.lead(ts).over(w).alias("valid_to_ts"),
        F.row_number().over(w).cast("bigint").alias("version_number"),
    )
    return versions.select(
        "*",
        F.col("valid_to_ts").isNull().alias("is_current"),
        surrogate_key(F.col(key), timestamp_text("valid_from_ts")).alias(surrogate_name),
    )
