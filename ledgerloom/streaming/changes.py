"""Keeping a current-state table from a stream of inserts, updates and deletes.

A change carries its key, when it happened, whether it deletes, and for others the row's
values.  The table keeps the values of each key's latest upsert and, apart from them,
its latest change.  So a deleted row stays with its last values, flagged, and the
result doesn't depend on the order, the batches or the number of times in which
changes arrive.

:func:`changes_between_snapshots` derives the changes of a table of full snapshots.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.keyed import KeyedTable
from ledgerloom.streaming.merge import drain

CHANGED_AT, DELETED = "changed_at", "__deleted"
#: When the stored values were set; the latest change may be a delete after it.
VALUES_AT = "__values_at"


def changes_between_snapshots(snapshots: DataFrame, key: str, ts: str = "loaded_at") -> DataFrame:
    """The changes that lead from each full snapshot to the next.

    A row that is new or differs from the snapshot before gives an upsert, one missing
    from the next snapshot a delete without values, each at the time of the snapshot
    that shows it.  Exact repeats count once and NULLs are equal to each other.
    """
    rows = snapshots.distinct()
    values = [c for c in snapshots.columns if c not in (key, ts)]
    in_order = Window.orderBy(ts)  # a handful of snapshots
    times = rows.select(ts).distinct().select(ts, F.lag(ts).over(in_order).alias("before"), F.lead(ts).over(in_order).alias("after"))
    own = Window.partitionBy(key).orderBy(ts)
    whole = F.struct(*values)
    seen = rows.join(F.broadcast(times), ts).select(
        "*", F.lag(ts).over(own).alias("last"), F.lag(whole).over(own).alias("old"), F.lead(ts).over(own).alias("next")
    )
    upsert = F.struct(F.col(ts).alias(CHANGED_AT), F.lit(False).alias(DELETED), whole.alias("row"))
    delete = F.struct(F.col("after").alias(CHANGED_AT), F.lit(True).alias(DELETED), F.lit(None).cast(snapshots.select(whole).schema[0].dataType).alias("row"))
    changed = F.col("last").isNull() | ~F.col("last").eqNullSafe(F.col("before")) | ~F.col("old").eqNullSafe(whole)
    gone = F.col("after").isNotNull() & ~F.col("next").eqNullSafe(F.col("after"))
    changes = F.array_compact(F.array(F.when(changed, upsert), F.when(gone, delete)))
    return seen.select(key, F.explode(changes).alias("change")).select(key, *[F.col("change.row")[c].alias(c) for c in values], f"change.{CHANGED_AT}", f"change.{DELETED}")


def merge_changes(key: str) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """How changes combine with the stored state of their keys."""

    def combine(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
        values = [c for c in changes.columns if c not in (key, CHANGED_AT, DELETED)]
        known = changes.withColumn(VALUES_AT, F.when(~F.col(DELETED), F.col(CHANGED_AT)))
        rows = known if stored is None else stored.unionByName(known)
        latest = F.max(F.struct(CHANGED_AT, DELETED)).alias("latest")
        merged = rows.groupBy(key).agg(F.max_by(F.struct(*values), VALUES_AT).alias("row"), latest, F.max(VALUES_AT).alias(VALUES_AT))
        return merged.select(key, *[F.col("row")[c].alias(c) for c in values], f"latest.{CHANGED_AT}", f"latest.{DELETED}", VALUES_AT)

    return combine


def apply_changes(stream: DataFrame, table: KeyedTable, checkpoint: str, timeout_seconds: float | None = None) -> DataFrame:
    """Merge a stream of changes into ``table``; one row per key ever seen."""
    return drain(stream, table, merge_changes(table.keys[0]), checkpoint, timeout_seconds=timeout_seconds).drop(VALUES_AT)
