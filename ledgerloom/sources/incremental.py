"""Incremental merge of a change log into a keyed table.

Each run takes the source rows loaded strictly after the target's
high-water mark (its greatest ``loaded_at``; 1970-01-01 when empty), keeps
the newest row per key among them, and replaces the target row of each such
key.  Target rows never vanish.  The first run, or a full refresh, takes
every source row.  Because the mark is strict, replaying a consumed load is
a no-op, and any split of the loads into runs gives the same table.

Only the buckets of a :class:`~ledgerloom.sources.keyed.KeyedTable` that the taken
rows fall into are read and written, so a run costs what its loads bring.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rows import distinct_rows, latest_per_key
from ledgerloom.sources.keyed import KeyedTable

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def high_water_mark(target: DataFrame | None, ts: str = "loaded_at"):
    """Greatest ``ts`` of the target (a one-value aggregate), or the epoch."""
    if target is None:
        return None
    return target.agg(F.max(ts)).first()[0]


def merge_newest(target: DataFrame | None, rows: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Replace target rows by the newest incoming row of each key."""
    newest = latest_per_key(distinct_rows(rows), list(keys), ts)
    if target is None:
        return newest
    kept = target.join(newest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(newest.select(*target.columns))


def incremental_merge(
    table: KeyedTable,
    source: DataFrame,
    ts: str = "loaded_at",
    full_refresh: bool = False,
) -> DataFrame:
    """Run one merge of ``source`` into ``table`` and return its state."""
    target = None if full_refresh else table.read()
    mark = high_water_mark(target, ts)
    batch = source if mark is None else source.where(F.col(ts) > F.lit(mark))
    return table.merge(batch, lambda stored, rows: merge_newest(stored, rows, table.keys, ts), replace=full_refresh)


def merge_newer_than_stored(
    target: DataFrame | None, rows: DataFrame, keys: Sequence[str], ts: str
) -> DataFrame:
    """Per key, keep whichever of the stored row and the newest incoming row
    carries the greater ``ts`` (the stored row on ties).

    Unlike the high-water-mark rule this compares per key, so a load split
    across several micro-batches is merged completely.
    """
    newest = latest_per_key(distinct_rows(rows), list(keys), ts)
    if target is None:
        return newest
    cols = target.columns
    incoming = newest.select(*cols).alias("n")
    stored = target.alias("s")
    on = [F.col(f"s.{k}") == F.col(f"n.{k}") for k in keys]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    joined = stored.join(incoming, cond, "full_outer")
    take_new = F.col(f"s.{keys[0]}").isNull() | (
        F.col(f"n.{keys[0]}").isNotNull() & (F.col(f"n.{ts}") > F.col(f"s.{ts}"))
    )
    return joined.select(
        *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols]
    )
