"""Broadcast only what is proven small; cut lineage on shared storage."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import configured_checkpoint_dir

# Upper bound on rows shipped to every executor by an explicit broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A plain distributed count: each task counts its own rows and only one
    number per task reaches the final step.  (A ``limit`` before the count
    would instead send up to ``max_rows`` rows per task into a single task.)
    The sides checked here are lookup tables, so the scan is cheap next to
    the join it decides.
    """
    return df.count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven bounded.

    Otherwise the join is left to the planner: a sort-merge join, which
    adaptive execution may still turn into a broadcast once it has measured
    the shuffled side, and whose skewed partitions it can split.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


#: Tables cached by :func:`keep`, with the landing folder that they come from.
_kept: list[tuple[str, DataFrame]] = []


def keep(df: DataFrame, folder: str) -> DataFrame:
    """Cache a small input that several steps of a run over ``folder`` read.

    Lazy: the first job that needs it fills the cache, so no extra job is
    spent.  Identical plans share one cache entry; a lost block is
    recomputed from its (short) lineage.
    """
    _kept.append((folder, df))
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def release_kept(spark: SparkSession, but: str | None = None) -> None:
    """Free what :func:`keep` cached for other folders than ``but``.

    Results that still refer to a freed table compute it again when used.
    """
    for entry in [e for e in _kept if e[0] != but]:
        _kept.remove(entry)
        if entry[1].sparkSession is spark:
            entry[1].unpersist()


def reuse(df: DataFrame, label: str = "table") -> DataFrame:
    """Materialise a result that several later stages read.

    With a reliable checkpoint folder (``spark.checkpoint.dir``, normally on
    shared storage) the result is written there once as Parquet and read
    back: the lineage is cut, so a lost executor re-reads the stored table
    instead of replaying the whole upstream plan, and every later use scans
    columnar files with pruning and filter pushdown.  Without one the result
    is persisted (memory, spilling to disk) so it is computed once per run.
    """
    spark = df.sparkSession
    folder = configured_checkpoint_dir(spark)
    if folder:
        path = f"{folder.rstrip('/')}/ledgerloom-{label}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
