"""Shards from a consistent-hash ring with bounded loads.

The ring is cut into cells; every shard owns points on it.  A document belongs
to the cell of its id's hash and goes to the shard of the next point clockwise.
A shard takes only as many documents as its capacity allows: what overflows
continues clockwise to the next shard with room.  Loads are therefore bounded
exactly, and a change in the number of shards moves few documents, as most cells
keep their owner.

Only one count per cell reaches the driver.  It decides which stretch of each
cell goes where; the documents then find their shard with one window per cell
and a broadcast of those stretches (at most one per cell and shard).

Ids may be null or repeated; such rows share a cell and are ordered by the
``ties`` columns.  Columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14


def ring(spark, shards: int, points: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of all points, in clockwise order."""
    numbers = spark.range(shards * points).select((F.col("id") % shards).alias("shard"), (F.col("id") / shards).cast("long").alias("point"))
    return sorted((r.cell, r.shard) for r in numbers.select(F.pmod(F.xxhash64("shard", "point"), F.lit(CELLS)).alias("cell"), "shard").collect())


def capacities(total: int, shards: int, headroom: float) -> list[int]:
    """Documents that each shard takes: ``headroom`` above an equal share, or
    exactly equal shares (at most one apart) without headroom."""
    if headroom:
        return [-int(-total * (1 + headroom) // shards)] * shards
    return [total // shards + (s < total % shards) for s in range(shards)]


def deal(counts: dict[int, int], points: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Stretches ``(cell, first, end, shard, first_slot)``.

    All cells first ask the shard at hand; what found no room asks the next
    shard clockwise, and so on.
    """
    room, filled, out = list(room), [0] * len(room), []
    cells = sorted(counts)
    waiting, at = [], 0
    for cell in cells:
        while at < len(points) and points[at][0] < cell:
            at += 1
        waiting.append((cell, 0, at % len(points), frozenset()))
    while waiting:
        overflow = []
        for cell, first, at, asked in waiting:
            shard = points[at][1]
            taken = min(room[shard], counts[cell] - first)
            if taken:
                out.append((cell, first, first + taken, shard, filled[shard]))
                room[shard] -= taken
                filled[shard] += taken
            if first + taken < counts[cell]:
                asked |= {shard}
                while points[at][1] in asked:
                    at = (at + 1) % len(points)
                overflow.append((cell, first + taken, at, asked))
        waiting = overflow
    return out


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", ties: Sequence[str] = (), headroom: float = 0.0, points: int = 128
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a gapless place within the shard)."""
    spark = docs.sparkSession
    cell = F.pmod(F.xxhash64(id_col), F.lit(CELLS))
    counts = {r.cell: r.n for r in docs.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    room = capacities(sum(counts.values()), shards, headroom)
    found = deal(counts, ring(spark, shards, points), room)
    stretches = spark.createDataFrame(found, "at long, first long, end long, shard int, first_slot long")
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    order = Window.partitionBy("cell").orderBy("id", *[f"tie{i}" for i in range(len(ties))])
    keys = [F.col(id_col).alias("id"), *[F.col(c).alias(f"tie{i}") for i, c in enumerate(ties)]]
    ranked = docs.select(F.struct(*own).alias("row"), cell.alias("cell"), *keys).withColumn("rank", F.row_number().over(order) - 1)
    here = (F.col("cell") == F.col("at")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(stretches), here).select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))
