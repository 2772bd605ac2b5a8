"""Distinct counts that can be rolled up.

Counts of distinct members don't add up: a policy active in three months is one
policy, not three.  Here each group stores the set of its members as bitmaps.  Sets
of any groups can be united and counted exactly, without the rows behind them.

Members are numbered from 1 within a home, the smallest group value they occur with,
so that members which occur together share bitmaps.  A bitmap takes 32,768 of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which the members of a home are numbered, each by one task.
SPLITS = 64

#: Columns that tell the bitmaps of a group apart.
PLACE = ["home", "chunk"]


def number_members(rows: DataFrame, member: str, home: str) -> DataFrame:
    """``member, home, number``: gapless numbers from 1 within each home."""
    found = rows.where(F.col(member).isNotNull()).groupBy(member).agg(F.min(home).alias("home"))
    found = found.withColumn("split", F.pmod(F.xxhash64(member), F.lit(SPLITS)))
    earlier = Window.partitionBy("home").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy("home", "split").agg(F.count("*").alias("n"))
    offsets = sizes.select(F.col("home").alias("h"), F.col("split").alias("s"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("home", "split").orderBy(member)))
    joined = ranked.join(offsets, F.col("home").eqNullSafe(F.col("h")) & (F.col("split") == F.col("s")))
    return joined.select(member, "home", (F.col("rank") + F.col("before")).alias("number"))


def member_sets(rows: DataFrame, groups: Sequence[str], member: str, home: str) -> DataFrame:
    """The members of each group as bitmaps: ``groups, home, chunk, members``.

    A NULL member belongs to no set.
    """
    once = rows.select(*groups, F.col(member).alias("member")).distinct()
    numbered = once.join(number_members(rows.withColumnRenamed(member, "member"), "member", home), "member")
    return numbered.groupBy(*groups, "home", F.bitmap_bucket_number("number").alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members")
    )


def unite(sets: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The sets of coarser ``groups``."""
    return sets.groupBy(*groups, *PLACE).agg(F.bitmap_or_agg("members").alias("members"))
