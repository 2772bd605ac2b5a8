"""Streams give the same tables in any order, split, repetition or restart."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from ledgerloom.streaming import changes
from ledgerloom.streaming.merge import read_files


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


SNAPSHOTS = [
    (1, "a", None, day(1)), (1, "a", None, day(1)), (1, "b", None, day(2)), (1, "b", None, day(3)),
    (2, None, "x", day(1)), (2, None, "x", day(2)),
    (3, "c", "y", day(1)), (3, "c", "y", day(3)),
    (4, "d", "z", day(3)),
]


@pytest.fixture(scope="module")
def snapshots(spark):
    return spark.createDataFrame(SNAPSHOTS, "id long, name string, city string, loaded_at timestamp")


def test_changes_between_snapshots(snapshots):
    found = {tuple(r) for r in changes.changes_between_snapshots(snapshots, "id").collect()}
    assert found == {
        (1, "a", None, day(1), False), (1, "b", None, day(2), False),
        (2, None, "x", day(1), False), (2, None, None, day(3), True),
        (3, "c", "y", day(1), False), (3, None, None, day(2), True), (3, "c", "y", day(3), False),
        (4, "d", "z", day(3), False),
    }


def drained(spark, rows, folder, apply):
    """Deliver rows in three restarts, shuffled, with some of them twice."""
    chance, shuffled = random.Random(3), rows.collect()
    chance.shuffle(shuffled)
    for k in range(3):
        part = shuffled[k::3] + chance.sample(shuffled, len(shuffled) // 3)
        spark.createDataFrame(part, rows.schema).repartition(2).write.parquet(f"{folder}/in/{k}")
        stream = read_files(spark, f"{folder}/in/*/*.parquet", rows.schema, max_files_per_trigger=1)
        state = apply(stream, f"{folder}/checkpoint")
    return state
