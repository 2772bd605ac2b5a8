"""Loaders, merges and the stream on small loan logs built here."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.sizing import keep, release_kept
from ledgerloom.plans import staging
from ledgerloom.plans.publish import publish_semantic_views, validate_definitions, view_definitions
from ledgerloom.sources import schemas
from ledgerloom.sources.store import VersionedTable
from ledgerloom.streaming.merge import stream_merge

UTC = dt.timezone.utc


def load(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 23, 59, 59)


def loan_rows(spec):
    """Loan change-log rows ``(loan_id, status, load day)``."""
    return [
        (lid, None, 1, 1, Decimal("100.00"), status, dt.date(2023, 12, 1), dt.datetime(2023, 12, 1), load(day))
        for lid, status, day in spec
    ]


def staged(spark, spec):
    df = spark.createDataFrame(loan_rows(spec), schemas.LENDING_LOANS)
    return staging.stage_loan_rows(df, dt.datetime(2024, 2, 1, tzinfo=UTC))


def state(df):
    return sorted((r["loan_id"], r["loan_status"], r["loaded_at"]) for r in df.collect())


LOG = [(1, "active", 1), (2, "active", 1), (1, "closed", 3), (3, "active", 3), (1, "closed", 3), (2, "defaulted", 5)]


def test_stream_merge_restarts_and_file_order(spark, tmp_dir):
    base = f"{tmp_dir}/stream"
    rng = random.Random(11)
    parts = [[r for r in LOG if r[2] == d] for d in (1, 3, 5)]
    # the middle load is split across two files
    parts = [parts[0], parts[1][:1], parts[1][1:], parts[2]]
    order = list(range(len(parts)))
    rng.shuffle(order)
    for i, p in enumerate(order):
        spark.createDataFrame(loan_rows(parts[p]), schemas.LENDING_LOANS).coalesce(1).write.parquet(f"{base}/in/f{i}")

    def stage(batch):
        return staging.stage_loan_rows(batch, dt.datetime(2024, 2, 1, tzinfo=UTC))

    args = (f"{base}/in/*/*.parquet", schemas.LENDING_LOANS, f"{base}/table", f"{base}/ckpt", ["loan_id"])
    first = stream_merge(spark, *args, stage=stage, max_files_per_trigger=1, timeout_seconds=300)
    again = stream_merge(spark, *args, stage=stage, max_files_per_trigger=1, timeout_seconds=300)
    expected = [(1, "closed", load(3)), (2, "defaulted", load(5)), (3, "active", load(3))]
    assert state(first) == state(again) == expected


def customers(spark, spec, day):
    rows = [(cid, None, phone, "X", None, 1, dt.datetime(2023, 1, 1), load(day)) for cid, phone in spec]
    return spark.createDataFrame(rows, schemas.LENDING_CUSTOMERS)


def test_view_definitions_are_validated(spark, tmp_dir):
    validate_definitions(view_definitions())
    for bad in ([], [{"name": "", "sql": "select 1", "type": "view"}], [{"name": "v", "sql": " ", "type": "view"}],
                [{"name": "v", "sql": "select 1", "type": "table"}]):
        with pytest.raises(ValueError):
            validate_definitions(bad)
    mart = spark.createDataFrame([], "branch_id long")
    with pytest.raises(ValueError):
        publish_semantic_views(spark, mart, f"{tmp_dir}/never", definitions=[])
    assert not VersionedTable(spark, f"{tmp_dir}/never").latest_version()


def test_materialize_view_and_table(spark, tmp_dir):
    from ledgerloom.sources.store import materialize

    df = customers(spark, [(1, "a"), (2, "b")], 1)
    assert materialize(df, "staging", "people", "view").count() == 2
    stored = materialize(df, "marts", "people", "table", path=f"{tmp_dir}/people")
    assert stored.count() == 2 and spark.catalog.tableExists("marts.people")
    with pytest.raises(ValueError):
        materialize(df, "nowhere", "people")


def test_models_of_another_folder_leave_the_cache(spark, tmp_dir):
    release_kept(spark)
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    for folder in ("a", "b", "c"):
        release_kept(spark, but=folder)
        keep(spark.range(10).withColumn("folder", F.lit(folder)), folder).count()
        assert spark.sparkContext._jsc.getPersistentRDDs().size() == held + 1
    release_kept(spark)
