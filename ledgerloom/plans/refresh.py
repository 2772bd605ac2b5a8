"""The daily warehouse refresh as one Spark application.

Steps, in order, stopping at the first that fails:

1. ``land``           -- append today's snapshot of each entity table and
                          replace each transactional landing table;
2. ``check_history``  -- the snapshot history must be deep enough for
                          type-2 dimensions;
3. ``build_models``   -- build and store dimensions, facts and the mart;
4. ``run_checks``     -- source tests, mart tests and table-level checks;
5. ``publish_views``  -- publish the serving views and reconcile their totals.

Every check blocks publishing: readers keep the views of the last good run
until the data is mended.  A step that raises an error counts as failed.  The
result is one report row per step: ``step, status, detail``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_as_of
from ledgerloom.operators.quality import check_snapshot_history
from ledgerloom.operators.sizing import release_kept
from ledgerloom.plans import checks
from ledgerloom.plans.publish import publish_semantic_views, reconcile_semantic_totals
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.landing import land_full_refresh, land_snapshot
from ledgerloom.sources.reader import landing_path, read_landing
from ledgerloom.sources.schemas import LANDING_TABLES, SNAPSHOT_TABLES, TRANSACTIONAL_TABLES
from ledgerloom.sources.store import run_concurrently


def refresh_warehouse(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse_root: str,
    as_of: str | dt.datetime | None,
) -> DataFrame:
    """Run the daily refresh from operational ``sources`` (current state of
    each of the eight tables, without ``loaded_at``) into ``warehouse_root``.

    Snapshot history already present under ``<warehouse_root>/landing`` is
    kept; today's batch is appended (or replaced on a rerun).
    """
    instant = parse_as_of(as_of)
    root = warehouse_root.rstrip("/")
    landing_root = f"{root}/landing"
    stored: dict[str, DataFrame] = {}

    def land() -> tuple[bool, str]:
        loads = [
            (lambda t=t: land_snapshot(sources[t], landing_path(landing_root, t), instant))
            for t in SNAPSHOT_TABLES
        ] + [
            (lambda t=t: land_full_refresh(sources[t], landing_path(landing_root, t), instant))
            for t in TRANSACTIONAL_TABLES
        ]
        run_concurrently(loads)
        return True, f"{len(LANDING_TABLES)} tables landed at {instant.isoformat()}"

    def check_history() -> tuple[bool, str]:
        keys = {"lending_customers": "customer_id", "lending_branches": "branch_id"}
        found = [check_snapshot_history(read_landing(spark, landing_root, t), t, key).first() for t, key in keys.items()]
        return all(r["passed"] for r in found), "; ".join(f"{r['table_name']}: {r['batch_count']} batches" for r in found)

    def build_models() -> tuple[bool, str]:
        wh = Warehouse(spark, landing_root, as_of=instant, store_shared=True)
        stored.update(wh.store_marts(f"{root}/marts"))
        release_kept(spark)
        return True, f"{len(stored)} models stored"

    def run_checks() -> tuple[bool, str]:
        landing = {t: read_landing(spark, landing_root, t) for t in LANDING_TABLES}
        tests = checks.run_tests(checks.SOURCE_TESTS, landing).unionByName(checks.run_tests(checks.MART_TESTS, stored))
        totals = [F.count(F.lit(1)).alias("n"), F.count_if(~F.col("passed")).alias("failed")]
        declared, tables = tests.agg(*totals).first(), checks.run_table_checks(landing, instant).agg(*totals).first()
        detail = (
            f"{declared['n']} tests, {declared['failed']} failing; "
            f"{tables['n']} table checks, {tables['failed']} failing"
        )
        return not declared["failed"] + tables["failed"], detail

    def publish_views() -> tuple[bool, str]:
        mart_path = f"{root}/marts/mart_branch_monthly_performance_served"
        publish_semantic_views(spark, stored["mart_branch_monthly_performance"], mart_path).collect()
        reconcile_semantic_totals(spark, spark.read.parquet(mart_path))
        return True, "views published and reconciled"

    report: list[tuple[str, str, str]] = []
    going = True
    for step in (land, check_history, build_models, run_checks, publish_views):
        if not going:
            report.append((step.__name__, "skipped", "an earlier step failed"))
            continue
        try:
            going, detail = step()
        except Exception as error:
            going, detail = False, f"{type(error).__name__}: {error}".splitlines()[0]
        report.append((step.__name__, "passed" if going else "failed", detail))
    return spark.createDataFrame(report, "step string, status string, detail string")
