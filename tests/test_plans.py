"""Physical plans: no nested-loop or cartesian joins in the lookups and the
mart, no Python UDFs anywhere, and scans that read only needed columns."""

from __future__ import annotations

import pytest

from ledgerloom import runs
from ledgerloom.plans import identity
from ledgerloom.plans.publish import publish_models
from ledgerloom.plans.warehouse import Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "customer_identity_crosswalk",
        "fct_loan_disbursement",
        "fct_repayment",
        "fct_policy",
        "fct_claim",
        "mart_branch_monthly_performance",
        "mart_branch_monthly_performance_latest",
    ],
)
def test_no_nested_loop_or_python(spark, data_dir, name):
    plan = plan_text(getattr(runs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = runs.monthly_repayments(spark, f"{data_dir}/sf0.001")
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "lending_repayments.parquet" in line]
    assert scans
    for scan in scans:
        schema = scan[scan.index("ReadSchema:"):]
        assert "loan_id" in schema and "amount" in schema
        assert "loaded_at" not in schema


def test_people_are_read_once_to_match_them(spark, data_dir):
    """The pairs and the unmatched rows share one shuffle of each side's wide rows."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        w = Warehouse(spark, f"{data_dir}/sf0.001", store_shared=True)
        plan = plan_text(identity.resolve_customers(w.stg_lending_customers, w.stg_insurance_policy_holders))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "email" in line and "IsNull(" not in line]
    assert len(scans) == 2


def test_joining_people_needs_no_second_shuffle(spark, data_dir):
    """Removing copies deals people by id and load time, as joins on both need them."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in conf}
    keys = spark.range(3).selectExpr("id AS lending_customer_id", "timestamp_seconds(id) AS loaded_at")
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        people = Warehouse(spark, f"{data_dir}/sf0.001", store_shared=True).stg_lending_customers
        plan = plan_text(people.join(keys, ["lending_customer_id", "loaded_at"]))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert plan.count("Exchange hashpartitioning(") == 2


def test_versions_are_found_without_shuffling_values_twice(spark, data_dir):
    """Tracked values travel as columns only, not once more as an array."""
    w = Warehouse(spark, f"{data_dir}/sf0.001", store_shared=True)
    plan = plan_text(w.customer_versions)
    below = plan[plan.index("Exchange hashpartitioning(master_customer_id"):]
    assert "array(" not in below


def test_stored_models_are_read_by_later_ones(spark, data_dir, tmp_dir):
    w = Warehouse(spark, f"{data_dir}/sf0.001", store_shared=True)
    found = w.store_marts(tmp_dir)
    assert found["mart_branch_monthly_performance"].count() > 0
    assert f"{tmp_dir}/fct_loan_disbursement" in w.monthly_disbursements.inputFiles()[0]


def test_published_models_are_read_by_later_ones(spark, data_dir, tmp_dir):
    w = Warehouse(spark, f"{data_dir}/sf0.001", store_shared=True)
    publish_models(w, tmp_dir)
    for model, source in ((w.fct_policy, "marts/fct_policy"), (w.customer_identity_crosswalk, "intermediate/int_customer_identity_resolution")):
        assert all(f"{tmp_dir}/{source}" in file for file in model.inputFiles())
