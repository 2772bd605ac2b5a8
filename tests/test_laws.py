"""Laws the models must satisfy on any input, checked on the smallest tables
and on the dirty copy."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom import runs
from ledgerloom.plans import persons, reach
from ledgerloom.plans.identity import MATCH_METHODS
from ledgerloom.plans.mart import LATEST
from ledgerloom.plans.metric_request import metric_request
from ledgerloom.plans.monitoring import monitor_landing_loads
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.session import use_utc
from ledgerloom.sources.schemas import LANDING_TABLES

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def wh(request, spark, data_dir):
    return Warehouse(use_utc(spark), f"{data_dir}/{request.param}")


def test_each_staged_row_is_in_one_crosswalk_row(wh):
    xw = wh.customer_identity_crosswalk
    for side, id_col, staged in (
        ("lending_customer_id", "lending_customer_id", wh.stg_lending_customers),
        ("insurance_policy_holder_id", "policy_holder_id", wh.stg_insurance_policy_holders),
    ):
        in_xw = xw.where(F.col(side).isNotNull()).groupBy(side, "loaded_at").count()
        assert in_xw.where("count > 1").count() == 0
        assert in_xw.count() == staged.select(id_col, "loaded_at").distinct().count()
    assert {r[0] for r in xw.select("match_method").distinct().collect()} <= set(MATCH_METHODS)
    assert xw.groupBy("master_customer_id", "loaded_at").count().where("count > 1").count() == 0
    assert wh.customer_360.count() == xw.count()


def test_scd2_windows_are_contiguous_with_one_current_row(wh):
    for dim, key in ((wh.dim_branch, "branch_id"), (wh.dim_customer, "master_customer_id")):
        w = Window.partitionBy(key).orderBy("valid_from_ts")
        nxt = dim.select(key, "valid_from_ts", "valid_to_ts", "is_current", "version_number",
                         F.lead("valid_from_ts").over(w).alias("nxt"), F.row_number().over(w).alias("rn"))
        assert nxt.where(~F.col("valid_to_ts").eqNullSafe(F.col("nxt"))).count() == 0
        assert nxt.where(F.col("version_number") != F.col("rn")).count() == 0
        assert dim.groupBy(key).agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0


def test_left_lookups_keep_every_fact(wh):
    cal = wh.calendar
    pols = wh.stg_insurance_policies.where(
        cal.contains(F.col("coverage_start_date")) & cal.contains(F.col("coverage_end_date"))
    )
    assert wh.fct_policy.count() == pols.count()
    claims = wh.stg_insurance_claims.join(wh.stg_insurance_policies.select("policy_id"), "policy_id", "left_semi")
    assert wh.fct_claim.count() == claims.where(cal.contains(F.to_date("filed_at"))).count()


def test_latest_attribution_counts_each_claim_once(spark, data_dir):
    wh = Warehouse(use_utc(spark), f"{data_dir}/sf0.001", attribution=LATEST)
    c360 = wh.customer_360.where(F.col("insurance_policy_holder_id").isNotNull())
    newest = c360.groupBy("insurance_policy_holder_id").agg(F.max("loaded_at").alias("loaded_at"))
    with_branch = (
        c360.join(newest, ["insurance_policy_holder_id", "loaded_at"])
        .where(F.col("primary_branch_id").isNotNull())
        .select(F.col("insurance_policy_holder_id").alias("policy_holder_id"))
        .distinct()
    )
    claims = wh.stg_insurance_claims.join(wh.stg_insurance_policies.select("policy_id", "policy_holder_id"), "policy_id")
    expected = claims.join(with_branch, "policy_holder_id", "left_semi").agg(F.sum("claim_amount")).first()[0]
    got = wh.mart_branch_monthly_performance.agg(F.sum("claim_amount")).first()[0]
    assert got == expected


def test_cross_system_customers_are_matched(spark, data_dir):
    from ledgerloom import runs

    methods = {r[0] for r in runs.cross_system_customers(spark, f"{data_dir}/sf0.001").select("match_method").distinct().collect()}
    assert methods <= {"national_id", "phone_and_name"}


def test_stored_shared_models_give_the_same_results(spark, data_dir):
    landing = f"{data_dir}/sf0.001"
    cached = Warehouse(use_utc(spark), landing)
    stored = Warehouse(use_utc(spark), landing, store_shared=True)
    for name in ("dim_customer", "mart_branch_monthly_performance"):
        a = sorted(map(tuple, getattr(cached, name).collect()))
        b = sorted(map(tuple, getattr(stored, name).collect()))
        assert a == b


def test_people_cohorts_and_requests_lose_nothing(spark, wh):
    root = wh.landing_root
    latest = {(r["branch_id"], r["month_start_date"]): r["active_policy_count"] for r in runs.mart_branch_monthly_performance_latest(spark, root).collect()}
    coverage = runs.policy_coverage_monthly(spark, root).collect()
    assert {k: n for k, n in latest.items() if n} == {(r["branch_id"], r["month_start_date"]): r["active_policy_count"] for r in coverage}
    assert all(1 <= r["covered_customer_count"] <= r["active_policy_count"] for r in coverage)

    ids = wh.stg_lending_customers.select("lending_customer_id").distinct().count() + wh.stg_insurance_policy_holders.select("policy_holder_id").distinct().count()
    people = runs.resolve_persons(spark, root).collect()
    assert len(people) == len({(r["source_system"], r["source_id"]) for r in people}) == runs.customer_360_latest(spark, root).count() == ids

    repaid = wh.stg_lending_repayments.where("repayment_status = 'completed'").join(wh.stg_lending_loans, "loan_id", "left_semi").agg(F.sum("amount")).first()[0]
    assert runs.loan_vintage_curves(spark, root).agg(F.sum("repaid_amount")).first()[0] == repaid
    assert runs.person_portfolio(spark, root).agg(F.sum("repaid_amount")).first()[0] == repaid

    everything = runs.fact_metrics(spark, root)
    split = metric_request(wh, everything.columns, ["primary_branch_id", "match_method"], "month")
    assert tuple(split.agg(*[F.sum(c) for c in everything.columns]).first()) == tuple(everything.first())


def test_publishing_models_again_gives_the_same_report(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first, second = ({tuple(r) for r in runs.build_models(spark, root).collect()} for _ in range(2))
    assert first == second and len(first) == 20
    assert ("marts", "dim_date", "table", 1601) in first


def test_fact_metrics_by_attributes_of_days(spark, data_dir):
    wh = Warehouse(use_utc(spark), f"{data_dir}/sf0.001")
    metrics = ["fct_total_repayment_amount", "fct_total_claim_amount"]
    found = {r.is_weekend: (r[1], r[2]) for r in metric_request(wh, metrics, ["is_weekend"]).collect()}
    for k, (fact, day, amount) in enumerate((("fct_repayment", "paid_at", "repayment_amount"), ("fct_claim", "filed_at", "claim_amount"))):
        rows = getattr(wh, fact).groupBy((F.weekday(day) > 4).alias("off")).agg(F.sum(amount)).collect()
        assert {off: total for off, total in rows} == {off: totals[k] for off, totals in found.items()}
    by_day = metric_request(wh, metrics, ["month_number"], "day", {"is_weekend": [True]})
    assert by_day.where(F.weekday("date_day") < 5).isEmpty() and not by_day.isEmpty()


def test_published_models_can_be_read_by_other_sessions(spark, data_dir):
    runs.build_models(spark, f"{data_dir}/sf0.001").collect()
    other = spark.newSession()
    for name in ("staging.stg_lending_branches", "intermediate.int_customer_360", "marts.dim_branch"):
        assert not other.table(name).isEmpty()


def test_sets_count_policies_and_people_like_the_rows_behind_them(wh):
    covered = persons.covered_people(wh.stg_insurance_policies, persons.customer_360_latest(wh.customer_360), wh.calendar)
    found = reach.distinct_reach(reach.reach_sets(covered), wh.dim_branch).collect()
    rows = covered.join(wh.dim_branch.where("is_current").select("branch_id", "city"), "branch_id", "left").collect()
    expected: dict[tuple, tuple[set, set]] = {}
    for r in rows:
        month = r["month_start_date"]
        starts = {"month": month, "quarter": month.replace(month=(month.month - 1) // 3 * 3 + 1), "year": month.replace(month=1)}
        for period, start in starts.items():
            for group in ((period, start, False, r["city"]), (period, start, True, None)):
                policies, people = expected.setdefault(group, (set(), set()))
                policies.add(r["policy_id"])
                people.add(r["master_customer_id"])
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == {k: (len(a), len(b)) for k, (a, b) in expected.items()}
    assert len(found) == len(expected)


def test_loads_add_up_to_the_stored_rows(wh):
    tables = {t: wh.landing(t) for t in LANDING_TABLES}
    found = monitor_landing_loads(tables)
    totals = {r[0]: r[1] for r in found.groupBy("table_name").agg(F.sum("row_count")).collect()}
    assert totals == {t: rows.count() for t, rows in tables.items()}
    first = found.groupBy("table_name").agg(F.min_by("row_count_dropped", "load_date")).collect()
    assert not any(r[1] for r in first)
