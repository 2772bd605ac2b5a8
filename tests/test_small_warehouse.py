"""A hand-sized warehouse whose results were worked out by hand.

Three snapshots (midnight UTC on 2024-01-01, 2024-02-01, 2024-03-01) of three
lending customers and three policy holders, two loans, three repayments, two
policies and two claims.  The people and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.plans import cohorts, persons
from ledgerloom.plans.dimensions import Calendar
from ledgerloom.plans.mart import LATEST
from ledgerloom.plans.metric_request import metric_request
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources import schemas

UTC = dt.timezone.utc
SNAPS = [dt.datetime(2024, m, 1, tzinfo=UTC) for m in (1, 2, 3)]
LOAD = dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC)
OPENED = dt.datetime(2020, 1, 1, tzinfo=UTC)
CAL = Calendar(dt.date(2023, 12, 1), dt.date(2024, 12, 31))


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def landing(spark, scratch):
    folder = f"{scratch}/small-warehouse"
    branches = [(b, f"Branch {b}", f"City {b}", OPENED, s) for s in SNAPS for b in (1, 2)]
    customers = []
    holders = []
    for i, s in enumerate(SNAPS):
        customers += [
            (1, "A", "0800", "Mai Vo", None, 1 if i == 0 else 2, OPENED, s),
            (2, "B", "0700", "Son Do", None, 1, OPENED, s),
            (3, "C", "0900", "An Le", None, 1, OPENED, s),
        ]
        holders += [
            (11, "A", "0800", "Mai Vo", None, OPENED, s),
            (12, "Z", "0600", "Chi Ho", None, OPENED, s),
            (13, None, "0900", "an   le", None, OPENED, s),
        ]
    loans = [
        (100, None, 1, 1, Decimal("1000.00"), "active", dt.date(2023, 12, 15), OPENED, LOAD),
        (101, None, 1, 2, Decimal("2000.00"), "active", dt.date(2024, 3, 10), OPENED, LOAD),
    ]
    repayments = [
        (200, 100, Decimal("100.00"), dt.datetime(2023, 12, 20, tzinfo=UTC), "completed", LOAD),
        (201, 101, Decimal("500.00"), dt.datetime(2024, 3, 20, tzinfo=UTC), "completed", LOAD),
        (202, 101, Decimal("50.00"), dt.datetime(2024, 3, 21, tzinfo=UTC), "failed", LOAD),
    ]
    policies = [
        (300, 11, "BH-300", "motor", Decimal("5.00"), dt.date(2024, 2, 29), dt.date(2024, 3, 1), "active", LOAD),
        (301, 12, "BH-301", "life", Decimal("5.00"), dt.date(2023, 12, 1), dt.date(2024, 1, 31), "active", LOAD),
    ]
    claims = [
        (400, 300, Decimal("10.00"), "denied", dt.datetime(2024, 3, 1, tzinfo=UTC), None, LOAD),
        (401, 301, Decimal("99.00"), "approved", dt.datetime(2024, 1, 5, tzinfo=UTC), None, LOAD),
    ]
    _write(spark, folder, "lending_branches", branches, schemas.LENDING_BRANCHES)
    _write(spark, folder, "lending_customers", customers, schemas.LENDING_CUSTOMERS)
    _write(spark, folder, "insurance_policy_holders", holders, schemas.INSURANCE_POLICY_HOLDERS)
    _write(spark, folder, "lending_loan_applications", [], schemas.LENDING_LOAN_APPLICATIONS)
    _write(spark, folder, "lending_loans", loans, schemas.LENDING_LOANS)
    _write(spark, folder, "lending_repayments", repayments, schemas.LENDING_REPAYMENTS)
    _write(spark, folder, "insurance_policies", policies, schemas.INSURANCE_POLICIES)
    _write(spark, folder, "insurance_claims", claims, schemas.INSURANCE_CLAIMS)
    return folder


def _wh(spark, landing, **kw):
    return Warehouse(spark, landing, as_of=LOAD, calendar=CAL, **kw)


def test_crosswalk_rows_and_master_ids(spark, landing):
    xw = _wh(spark, landing).customer_identity_crosswalk
    per_snapshot = {}
    for r in xw.collect():
        per_snapshot.setdefault(r["loaded_at"], set()).add(
            (r["lending_customer_id"], r["insurance_policy_holder_id"], r["match_method"], r["master_customer_id"])
        )
    expected = {
        (1, 11, "national_id", "38b725eef0f4762d80557b88c11a2199"),
        (3, 13, "phone_and_name", "88f9c6911bed804edb147728a1b4b1c3"),
        (2, None, "unmatched_lending", "af22354981b736f2fba09cb0a5bd96eb"),
        (None, 12, "unmatched_insurance", "a9c1c12156e6555ded2b9b91e490369e"),
    }
    assert len(per_snapshot) == 3
    assert all(rows == expected for rows in per_snapshot.values())


def test_dimensions(spark, landing):
    wh = _wh(spark, landing)
    assert wh.dim_customer.count() == 5
    keys = {
        (r["branch_id"], r["valid_from_ts"]): r["branch_key"] for r in wh.dim_branch.collect()
    }
    assert len(keys) == 2
    assert keys[(1, SNAPS[0].replace(tzinfo=None))] == "1add38f10d92ddac67bd3a452e5a5b4b"


def test_facts_drop_loans_before_first_snapshot(spark, landing):
    wh = _wh(spark, landing)
    assert [r["loan_id"] for r in wh.fct_loan_disbursement.collect()] == [101]
    assert sorted(r["repayment_id"] for r in wh.fct_repayment.collect()) == [201, 202]
    pol = {r["policy_id"]: r["customer_key"] for r in wh.fct_policy.collect()}
    assert pol[301] is None and pol[300] is not None


def _mart(df):
    return {
        (r["branch_id"], r["month_start_date"].strftime("%Y-%m")): (
            float(r["loan_disbursement_amount"]),
            r["number_of_loans"],
            float(r["repayment_amount"]),
            r["active_policy_count"],
            float(r["claim_amount"]),
            r["cross_sell_customer_count"],
        )
        for r in df.collect()
    }


def test_mart_with_all_snapshot_attribution(spark, landing):
    mart = _wh(spark, landing).mart_branch_monthly_performance
    assert _mart(mart) == {
        (1, "2023-12"): (0, 0, 100, 0, 0, 0),
        (1, "2024-02"): (0, 0, 0, 1, 0, 0),
        (1, "2024-03"): (0, 0, 0, 1, 10, 0),
        (2, "2024-02"): (0, 0, 0, 1, 0, 0),
        (2, "2024-03"): (2000, 1, 500, 1, 20, 1),
    }
    sk = {(r["branch_id"], r["month_start_date"].isoformat()): r["branch_month_sk"] for r in mart.collect()}
    assert sk[(1, "2024-03-01")] == "dc9dc34a5f91f5aafc7ef3eccf85111a"


def test_mart_with_latest_attribution(spark, landing):
    mart = _mart(_wh(spark, landing, attribution=LATEST).mart_branch_monthly_performance)
    assert (1, "2024-02") not in mart and (1, "2024-03") not in mart
    assert mart[(2, "2024-03")][4] == 10


def test_people_are_counted_once_across_snapshots(spark, landing):
    wh = _wh(spark, landing)
    latest = persons.customer_360_latest(wh.customer_360)
    branches = {(r["source_system"], r["source_id"]): r["primary_branch_id"] for r in latest.collect()}
    assert len(branches) == 6 and branches[("lending_core", 1)] == 2 and branches[("insurance_core", 12)] is None
    coverage = persons.policy_coverage(wh.stg_insurance_policies, latest, CAL)
    assert sorted(map(tuple, coverage.collect())) == [(2, dt.date(2024, 2, 1), 1, 1), (2, dt.date(2024, 3, 1), 1, 1)]

    people = persons.resolve_persons(wh.customer_identity_crosswalk)
    person = {(r["source_system"], r["source_id"]): r["person_id"] for r in people.collect()}
    assert person[("lending_core", 1)] == person[("insurance_core", 11)] == "38b725eef0f4762d80557b88c11a2199"
    assert len(person) == 6 and len(set(person.values())) == 4
    held = persons.person_portfolio(people, wh.stg_lending_loans, wh.stg_lending_repayments, wh.stg_insurance_policies, wh.stg_insurance_claims)
    portfolio = {r["person_id"]: tuple(r)[1:] for r in held.collect()}
    assert portfolio[person[("lending_core", 1)]] == (True, 2, 3000, 600, 1, 5, 1, 10)
    assert portfolio[person[("insurance_core", 12)]] == (False, 0, 0, 0, 1, 5, 1, 99)
    assert portfolio[person[("lending_core", 2)]] == (False, 0, 0, 0, 0, 0, 0, 0)


def test_prospects_have_a_loan_and_no_cover(spark, landing):
    wh = _wh(spark, landing)
    people = persons.resolve_persons(wh.customer_identity_crosswalk)
    found = lambda day: list(map(tuple, persons.cross_sell_prospects(people, wh.stg_lending_customers, wh.stg_lending_loans, wh.stg_insurance_policies, day).collect()))
    assert found(dt.date(2024, 3, 1)) == []
    assert found(dt.date(2024, 3, 2)) == [("38b725eef0f4762d80557b88c11a2199", 2, 2, 3000, dt.date(2024, 3, 1))]


def test_chains_of_matches_are_one_person(spark):
    rows = [("m3", 1, 11), ("m2", None, 11), ("m1", 2, None), ("m2", 2, None), ("m4", 11, None), ("m2", None, 11)]
    crosswalk = spark.createDataFrame(rows, "master_customer_id string, lending_customer_id long, insurance_policy_holder_id long")
    found = {tuple(r) for r in persons.resolve_persons(crosswalk).collect()}
    assert found == {("lending_core", 1, "m1"), ("lending_core", 2, "m1"), ("insurance_core", 11, "m1"), ("lending_core", 11, "m4")}


def test_cohorts_have_every_age_up_to_the_latest_event(spark, landing):
    wh = _wh(spark, landing)
    curves = cohorts.loan_vintage_curves(wh.stg_lending_loans, wh.stg_lending_repayments)
    december, march = dt.date(2023, 12, 1), dt.date(2024, 3, 1)
    assert sorted(map(tuple, curves.collect())) == [
        (december, 0, 1, 1000, 100, 100, 0.1),
        *[(december, age, 1, 1000, 0, 100, 0.1) for age in (1, 2, 3)],
        (march, 0, 1, 2000, 500, 500, 0.25),
    ]
    triangle = cohorts.claim_development_triangle(wh.stg_insurance_policies, wh.stg_insurance_claims)
    assert sorted(map(tuple, triangle.collect())) == [
        ("life", dt.date(2023, 10, 1), 0, 5, 0, 0, 0.0),
        ("life", dt.date(2023, 10, 1), 1, 5, 1, 99, 19.8),
        ("motor", dt.date(2024, 1, 1), 0, 5, 1, 10, 2.0),
    ]
    none = cohorts.loan_vintage_curves(wh.stg_lending_loans, wh.stg_lending_repayments.where("false"))
    assert sorted((r["cohort_month"], r["months_on_book"], r["repaid_amount"]) for r in none.collect()) == [(december, 0, 0), (march, 0, 0)]


def test_metric_requests(spark, landing):
    wh = _wh(spark, landing)
    totals = [f"fct_total_{x}_amount" for x in ("loan_disbursement", "repayment", "premium", "claim")]
    matched = {"match_method": ["national_id", "phone_and_name"]}
    found = metric_request(wh, totals, ["primary_branch_id"], "quarter", matched)
    assert list(map(tuple, found.collect())) == [(dt.date(2024, 1, 1), 2, 2000, 550, 5, 10)]
    ratio = metric_request(wh, ["fct_repayment_to_disbursement_ratio"], where={"loan_status": ["active"]})
    assert ratio.columns == ["fct_repayment_to_disbursement_ratio"] and ratio.first()[0] == 0.275
    with pytest.raises(ValueError, match="no such metrics"):
        metric_request(wh, ["fct_total_profit"])
    with pytest.raises(ValueError, match="can't be split by product_type"):
        metric_request(wh, totals, ["product_type"])
    with pytest.raises(ValueError, match="can't be split by month"):
        metric_request(wh, ["customer_dimension_rows"], grain="month")
