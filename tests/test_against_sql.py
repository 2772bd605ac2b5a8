"""Every model against its plain SQL statement, on the smallest tables and on
the dirty copy (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom import runs
from ledgerloom.plans import plain_sql
from tests.compare import assert_same, duckdb_over

def _rounded_premium(spark, landing):
    """Days are added up in another order in SQL, so the last digits differ."""
    return runs.earned_premium_monthly(spark, landing).withColumns(
        {"earned_premium": F.round("earned_premium", 2), "loss_ratio": F.round("loss_ratio", 4)}
    )


CASES = {
    "stg_lending_branches": (runs.stg_lending_branches, plain_sql.STG_LENDING_BRANCHES),
    "stg_lending_customers": (runs.stg_lending_customers, plain_sql.STG_LENDING_CUSTOMERS),
    "stg_lending_loan_applications": (runs.stg_lending_loan_applications, plain_sql.STG_LENDING_LOAN_APPLICATIONS),
    "stg_lending_repayments": (runs.stg_lending_repayments, plain_sql.STG_LENDING_REPAYMENTS),
    "stg_insurance_policy_holders": (runs.stg_insurance_policy_holders, plain_sql.STG_INSURANCE_POLICY_HOLDERS),
    "stg_insurance_policies": (runs.stg_insurance_policies, plain_sql.STG_INSURANCE_POLICIES),
    "stg_insurance_claims": (runs.stg_insurance_claims, plain_sql.STG_INSURANCE_CLAIMS),
    "stg_lending_loans": (runs.stg_lending_loans, plain_sql.CURRENT_LOANS),
    "application_funnel_monthly": (runs.application_funnel_monthly, plain_sql.APPLICATION_FUNNEL_MONTHLY),
    "loan_book_monthly": (runs.loan_book_monthly, plain_sql.LOAN_BOOK_MONTHLY),
    "earned_premium_monthly": (_rounded_premium, plain_sql.EARNED_PREMIUM_MONTHLY),
    "check_not_null": (runs.check_not_null, plain_sql.CHECK_NOT_NULL),
    "check_unique": (runs.check_unique, plain_sql.CHECK_UNIQUE),
    "check_unique_combination": (runs.check_unique_combination, plain_sql.CHECK_UNIQUE_COMBINATION),
    "check_accepted_values": (runs.check_accepted_values, plain_sql.CHECK_ACCEPTED_VALUES),
    "check_relationship": (runs.check_relationship, plain_sql.CHECK_RELATIONSHIP),
    "check_freshness": (runs.check_freshness, plain_sql.CHECK_FRESHNESS),
    "check_email_format": (runs.check_email_format, plain_sql.CHECK_EMAIL_FORMAT),
    "check_minimum_amount": (runs.check_minimum_amount, plain_sql.CHECK_MINIMUM_AMOUNT),
    "check_snapshot_history": (runs.check_snapshot_history, plain_sql.CHECK_SNAPSHOT_HISTORY),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_plain_sql(spark, data_dir, folder, name):
    fn, sql = CASES[name]
    landing = f"{data_dir}/{folder}"
    assert_same(fn(spark, landing), duckdb_over(landing), sql, ordered=name.startswith("report_"))
