"""Named jobs: each reads a landing folder and returns one result.

Every function takes ``(spark, landing_dir)``: ``landing_dir`` holds the
eight landing tables as ``<table>.parquet``.  Results are DataFrames over
the whole tables; the caller decides whether to collect, write or explain
them.  The mart and the suites that test it store tables first.  The warehouse clock defaults to 2024-12-31 23:59:59 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import DEFAULT_AS_OF
from ledgerloom.operators import quality
from ledgerloom.plans import applications, checks, cohorts, drilldown, identity, persons, reach, restatements, review, semantic, staging
from ledgerloom.plans.contract_versions import compare_contracts, contract_kept_by
from ledgerloom.plans.loan_book import loan_book_monthly as book_of_loans
from ledgerloom.plans.mart import KEYS, LATEST
from ledgerloom.plans.metric_request import metric_request
from ledgerloom.plans.monitoring import monitor_landing_loads as watch_loads
from ledgerloom.plans.premium import earned_premium_monthly as premium_by_month
from ledgerloom.plans.publish import publish_models, publish_semantic_views, reconcile_semantic_totals
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.keyed import KeyedTable
from ledgerloom.sources.landing import BATCH_COLUMN
from ledgerloom.sources.reader import read_table
from ledgerloom.sources.schemas import LANDING_TABLES
from ledgerloom.session import use_utc
from ledgerloom.sources.store import scratch_root, store_tables, stored, table_names

DEFAULT_REPORT_MONTH = dt.date(2024, 6, 1)


def _wh(spark: SparkSession, landing_dir: str, **kw) -> Warehouse:
    return Warehouse(use_utc(spark), landing_dir, store_shared=True, **kw)


# staging ----------------------------------------------------------------------
def stg_lending_branches(spark, landing_dir):
    return _wh(spark, landing_dir).stg_lending_branches


def stg_lending_customers(spark, landing_dir):
    return _wh(spark, landing_dir).stg_lending_customers


def stg_lending_loan_applications(spark, landing_dir):
    return _wh(spark, landing_dir).stg_lending_loan_applications


def stg_lending_loans(spark, landing_dir):
    return _wh(spark, landing_dir).stg_lending_loans


def stg_lending_repayments(spark, landing_dir):
    return _wh(spark, landing_dir).stg_lending_repayments


def stg_insurance_policy_holders(spark, landing_dir):
    return _wh(spark, landing_dir).stg_insurance_policy_holders


def stg_insurance_policies(spark, landing_dir):
    return _wh(spark, landing_dir).stg_insurance_policies


def stg_insurance_claims(spark, landing_dir):
    return _wh(spark, landing_dir).stg_insurance_claims


def application_funnel_monthly(spark, landing_dir):
    w = _wh(spark, landing_dir)
    return applications.application_funnel_monthly(w.stg_lending_loan_applications, w.stg_lending_loans)


# identity ---------------------------------------------------------------------
def match_national_id(spark, landing_dir):
    return _wh(spark, landing_dir).match_national_id


def match_phone_name(spark, landing_dir):
    return _wh(spark, landing_dir).match_phone_name


def customer_identity_crosswalk(spark, landing_dir):
    return _wh(spark, landing_dir).customer_identity_crosswalk


def customer_360(spark, landing_dir):
    return _wh(spark, landing_dir).customer_360


def match_method_summary(spark, landing_dir):
    return identity.match_method_summary(_wh(spark, landing_dir).customer_identity_crosswalk)


def identity_review_candidates(spark, landing_dir):
    return review.identity_review_candidates(_wh(spark, landing_dir).customer_identity_crosswalk)


def cross_system_customers(spark, landing_dir):
    dim = _wh(spark, landing_dir).dim_customer
    return dim.where(
        F.col("lending_customer_id").isNotNull() & F.col("insurance_policy_holder_id").isNotNull()
    ).select("customer_key", "lending_customer_id", "insurance_policy_holder_id", "match_method")


# people and cohorts -----------------------------------------------------------
def customer_360_latest(spark, landing_dir):
    return persons.customer_360_latest(_wh(spark, landing_dir).customer_360)


def policy_coverage_monthly(spark, landing_dir):
    w = _wh(spark, landing_dir)
    return persons.policy_coverage(w.stg_insurance_policies, persons.customer_360_latest(w.customer_360), w.calendar)


def _persons(w):
    """Persons read the crosswalk once, so customer 360 is not stored for them."""
    return persons.resolve_persons(identity.crosswalk_of(w.resolved_customers))


def resolve_persons(spark, landing_dir):
    return _persons(_wh(spark, landing_dir))


def person_portfolio(spark, landing_dir):
    w = _wh(spark, landing_dir)
    people = _persons(w)
    return persons.person_portfolio(people, w.stg_lending_loans, w.stg_lending_repayments, w.stg_insurance_policies, w.stg_insurance_claims)


def distinct_policy_reach(spark, landing_dir):
    """Store the sets of covered policies and people, and count them per period."""
    w = _wh(spark, landing_dir)
    covered = persons.covered_people(w.stg_insurance_policies, persons.customer_360_latest(w.customer_360), w.calendar)
    return reach.distinct_reach(stored(reach.reach_sets(covered), "policy-reach"), w.dim_branch)


def cross_sell_prospects(spark, landing_dir, as_of=DEFAULT_AS_OF):
    w = _wh(spark, landing_dir, as_of=as_of)
    people = _persons(w)
    return persons.cross_sell_prospects(people, w.stg_lending_customers, w.stg_lending_loans, w.stg_insurance_policies, w.as_of.date())


def loan_book_monthly(spark, landing_dir, as_of=DEFAULT_AS_OF):
    w = _wh(spark, landing_dir, as_of=as_of)
    return book_of_loans(staging.stage_loan_rows(w.landing("lending_loans"), w.as_of), w.stg_lending_repayments, w.as_of.date())


def earned_premium_monthly(spark, landing_dir):
    w = _wh(spark, landing_dir)
    return premium_by_month(w.stg_insurance_policies, w.stg_insurance_claims)


def loan_vintage_curves(spark, landing_dir):
    w = _wh(spark, landing_dir)
    return cohorts.loan_vintage_curves(w.stg_lending_loans, w.stg_lending_repayments)


def claim_development_triangle(spark, landing_dir):
    w = _wh(spark, landing_dir)
    return cohorts.claim_development_triangle(w.stg_insurance_policies, w.stg_insurance_claims)


# dimensions and facts -------------------------------------------------------
def dim_date(spark, landing_dir):
    return _wh(spark, landing_dir).dim_date


def dim_branch(spark, landing_dir):
    return _wh(spark, landing_dir).dim_branch


def dim_customer(spark, landing_dir):
    return _wh(spark, landing_dir).dim_customer


def fct_loan_disbursement(spark, landing_dir):
    return _wh(spark, landing_dir).fct_loan_disbursement


def fct_repayment(spark, landing_dir):
    return _wh(spark, landing_dir).fct_repayment


def fct_policy(spark, landing_dir):
    return _wh(spark, landing_dir).fct_policy


def fct_claim(spark, landing_dir):
    return _wh(spark, landing_dir).fct_claim


def int_daily_loan_cashflow(spark, landing_dir):
    return _wh(spark, landing_dir).int_daily_loan_cashflow


def int_policy_claim_summary(spark, landing_dir):
    return _wh(spark, landing_dir).int_policy_claim_summary


# mart -------------------------------------------------------------------------
def monthly_disbursements(spark, landing_dir):
    return _wh(spark, landing_dir).monthly_disbursements


def monthly_repayments(spark, landing_dir):
    return _wh(spark, landing_dir).monthly_repayments


def monthly_active_policies(spark, landing_dir):
    return _wh(spark, landing_dir).monthly_active_policies


def monthly_claims(spark, landing_dir):
    return _wh(spark, landing_dir).monthly_claims


def monthly_cross_sell(spark, landing_dir):
    return _wh(spark, landing_dir).monthly_cross_sell


def mart_branch_monthly_performance(spark, landing_dir):
    """Store the mart as a table and return the stored rows."""
    name = "mart_branch_monthly_performance"
    mart = _wh(spark, landing_dir).mart_branch_monthly_performance
    return store_tables(spark, {name: mart}, scratch_root(spark, "marts"))[name]


def mart_branch_monthly_performance_latest(spark, landing_dir):
    return _wh(spark, landing_dir, attribution=LATEST).mart_branch_monthly_performance


def mart_restatements(spark, landing_dir):
    """Keep a stored mart up to date quarter by quarter; return what each changed."""
    changes = stored(restatements.mart_restatements(_wh(spark, landing_dir)), "mart-changes")
    mart = KeyedTable(spark, scratch_root(spark, "kept-mart"), KEYS, buckets=16)
    for row in changes.select("load_quarter").distinct().orderBy("load_quarter").collect():
        restatements.add_changes(mart, changes.where(F.col("load_quarter") == row[0]))
    return changes


# metrics and views ------------------------------------------------------------
def mart_measure_drilldown(spark, landing_dir):
    return drilldown.mart_measure_drilldown(_wh(spark, landing_dir))


def mart_simple_metrics(spark, landing_dir):
    return semantic.mart_simple_metrics(_wh(spark, landing_dir).mart_branch_monthly_performance)


def mart_derived_metrics(spark, landing_dir):
    return semantic.mart_derived_metrics(_wh(spark, landing_dir).mart_branch_monthly_performance)


def dimension_row_metrics(spark, landing_dir):
    w = _wh(spark, landing_dir)
    return semantic.dimension_row_metrics(w.dim_date, w.dim_branch, w.dim_customer)


def fact_metrics(spark, landing_dir):
    w = _wh(spark, landing_dir)
    return semantic.fact_metrics(w.fct_loan_disbursement, w.fct_repayment, w.fct_policy, w.fct_claim)


def cross_fact_ratio(spark, landing_dir):
    w = _wh(spark, landing_dir)
    return semantic.cross_fact_ratio(w.fct_repayment, w.fct_loan_disbursement)


def metrics_by_entity(spark, landing_dir):
    """Claims by the product of their policy and their customer's match method."""
    return metric_request(_wh(spark, landing_dir), ["fct_total_claim_amount", "claim_count"], by=["product_type", "match_method"])


def metrics_of_matched_customers(spark, landing_dir):
    """Totals of the four facts per quarter and primary branch, for customers
    known to both systems."""
    totals = [f"fct_total_{x}_amount" for x in ("loan_disbursement", "repayment", "premium", "claim")]
    matched = {"match_method": ["national_id", "phone_and_name"]}
    return metric_request(_wh(spark, landing_dir), totals, by=["primary_branch_id"], grain="quarter", where=matched)


def customer_base_by_branch(spark, landing_dir):
    """Current customer versions per primary branch and match method."""
    groups = ["primary_branch_id", "match_method"]
    return metric_request(_wh(spark, landing_dir), ["customer_dimension_rows"], by=groups, where={"is_current": [True]})


def regional_quarterly_performance(spark, landing_dir):
    w = _wh(spark, landing_dir)
    return semantic.regional_quarterly_performance(w.mart_branch_monthly_performance, w.dim_branch)


def metrics_by_time(spark, landing_dir):
    w = _wh(spark, landing_dir)
    return semantic.metrics_by_time(w.fct_loan_disbursement, w.fct_repayment, "month")


def branch_monthly_kpi_base(spark, landing_dir):
    return semantic.branch_monthly_kpi_base(_wh(spark, landing_dir).mart_branch_monthly_performance)


def executive_monthly_trend(spark, landing_dir):
    return semantic.executive_monthly_trend(_wh(spark, landing_dir).mart_branch_monthly_performance)


def branch_risk_watchlist(spark, landing_dir):
    return semantic.branch_risk_watchlist(_wh(spark, landing_dir).mart_branch_monthly_performance)


def report_monthly_trend(spark, landing_dir):
    return semantic.report_monthly_trend(executive_monthly_trend(spark, landing_dir))


def report_branch_ranking(spark, landing_dir, report_month: dt.date = DEFAULT_REPORT_MONTH):
    return semantic.report_branch_ranking(branch_monthly_kpi_base(spark, landing_dir), report_month)


def report_risk_top_k(spark, landing_dir, k: int = 30):
    return semantic.report_risk_top_k(branch_risk_watchlist(spark, landing_dir), k)


def report_mart_preview(spark, landing_dir, k: int = 20):
    return semantic.report_mart_preview(mart_branch_monthly_performance(spark, landing_dir), k)


def build_models(spark, landing_dir, as_of=DEFAULT_AS_OF):
    """Publish all models in their layers and count the rows of each."""
    return publish_models(_wh(spark, landing_dir, as_of=as_of), scratch_root(spark, "models"))


def publish_views(spark, landing_dir):
    """Store the mart, publish the three serving views over it, and report
    each view's row count."""
    mart = _wh(spark, landing_dir).mart_branch_monthly_performance
    return publish_semantic_views(spark, mart, scratch_root(spark, "mart"))


def reconcile_totals(spark, landing_dir):
    """Publish the views over a stored mart and reconcile their totals."""
    mart = _wh(spark, landing_dir).mart_branch_monthly_performance
    root = scratch_root(spark, "mart")
    publish_semantic_views(spark, mart, root).collect()
    return reconcile_semantic_totals(spark, spark.read.parquet(root))


# checks -----------------------------------------------------------------------
def _landing(spark, landing_dir, table):
    return _wh(spark, landing_dir).landing(table)


def check_not_null(spark, landing_dir, table="lending_branches", column="city"):
    return quality.check_not_null(_landing(spark, landing_dir, table), column)


def check_unique(spark, landing_dir, table="lending_repayments", column="repayment_id"):
    return quality.check_unique(_landing(spark, landing_dir, table), column)


def check_unique_combination(spark, landing_dir, table="lending_customers", columns=("customer_id", "loaded_at")):
    return quality.check_unique_combination(_landing(spark, landing_dir, table), list(columns))


def check_accepted_values(
    spark, landing_dir, table="lending_repayments", column="status", values=("completed", "failed")
):
    return quality.check_accepted_values(_landing(spark, landing_dir, table), column, values)


def check_relationship(
    spark, landing_dir, child="lending_repayments", column="loan_id", parent="lending_loans", field="loan_id"
):
    return quality.check_relationship(
        _landing(spark, landing_dir, child), column, _landing(spark, landing_dir, parent), field
    )


def check_scd2_overlap(spark, landing_dir):
    return quality.check_scd2_overlap(_wh(spark, landing_dir).dim_customer, "master_customer_id")


def check_freshness(spark, landing_dir, now: dt.datetime = DEFAULT_AS_OF):
    parts = [
        quality.check_freshness(_landing(spark, landing_dir, t), t, now) for t in LANDING_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_email_format(spark, landing_dir):
    c = quality.check_regex(_landing(spark, landing_dir, "lending_customers"), "email").select(
        F.lit("lending_customers").alias("table_name"),
        F.col("customer_id").alias("id"),
        "loaded_at",
        "email",
    )
    h = quality.check_regex(_landing(spark, landing_dir, "insurance_policy_holders"), "email").select(
        F.lit("insurance_policy_holders").alias("table_name"),
        F.col("policy_holder_id").alias("id"),
        "loaded_at",
        "email",
    )
    return c.unionByName(h)


MONEY_COLUMNS = (
    ("lending_loan_applications", "amount_requested"),
    ("lending_loans", "principal_amount"),
    ("lending_repayments", "amount"),
    ("insurance_policies", "premium_amount"),
    ("insurance_claims", "claim_amount"),
)


def check_minimum_amount(spark, landing_dir):
    parts = [quality.check_minimum(_landing(spark, landing_dir, t), t, c) for t, c in MONEY_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_snapshot_history(spark, landing_dir):
    c = quality.check_snapshot_history(_landing(spark, landing_dir, "lending_customers"), "lending_customers", "customer_id")
    b = quality.check_snapshot_history(_landing(spark, landing_dir, "lending_branches"), "lending_branches", "branch_id")
    return c.unionByName(b)


def _landing_tables(spark, landing_dir):
    w = _wh(spark, landing_dir)
    return {t: w.landing(t) for t in LANDING_TABLES}


def run_source_tests(spark, landing_dir):
    return checks.run_tests(checks.SOURCE_TESTS, _landing_tables(spark, landing_dir))


def run_mart_tests(spark, landing_dir):
    """Build and store dimensions, facts and the mart, then test the stored
    tables (tests read tables, not plans)."""
    stored_models = _wh(spark, landing_dir).store_marts(scratch_root(spark, "marts"))
    return checks.run_tests(checks.MART_TESTS, stored_models)


def run_table_level_checks(spark, landing_dir, now: dt.datetime = DEFAULT_AS_OF):
    return checks.run_table_checks(_landing_tables(spark, landing_dir), now)


def enforce_contract(spark, landing_dir):
    """Check the files as they are: all tables of the folder, uncast."""
    use_utc(spark)
    names = table_names(spark, landing_dir)
    return checks.enforce_contract(spark, {t: read_table(spark, landing_dir, t).drop(BATCH_COLUMN) for t in names})


def contract_version_changes(spark, landing_dir, new_version="1.1.0"):
    """Compare the declared contracts with those that the files keep today."""
    use_utc(spark)
    tables = {t: read_table(spark, landing_dir, t).drop(BATCH_COLUMN) for t in LANDING_TABLES}
    kept = contract_kept_by(spark, tables, checks.LANDING_CONTRACTS)
    return compare_contracts(spark, checks.LANDING_CONTRACTS, kept, checks.CONTRACT_VERSION, new_version)


def monitor_landing_loads(spark, landing_dir):
    return watch_loads(_landing_tables(spark, landing_dir))
