"""Staging models: one landing table in, one staged table out.

Every staged table keeps one row per distinct landing row (exact repeats
count once, every other row is kept), renames a few columns, and adds the
audit columns ``record_source`` and ``source_system``.  ``loaded_at`` falls
back to the run's clock when a landing row lacks it.

Landing rows that agree on their table's copy key (the business key, plus
``loaded_at`` for snapshot tables and the loan change log) are redelivered
copies, so removing repeats by that key equals removing exact repeats while
letting Catalyst prune unused columns from the scan.  The declared source
tests report any key that breaks this.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_of_literal
from ledgerloom.functions.names import normalize_name
from ledgerloom.operators.rows import drop_copies, latest_per_key
from ledgerloom.sources.schemas import LANDING_TABLES

LENDING = "lending_core"
INSURANCE = "insurance_core"


def _audit(table: str, system: str, as_of: dt.datetime | None = None):
    """The audit columns; without ``as_of``, load times are filled in already."""
    return [
        F.lit(f"staging.{table}").alias("record_source"),
        F.lit(system).alias("source_system"),
        F.col("loaded_at") if as_of is None else F.coalesce(F.col("loaded_at"), as_of_literal(as_of)).alias("loaded_at"),
    ]


def _once(landing: DataFrame, table: str) -> DataFrame:
    return drop_copies(landing, LANDING_TABLES[table].copy_key)


def _snapshots(landing: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """Distinct rows of people, with their load time filled in first: the shuffle that
    finds copies then also serves joins on the staged id and load time."""
    return _once(landing.withColumn("loaded_at", F.coalesce("loaded_at", as_of_literal(as_of))), table)


def stg_lending_branches(landing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Branch snapshots with audit columns; NULL and empty city stay distinct."""
    return _once(landing, "lending_branches").select(
        "branch_id", "branch_name", "city", "opened_at", *_audit("lending_branches", LENDING, as_of)
    )


def stg_lending_customers(landing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customer snapshots keyed ``lending_customer_id`` plus a matching name."""
    return _snapshots(landing, "lending_customers", as_of).select(
        F.col("customer_id").alias("lending_customer_id"),
        "national_id",
        "phone_number",
        "full_name",
        normalize_name("full_name").alias("normalized_full_name"),
        "email",
        "primary_branch_id",
        "created_at",
        *_audit("lending_customers", LENDING),
    )


def stg_insurance_policy_holders(landing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Policy-holder snapshots plus a matching name."""
    return _snapshots(landing, "insurance_policy_holders", as_of).select(
        "policy_holder_id",
        "national_id",
        "phone_number",
        "full_name",
        normalize_name("full_name").alias("normalized_full_name"),
        "email",
        "created_at",
        *_audit("insurance_policy_holders", INSURANCE),
    )


def stg_lending_loan_applications(landing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Applications with renamed customer and status columns."""
    return _once(landing, "lending_loan_applications").select(
        "application_id",
        F.col("customer_id").alias("lending_customer_id"),
        "branch_id",
        "amount_requested",
        F.col("status").alias("application_status"),
        "applied_at",
        *_audit("lending_loan_applications", LENDING, as_of),
    )


def stage_loan_rows(landing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Loan change-log rows in staged shape (not yet reduced per loan)."""
    return _once(landing, "lending_loans").select(
        "loan_id",
        "application_id",
        F.col("customer_id").alias("lending_customer_id"),
        "branch_id",
        "principal_amount",
        F.col("status").alias("loan_status"),
        "disbursement_date",
        "created_at",
        F.lit("staging.lending_loans").alias("record_source"),
        F.lit(LENDING).alias("source_system"),
        F.coalesce(F.col("loaded_at"), as_of_literal(as_of)).alias("loaded_at"),
    )


def stg_lending_loans(landing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current state of each loan: its row with the greatest ``loaded_at``.

    This is the table that the incremental merge converges to; it is
    computed here in one pass for batch rebuilds.
    """
    return latest_per_key(stage_loan_rows(landing, as_of), ["loan_id"], "loaded_at")


def stg_lending_repayments(landing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Repayment attempts; negatives, orphans and late loads kept."""
    return _once(landing, "lending_repayments").select(
        "repayment_id",
        "loan_id",
        "amount",
        "paid_at",
        F.col("status").alias("repayment_status"),
        *_audit("lending_repayments", LENDING, as_of),
    )


def stg_insurance_policies(landing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Policies with a renamed status column."""
    return _once(landing, "insurance_policies").select(
        "policy_id",
        "policy_holder_id",
        "policy_number",
        "product_type",
        "premium_amount",
        "coverage_start_date",
        "coverage_end_date",
        F.col("status").alias("policy_status"),
        *_audit("insurance_policies", INSURANCE, as_of),
    )


def stg_insurance_claims(landing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Claims with a renamed status column."""
    return _once(landing, "insurance_claims").select(
        "claim_id",
        "policy_id",
        "claim_amount",
        F.col("status").alias("claim_status"),
        "filed_at",
        "settled_at",
        *_audit("insurance_claims", INSURANCE, as_of),
    )
