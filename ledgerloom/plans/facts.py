"""Point-in-time facts and the two intermediate summaries.

Calendar lookups: the calendar is a contiguous day range and its
``date_key`` is ``YYYYMMDD``, so the lookup is a range filter plus an
arithmetic key instead of a join; facts dated outside the calendar are
dropped exactly as an inner join to the calendar would drop them.

Dimension lookups use :func:`ledgerloom.operators.asof.asof_join`.  All
lookups are plain joins: adaptive execution broadcasts a side that proves small
and splits the partition of a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_of_literal, date_key, utc_date
from ledgerloom.operators.asof import asof_join
from ledgerloom.plans.dimensions import Calendar

MONEY_TOTAL = "decimal(24,2)"


def _branch_lookup(dim_branch: DataFrame) -> DataFrame:
    return dim_branch.select("branch_id", "valid_from_ts", "branch_key")


def _customer_lookup(dim_customer: DataFrame, source_id: str) -> DataFrame:
    return dim_customer.select(source_id, "valid_from_ts", "customer_key").where(
        F.col(source_id).isNotNull()
    )


def fct_loan_disbursement(
    stg_loans: DataFrame,
    dim_branch: DataFrame,
    dim_customer: DataFrame,
    calendar: Calendar,
    as_of: dt.datetime,
) -> DataFrame:
    """One row per loan with the branch and customer versions valid at
    midnight UTC of the disbursement date; loans with no version (before the
    first snapshot) or dated outside the calendar are dropped."""
    loans = stg_loans.where(calendar.contains(F.col("disbursement_date"))).withColumn(
        "_event", F.col("disbursement_date").cast("timestamp")
    )
    with_branch = asof_join(
        loans, _branch_lookup(dim_branch), "branch_id", "branch_id", F.col("_event"),
        "valid_from_ts", ["branch_key"], "inner",
    )
    with_customer = asof_join(
        with_branch, _customer_lookup(dim_customer, "lending_customer_id"), "lending_customer_id",
        "lending_customer_id", F.col("_event"), "valid_from_ts", ["customer_key"], "inner",
        tiebreak=["customer_key"],
    )
    return with_customer.select(
        "loan_id",
        date_key("disbursement_date").alias("disbursement_date_key"),
        "branch_key",
        "customer_key",
        "branch_id",
        "disbursement_date",
        F.col("principal_amount").alias("loan_disbursement_amount"),
        "loan_status",
        F.lit("staging.lending_loans").alias("record_source"),
        F.lit("lending_core").alias("source_system"),
        as_of_literal(as_of).alias("loaded_at"),
    )


def repayments_with_loan(stg_repayments: DataFrame, stg_loans: DataFrame) -> DataFrame:
    """Repayments of known loans with the loan's branch and customer."""
    loans = stg_loans.select(
        F.col("loan_id").alias("_loan"), "branch_id", "lending_customer_id"
    )
    return stg_repayments.join(loans, F.col("loan_id") == F.col("_loan")).drop("_loan")


def fct_repayment(
    stg_repayments: DataFrame,
    stg_loans: DataFrame,
    dim_branch: DataFrame,
    dim_customer: DataFrame,
    calendar: Calendar,
    as_of: dt.datetime,
) -> DataFrame:
    """One row per repayment of a known loan, any status, with branch and
    customer versions valid at ``paid_at``."""
    reps = repayments_with_loan(stg_repayments, stg_loans)
    reps = reps.where(calendar.contains_instant(F.col("paid_at")))
    with_branch = asof_join(
        reps, _branch_lookup(dim_branch), "branch_id", "branch_id", F.col("paid_at"),
        "valid_from_ts", ["branch_key"], "inner",
    )
    with_customer = asof_join(
        with_branch, _customer_lookup(dim_customer, "lending_customer_id"), "lending_customer_id",
        "lending_customer_id", F.col("paid_at"), "valid_from_ts", ["customer_key"], "inner",
        tiebreak=["customer_key"],
    )
    return with_customer.select(
        "repayment_id",
        date_key(utc_date("paid_at")).alias("payment_date_key"),
        "branch_key",
        "customer_key",
        "loan_id",
        "branch_id",
        "paid_at",
        F.col("amount").alias("repayment_amount"),
        "repayment_status",
        "record_source",
        "source_system",
        as_of_literal(as_of).alias("loaded_at"),
    )


def fct_policy(
    stg_policies: DataFrame, dim_customer: DataFrame, calendar: Calendar, as_of: dt.datetime
) -> DataFrame:
    """One row per policy whose start and end are calendar days; the
    holder's customer version at coverage start, NULL when none."""
    pols = stg_policies.where(
        calendar.contains(F.col("coverage_start_date")) & calendar.contains(F.col("coverage_end_date"))
    ).withColumn("_event", F.col("coverage_start_date").cast("timestamp"))
    lookup = _customer_lookup(dim_customer, "insurance_policy_holder_id")
    with_customer = asof_join(
        pols, lookup, "policy_holder_id", "insurance_policy_holder_id", F.col("_event"),
        "valid_from_ts", ["customer_key"], "left", tiebreak=["customer_key"],
    )
    return with_customer.select(
        "policy_id",
        date_key("coverage_start_date").alias("coverage_start_date_key"),
        date_key("coverage_end_date").alias("coverage_end_date_key"),
        "customer_key",
        "policy_holder_id",
        "policy_number",
        "product_type",
        "premium_amount",
        "coverage_start_date",
        "coverage_end_date",
        "policy_status",
        "record_source",
        "source_system",
        as_of_literal(as_of).alias("loaded_at"),
    )


def claims_with_policy(stg_claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Claims on known policies with the policy's holder."""
    pols = stg_policies.select(F.col("policy_id").alias("_policy"), "policy_holder_id")
    return stg_claims.join(pols, F.col("policy_id") == F.col("_policy")).drop("_policy")


def fct_claim(
    stg_claims: DataFrame,
    stg_policies: DataFrame,
    dim_customer: DataFrame,
    calendar: Calendar,
    as_of: dt.datetime,
) -> DataFrame:
    """One row per claim on a known policy filed on a calendar day, with
    the holder's customer version at filing time (NULL when none)."""
    claims = claims_with_policy(stg_claims, stg_policies).where(
        calendar.contains_instant(F.col("filed_at"))
    )
    lookup = _customer_lookup(dim_customer, "insurance_policy_holder_id")
    with_customer = asof_join(
        claims, lookup, "policy_holder_id", "insurance_policy_holder_id", F.col("filed_at"),
        "valid_from_ts", ["customer_key"], "left", tiebreak=["customer_key"],
    )
    return with_customer.select(
        "claim_id",
        date_key(utc_date("filed_at")).alias("filed_date_key"),
        "policy_id",
        "customer_key",
        "claim_amount",
        "claim_status",
        "filed_at",
        "settled_at",
        "record_source",
        "source_system",
        as_of_literal(as_of).alias("loaded_at"),
    )


def int_daily_loan_cashflow(stg_repayments: DataFrame, stg_loans: DataFrame) -> DataFrame:
    """Per loan and UTC payment day: completed amount, all amounts, count.

    Repayments are aggregated per ``(loan_id, day)`` before the join with
    loans, so a loan holding a large share of all payments is collapsed by
    the map-side partial aggregate instead of being shuffled row by row.
    """
    daily = (
        stg_repayments.withColumn("cashflow_date", utc_date("paid_at"))
        .groupBy("loan_id", "cashflow_date")
        .agg(
            F.sum(F.when(F.col("repayment_status") == "completed", F.col("amount")).otherwise(F.lit(0)))
            .cast(MONEY_TOTAL)
            .alias("repayment_amount_completed"),
            F.sum("amount").cast(MONEY_TOTAL).alias("repayment_amount_all"),
            F.count(F.lit(1)).alias("repayment_event_count"),
        )
    )
    loans = stg_loans.select("loan_id", "lending_customer_id", "branch_id")
    return daily.join(loans, "loan_id", "inner").select(
        "loan_id",
        "lending_customer_id",
        "branch_id",
        "cashflow_date",
        "repayment_amount_completed",
        "repayment_amount_all",
        "repayment_event_count",
    )


def int_policy_claim_summary(stg_policies: DataFrame, stg_claims: DataFrame) -> DataFrame:
    """Per policy: attributes plus claim count, approved and settled
    amounts (zeros without claims); claims on unknown policies ignored."""
    status = F.col("claim_status")
    per_policy = stg_claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum(F.when(status == "approved", F.col("claim_amount"))).alias("approved_claim_amount"),
        F.sum(F.when(status.isin("approved", "denied", "closed"), F.col("claim_amount"))).alias(
            "settled_claim_amount"
        ),
    )
    joined = stg_policies.join(per_policy, "policy_id", "left")
    zero = F.lit(0).cast(MONEY_TOTAL)
    return joined.select(
        "policy_id",
        "policy_holder_id",
        "policy_number",
        "product_type",
        "premium_amount",
        "coverage_start_date",
        "coverage_end_date",
        "policy_status",
        F.coalesce("claim_count", F.lit(0).cast("bigint")).alias("claim_count"),
        F.coalesce(F.col("approved_claim_amount").cast(MONEY_TOTAL), zero).alias("approved_claim_amount"),
        F.coalesce(F.col("settled_claim_amount").cast(MONEY_TOTAL), zero).alias("settled_claim_amount"),
    )
