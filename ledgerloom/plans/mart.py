"""Branch-by-month KPI mart.

Insurance measures are credited to the holder's lending primary branch, as
found on the customer 360 rows of the holder; insurance-only holders have no
primary branch and are left out.  Two attributions are offered:

* ``all_snapshots`` (default): every customer 360 row of the holder counts,
  one per snapshot.  A claim whose holder appears in three snapshots adds its
  amount three times, and a policy counts in every branch the holder ever had.
  This is how the warehouse has always reported; keep it for continuity.
* ``latest``: per source id joined on, only that id's newest snapshot rows
  count, so a claim is counted once in the holder's latest primary branch.

Every sub-aggregate reduces its input before any join on a skewed key:
repayments per (loan, month), claims per (holder, month), customer 360 rows
per (holder, branch) with a multiplicity, so no task ever receives all rows
of a hot loan, customer or branch.  Policies are counted distinctly and can't
be reduced before the holder join; they are expanded to months only after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_of_literal, month_start, utc_date
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.operators.drill import drill_across
from ledgerloom.operators.intervals import expand_to_months
from ledgerloom.operators.rows import newest_rows_per_key
from ledgerloom.plans.dimensions import Calendar

ALL_SNAPSHOTS = "all_snapshots"
LATEST = "latest"
ATTRIBUTIONS = (ALL_SNAPSHOTS, LATEST)

MART_COLUMNS = (
    "branch_month_sk",
    "branch_id",
    "month_start_date",
    "loan_disbursement_amount",
    "number_of_loans",
    "repayment_amount",
    "active_policy_count",
    "claim_amount",
    "cross_sell_customer_count",
    "loaded_at",
)

MONEY_TOTAL = "decimal(24,2)"
KEYS = ["branch_id", "month_start_date"]


def _check(attribution: str) -> None:
    if attribution not in ATTRIBUTIONS:
        raise ValueError(f"attribution must be one of {ATTRIBUTIONS}")


def holder_rows(customer_360: DataFrame, attribution: str = ALL_SNAPSHOTS) -> DataFrame:
    """Customer 360 rows usable for joins on the policy holder id."""
    _check(attribution)
    rows = customer_360.where(F.col("insurance_policy_holder_id").isNotNull())
    if attribution == LATEST:
        rows = newest_rows_per_key(rows, ["insurance_policy_holder_id"], "loaded_at")
    return rows


def lending_rows(customer_360: DataFrame, attribution: str = ALL_SNAPSHOTS) -> DataFrame:
    """Customer 360 rows usable for joins on the lending customer id."""
    _check(attribution)
    rows = customer_360.where(F.col("lending_customer_id").isNotNull())
    if attribution == LATEST:
        rows = newest_rows_per_key(rows, ["lending_customer_id"], "loaded_at")
    return rows


def holder_branch_weights(customer_360: DataFrame, attribution: str = ALL_SNAPSHOTS) -> DataFrame:
    """``(holder, branch, weight)``: how many usable rows credit the branch."""
    return (
        holder_rows(customer_360, attribution)
        .where(F.col("primary_branch_id").isNotNull())
        .groupBy(F.col("insurance_policy_holder_id").alias("policy_holder_id"), F.col("primary_branch_id").alias("branch_id"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def monthly_disbursements(fct_loans: DataFrame) -> DataFrame:
    """Disbursed amount and loan count per branch and disbursement month."""
    return (
        fct_loans.groupBy("branch_id", month_start("disbursement_date").alias("month_start_date"))
        .agg(
            F.sum("loan_disbursement_amount").cast(MONEY_TOTAL).alias("loan_disbursement_amount"),
            F.count(F.lit(1)).alias("number_of_loans"),
        )
    )


def monthly_repayments(stg_repayments: DataFrame, stg_loans: DataFrame) -> DataFrame:
    """Completed repayment amount per loan branch and UTC payment month.

    A month with only failed payments still has a row, with 0.
    """
    per_loan = stg_repayments.groupBy(
        "loan_id", month_start(utc_date("paid_at")).alias("month_start_date")
    ).agg(
        F.sum(F.when(F.col("repayment_status") == "completed", F.col("amount")).otherwise(F.lit(0))).alias(
            "completed"
        )
    )
    return (
        per_loan.join(stg_loans.select("loan_id", "branch_id"), "loan_id", "inner")
        .groupBy(*KEYS)
        .agg(F.sum("completed").cast(MONEY_TOTAL).alias("repayment_amount"))
    )


def active_policy_months(policies: DataFrame, calendar: Calendar) -> DataFrame:
    """The rows of ``active`` policies, once for each month in which they
    cover a calendar day (``month_start_date``)."""
    active = policies.where(F.col("policy_status") == "active")
    return expand_to_months(active, "coverage_start_date", "coverage_end_date", calendar.start, calendar.end)


def credited_policy_months(
    stg_policies: DataFrame, customer_360: DataFrame, calendar: Calendar, attribution: str = ALL_SNAPSHOTS
) -> DataFrame:
    """``active_policy_months`` in every branch found on the holder's customer
    360 rows."""
    branches = holder_branch_weights(customer_360, attribution).select("policy_holder_id", "branch_id")
    return active_policy_months(stg_policies.join(branches, "policy_holder_id"), calendar)


def monthly_active_policies(
    stg_policies: DataFrame,
    customer_360: DataFrame,
    calendar: Calendar,
    attribution: str = ALL_SNAPSHOTS,
) -> DataFrame:
    """Distinct active policies covering any day of the month, per branch
    found on the holder's customer 360 rows.

    Staged policies and the branches of a holder appear once each, so every policy is
    counted once per branch and month without shuffling all its months."""
    credited = credited_policy_months(stg_policies, customer_360, calendar, attribution)
    return credited.groupBy(*KEYS).agg(F.count("policy_id").alias("active_policy_count"))


def monthly_claims(
    stg_claims: DataFrame,
    stg_policies: DataFrame,
    customer_360: DataFrame,
    attribution: str = ALL_SNAPSHOTS,
) -> DataFrame:
    """Claimed amount per holder's primary branch and UTC filing month.

    Each claim adds its amount once per usable customer 360 row of its
    holder; the weight carries that multiplicity through one aggregated row.
    """
    per_holder = (
        stg_claims.groupBy("policy_id", month_start(utc_date("filed_at")).alias("month_start_date"))
        .agg(F.sum("claim_amount").alias("amount"))
        .join(stg_policies.select("policy_id", "policy_holder_id"), "policy_id", "inner")
        .groupBy("policy_holder_id", "month_start_date")
        .agg(F.sum("amount").alias("amount"))
    )
    weights = holder_branch_weights(customer_360, attribution)
    return (
        per_holder.join(weights, "policy_holder_id", "inner")
        .groupBy(*KEYS)
        .agg(F.sum(F.col("amount") * F.col("weight")).cast(MONEY_TOTAL).alias("claim_amount"))
    )


def cross_sell_customers(
    stg_loans: DataFrame,
    stg_policies: DataFrame,
    customer_360: DataFrame,
    calendar: Calendar,
    attribution: str = ALL_SNAPSHOTS,
) -> DataFrame:
    """Masters with a loan disbursed at a branch in a month and an active policy
    credited to the same branch in the same month, each once."""
    loan_side = stg_loans.select(
        "lending_customer_id", "branch_id", month_start("disbursement_date").alias("month_start_date")
    ).distinct()
    lending_masters = (
        lending_rows(customer_360, attribution).select("lending_customer_id", "master_customer_id").distinct()
    )
    loan_masters = loan_side.join(lending_masters, "lending_customer_id", "inner").select(
        *KEYS, "master_customer_id"
    ).distinct()

    holder_masters = (
        holder_rows(customer_360, attribution)
        .where(F.col("primary_branch_id").isNotNull())
        .select(
            F.col("insurance_policy_holder_id").alias("policy_holder_id"),
            F.col("primary_branch_id").alias("branch_id"),
            "master_customer_id",
        )
        .distinct()
    )
    credited = active_policy_months(stg_policies.join(holder_masters, "policy_holder_id"), calendar)
    policy_masters = credited.select(*KEYS, "master_customer_id").distinct()

    return loan_masters.join(policy_masters, [*KEYS, "master_customer_id"], "inner")


def monthly_cross_sell(
    stg_loans: DataFrame,
    stg_policies: DataFrame,
    customer_360: DataFrame,
    calendar: Calendar,
    attribution: str = ALL_SNAPSHOTS,
) -> DataFrame:
    """How many ``cross_sell_customers`` each branch has in a month."""
    found = cross_sell_customers(stg_loans, stg_policies, customer_360, calendar, attribution)
    return found.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("cross_sell_customer_count"))


def mart_branch_monthly_performance(
    disbursements: DataFrame,
    repayments: DataFrame,
    active_policies: DataFrame,
    claims: DataFrame,
    cross_sell: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """The five measures side by side, zero-filled, with ``branch_month_sk``.

    Branch-months absent from all five inputs have no row.
    """
    zero_money = 0
    side_by_side = drill_across(
        [disbursements, repayments, active_policies, claims, cross_sell],
        KEYS,
        {
            "loan_disbursement_amount": zero_money,
            "number_of_loans": 0,
            "repayment_amount": zero_money,
            "active_policy_count": 0,
            "claim_amount": zero_money,
            "cross_sell_customer_count": 0,
        },
    )
    return side_by_side.select(
        surrogate_key(F.col("branch_id"), F.date_format("month_start_date", "yyyy-MM-dd")).alias(
            "branch_month_sk"
        ),
        "branch_id",
        "month_start_date",
        F.col("loan_disbursement_amount").cast(MONEY_TOTAL).alias("loan_disbursement_amount"),
        F.col("number_of_loans").cast("bigint").alias("number_of_loans"),
        F.col("repayment_amount").cast(MONEY_TOTAL).alias("repayment_amount"),
        F.col("active_policy_count").cast("bigint").alias("active_policy_count"),
        F.col("claim_amount").cast(MONEY_TOTAL).alias("claim_amount"),
        F.col("cross_sell_customer_count").cast("bigint").alias("cross_sell_customer_count"),
        as_of_literal(as_of).alias("loaded_at"),
    )
