"""Which source rows make up each figure of the branch-by-month mart.

Every measure is the sum of its rows' contributions.  Amounts contribute themselves,
claims as often as the mart credits them to the branch, and counted things 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start, utc_date
from ledgerloom.plans import mart
from ledgerloom.plans.warehouse import Warehouse


def mart_measure_drilldown(w: Warehouse) -> DataFrame:
    """``measure, branch_id, month_start_date, source_id, contribution``."""

    def rows(measure: str, found: DataFrame, month: Column | str, source: str, amount: Column | str | int) -> DataFrame:
        value = F.lit(amount) if isinstance(amount, int) else F.col(amount) if isinstance(amount, str) else amount
        return found.select(
            F.lit(measure).alias("measure"),
            "branch_id",
            (F.col(month) if isinstance(month, str) else month).alias("month_start_date"),
            F.col(source).cast("string").alias("source_id"),
            value.cast(mart.MONEY_TOTAL).alias("contribution"),
        )

    disbursed = month_start("disbursement_date")
    paid = w.stg_lending_repayments.where("repayment_status = 'completed'").join(w.stg_lending_loans.select("loan_id", "branch_id"), "loan_id")
    credited = mart.credited_policy_months(w.stg_insurance_policies, w.customer_360, w.calendar, w.attribution)
    claims = (
        w.stg_insurance_claims.join(w.stg_insurance_policies.select("policy_id", "policy_holder_id"), "policy_id")
        .join(mart.holder_branch_weights(w.customer_360, w.attribution), "policy_holder_id")
    )
    cross_sold = mart.cross_sell_customers(w.stg_lending_loans, w.stg_insurance_policies, w.customer_360, w.calendar, w.attribution)
    measures = [
        rows("loan_disbursement_amount", w.fct_loan_disbursement, disbursed, "loan_id", "loan_disbursement_amount"),
        rows("number_of_loans", w.fct_loan_disbursement, disbursed, "loan_id", 1),
        rows("repayment_amount", paid, month_start(utc_date("paid_at")), "repayment_id", "amount"),
        rows("active_policy_count", credited.select(*mart.KEYS, "policy_id").distinct(), "month_start_date", "policy_id", 1),
        rows("claim_amount", claims, month_start(utc_date("filed_at")), "claim_id", F.col("claim_amount") * F.col("weight")),
        rows("cross_sell_customer_count", cross_sold, "month_start_date", "master_customer_id", 1),
    ]
    return reduce(DataFrame.unionByName, measures)
