"""How cohorts develop: repayment of loans and claims on policies by age."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_date
from ledgerloom.functions.ratios import safe_ratio
from ledgerloom.plans.mart import MONEY_TOTAL


def _period(date: Column | str, months: int) -> Column:
    """Number of the month, or of the run of ``months`` months, of a date."""
    return F.floor((12 * F.year(date) + F.month(date) - 1) / months).cast("int")


def develop(cohorts: DataFrame, events: DataFrame, keys: Sequence[str], age: str, months: int, measures: Sequence[str]) -> DataFrame:
    """Each cohort at every age, with its ``measures`` of that age.

    ``keys`` name a cohort and end with the date on which it starts; ``events``
    hold the measures per cohort and ``period``.  Ages run from 0 (which takes
    earlier events too) to the latest period of any event, without gaps.
    """
    since = _period(keys[-1], months)
    last = events.agg(F.max("period")).scalar()
    ages = cohorts.withColumn(age, F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), last - since))))
    found = events.groupBy(*keys, F.greatest(F.lit(0), F.col("period") - since).alias(age)).agg(*[F.sum(m).alias(m) for m in measures])
    return ages.join(found, [*keys, age], "left").fillna(0, list(measures))


def _so_far(measure: str, keys: Sequence[str], age: str) -> Column:
    """Running total within a cohort, which has one row per age only."""
    return F.sum(measure).over(Window.partitionBy(*keys).orderBy(age))


def loan_vintage_curves(stg_loans: DataFrame, stg_repayments: DataFrame) -> DataFrame:
    """Completed repayments of each month's new loans, by months since then."""
    keys, age = ["cohort_month"], "months_on_book"
    loans = stg_loans.select("loan_id", "principal_amount", F.trunc("disbursement_date", "month").alias("cohort_month"))
    cohorts = loans.groupBy(*keys).agg(F.count("*").alias("loan_count"), F.sum("principal_amount").cast(MONEY_TOTAL).alias("principal_amount"))
    completed = stg_repayments.where(F.col("repayment_status") == "completed")
    per_loan = completed.groupBy("loan_id", _period(utc_date("paid_at"), 1).alias("period")).agg(F.sum("amount").alias("repaid_amount"))
    paid = per_loan.join(loans, "loan_id").groupBy(*keys, "period").agg(F.sum("repaid_amount").alias("repaid_amount"))
    rows = develop(cohorts, paid, keys, age, 1, ["repaid_amount"]).withColumn("so_far", _so_far("repaid_amount", keys, age))
    return rows.select(
        *keys,
        age,
        "loan_count",
        "principal_amount",
        F.col("repaid_amount").cast(MONEY_TOTAL).alias("repaid_amount"),
        F.col("so_far").cast(MONEY_TOTAL).alias("cumulative_repaid_amount"),
        safe_ratio(F.col("so_far"), F.col("principal_amount")).alias("repaid_ratio"),
    )


def claim_development_triangle(stg_policies: DataFrame, stg_claims: DataFrame) -> DataFrame:
    """Claims so far against premium, per product and quarter in which coverage
    started, by quarters since then."""
    keys, age = ["product_type", "cohort_quarter"], "development_quarter"
    policies = stg_policies.select("policy_id", "premium_amount", "product_type", F.trunc("coverage_start_date", "quarter").alias("cohort_quarter"))
    cohorts = policies.groupBy(*keys).agg(F.sum("premium_amount").cast(MONEY_TOTAL).alias("premium_amount"))
    per_policy = stg_claims.groupBy("policy_id", _period(utc_date("filed_at"), 3).alias("period")).agg(F.count("*").alias("claims"), F.sum("claim_amount").alias("amount"))
    filed = per_policy.join(policies, "policy_id").groupBy(*keys, "period").agg(F.sum("claims").alias("claims"), F.sum("amount").alias("amount"))
    rows = develop(cohorts, filed, keys, age, 3, ["claims", "amount"]).withColumn("so_far", _so_far("amount", keys, age))
    return rows.select(
        *keys,
        age,
        "premium_amount",
        _so_far("claims", keys, age).cast("long").alias("cumulative_claim_count"),
        F.col("so_far").cast(MONEY_TOTAL).alias("cumulative_claim_amount"),
        safe_ratio(F.col("so_far"), F.col("premium_amount")).alias("loss_ratio"),
    )
