"""The loan book at every month end: what is still owed, and how much is at risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start, utc_date
from ledgerloom.functions.ratios import safe_ratio
from ledgerloom.operators.rows import latest_per_key
from ledgerloom.plans.mart import MONEY_TOTAL

#: Days without a payment after which a loan is at risk.
OVERDUE_DAYS = 90


def last_closed_month(as_of: dt.date) -> dt.date:
    """First day of the latest month that has ended by the end of ``as_of``."""
    return ((as_of + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def loan_states(loan_rows: DataFrame, until: dt.date) -> DataFrame:
    """Every loan on the book at each month end, as known by then.

    ``loan_rows`` are all staged versions of the loans.  The newest version loaded in a
    month stands from its end to the month before the next version.
    """
    monthly = latest_per_key(loan_rows.withColumn("month", month_start("loaded_at")), ["loan_id", "month"], "loaded_at")
    following = F.lead("month").over(Window.partitionBy("loan_id").orderBy("month"))
    first = F.greatest("month", F.trunc("disbursement_date", "month"))
    last = F.least(F.add_months("following", -1), F.lit(until))
    known = monthly.withColumn("following", following).where(F.col("loan_status") != "closed").withColumn("first", first).withColumn("last", last)
    months = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    return known.where("first <= last").select("loan_id", "branch_id", "principal_amount", "loan_status", "disbursement_date", months.alias("month"))


def loan_book_monthly(loan_rows: DataFrame, stg_repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """Loans, what they owe and what of it is at risk, per branch and month end.

    Payments are added up per loan and month first, so that the running totals of a
    loan take one row per month.
    """
    completed = stg_repayments.where(F.col("repayment_status") == "completed")
    paid = completed.groupBy("loan_id", month_start(utc_date("paid_at")).alias("month")).agg(
        F.sum("amount").alias("paid"), F.max(F.when(F.col("amount") > 0, utc_date("paid_at"))).alias("last_paid")
    )
    # rows of the same month share their running totals
    so_far = Window.partitionBy("loan_id").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = loan_states(loan_rows, last_closed_month(as_of)).unionByName(paid, allowMissingColumns=True)
    loans = both.select(
        "branch_id", "principal_amount", "loan_status", "disbursement_date", F.last_day("month").alias("month_end_date"),
        F.coalesce(F.sum("paid").over(so_far), F.lit(0)).alias("paid"), F.max("last_paid").over(so_far).alias("last_paid"),
    ).where(F.col("branch_id").isNotNull())
    idle = F.date_diff("month_end_date", F.greatest("disbursement_date", "last_paid")) > OVERDUE_DAYS
    owed = loans.withColumn("owed", F.greatest(F.col("principal_amount") - F.col("paid"), F.lit(0)))
    totals = owed.groupBy("branch_id", "month_end_date").agg(
        F.count("*").alias("loan_count"),
        F.sum("owed").cast(MONEY_TOTAL).alias("outstanding_amount"),
        F.sum(F.when((F.col("loan_status") == "defaulted") | idle, F.col("owed")).otherwise(0)).cast(MONEY_TOTAL).alias("at_risk_amount"),
    )
    return totals.withColumn("at_risk_ratio", safe_ratio(F.col("at_risk_amount"), F.col("outstanding_amount")))
