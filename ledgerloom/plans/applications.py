"""Loan application funnel per branch and month.

For each branch and UTC month of application: how many applications
arrived, how they were decided (status compared exactly; anything off the
list counts as ``other``), how much was requested, and how many became a
booked loan.  Applications and loans are joined on the application id, a key
unique on both sides, so the join is well spread whatever the branch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start, utc_date
from ledgerloom.functions.ratios import safe_ratio

DECIDED = ("approved", "rejected", "pending")


def application_funnel_monthly(stg_applications: DataFrame, stg_loans: DataFrame) -> DataFrame:
    """``branch_id, month_start_date, application_count, approved_count,
    rejected_count, pending_count, other_status_count,
    amount_requested, converted_count, approval_rate, conversion_rate``."""
    booked = (
        stg_loans.where(F.col("application_id").isNotNull())
        .select("application_id")
        .distinct()
        .withColumn("_booked", F.lit(True))
    )
    apps = stg_applications.select(
        "application_id",
        "branch_id",
        month_start(utc_date("applied_at")).alias("month_start_date"),
        "application_status",
        "amount_requested",
    ).join(booked, "application_id", "left")
    status = F.col("application_status")
    funnel = apps.groupBy("branch_id", "month_start_date").agg(
        F.count(F.lit(1)).alias("application_count"),
        F.count_if(status == "approved").alias("approved_count"),
        F.count_if(status == "rejected").alias("rejected_count"),
        F.count_if(status == "pending").alias("pending_count"),
        F.count_if(~status.isin(*DECIDED) | status.isNull()).alias("other_status_count"),
        F.sum("amount_requested").cast("decimal(24,2)").alias("amount_requested"),
        F.count_if(F.col("_booked").isNotNull()).alias("converted_count"),
    )
    return funnel.select(
        "*",
        safe_ratio(F.col("approved_count"), F.col("application_count")).alias("approval_rate"),
        safe_ratio(F.col("converted_count"), F.col("application_count")).alias("conversion_rate"),
    )
