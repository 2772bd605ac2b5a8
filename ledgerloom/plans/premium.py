"""Premium in the months in which it is earned, next to the claims of these months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start, utc_date
from ledgerloom.functions.ratios import safe_ratio
from ledgerloom.operators.drill import drill_across
from ledgerloom.plans.mart import MONEY_TOTAL

KEYS = ["product_type", "month_start_date"]


def earned_premium_monthly(stg_policies: DataFrame, stg_claims: DataFrame) -> DataFrame:
    """Earned premium and claims per product and month.

    A premium is earned in equal parts on all days of coverage, or on the first day if
    coverage ends before it starts.
    """
    first, month = F.col("coverage_start_date"), F.col("month_start_date")
    covered = stg_policies.withColumn("last", F.greatest(first, "coverage_end_date"))
    months = covered.withColumn("month_start_date", F.explode(F.sequence(F.trunc(first, "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))))
    days = F.date_diff(F.least("last", F.last_day(month)), F.greatest(first, month)) + 1
    part = F.col("premium_amount").cast("double") * days / (F.date_diff("last", first) + 1)
    earned = months.groupBy(*KEYS).agg(F.sum(part).alias("earned_premium"))
    per_policy = stg_claims.groupBy("policy_id", month_start(utc_date("filed_at")).alias("month_start_date")).agg(F.sum("claim_amount").alias("amount"))
    claimed = per_policy.join(stg_policies.select("policy_id", "product_type"), "policy_id").groupBy(*KEYS).agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("claim_amount")
    )
    both = drill_across([earned, claimed], KEYS, {"earned_premium": 0.0, "claim_amount": 0})
    return both.withColumn("loss_ratio", safe_ratio(F.col("claim_amount"), F.col("earned_premium")))
