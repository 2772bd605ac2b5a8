"""How many policies and people a branch, city or company covers over any period.

Monthly counts can't be added up to a quarter, as most policies are active in all of
its months.  A store of member sets per branch and month answers any period and group
of branches exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.member_sets import member_sets, unite
from ledgerloom.plans.mart import KEYS

PERIODS = ("month", "quarter", "year")
COUNTS = {"active_policy_count": "policy_id", "covered_customer_count": "master_customer_id"}


def reach_sets(covered: DataFrame) -> DataFrame:
    """The store: for each measure, branch and month, the set of those counted.

    ``covered`` holds each active policy with its person, per branch and month.
    """
    policies, people = (
        member_sets(covered, KEYS, member, "branch_id").withColumn("measure", F.lit(measure)) for measure, member in COUNTS.items()
    )
    return policies.unionByName(people)


def distinct_reach(sets: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Counts per month, quarter and year, for each city and over all cities.

    The city is that of the branch's current version, NULL for unknown branches.
    """
    cities = dim_branch.where("is_current").select("branch_id", "city")
    periods = F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("month_start_date", p).alias("period_start_date")) for p in PERIODS])
    monthly = unite(sets.join(cities, "branch_id", "left"), ["measure", "month_start_date", "city"])
    period = ["period_type", "period_start_date"]
    by_city = unite(monthly.select("*", F.inline(periods)), ["measure", *period, "city"])
    everywhere = unite(by_city, ["measure", *period]).withColumn("city", F.lit(None).cast("string"))
    found = by_city.withColumn("all_cities", F.lit(False)).unionByName(everywhere.withColumn("all_cities", F.lit(True)))
    size = F.bitmap_count("members")
    counts = [F.coalesce(F.sum(F.when(F.col("measure") == m, size)), F.lit(0)).alias(m) for m in COUNTS]
    return found.groupBy(*period, "all_cities", "city").agg(*counts)
