"""People across snapshots: their newest record, one lasting id, and all that
they hold in both systems.

The crosswalk matches people per snapshot, so one person can have other master
ids in other snapshots, and appears once per snapshot.  The models here count
everybody, and all they hold, once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph import components
from ledgerloom.operators.rows import latest_per_key
from ledgerloom.plans.dimensions import Calendar
from ledgerloom.plans.mart import KEYS, MONEY_TOTAL, active_policy_months
from ledgerloom.sources.store import stored

#: Source system -> its id column in customer 360.
SOURCE_IDS = {"lending_core": "lending_customer_id", "insurance_core": "insurance_policy_holder_id"}


def customer_360_latest(customer_360: DataFrame) -> DataFrame:
    """For each source id, its customer 360 row of the newest snapshot with it."""
    found = [
        latest_per_key(customer_360.where(F.col(source_id).isNotNull()), [source_id], "loaded_at").select(
            F.lit(system).alias("source_system"), F.col(source_id).alias("source_id"), *customer_360.columns
        )
        for system, source_id in SOURCE_IDS.items()
    ]
    return found[0].unionByName(found[1])


def covered_people(stg_policies: DataFrame, latest: DataFrame, calendar: Calendar) -> DataFrame:
    """Active policies with their person, per branch and month, credited through the
    holder's newest record only."""
    holders = latest.where((F.col("source_system") == "insurance_core") & F.col("primary_branch_id").isNotNull()).select(
        F.col("source_id").alias("policy_holder_id"), F.col("primary_branch_id").alias("branch_id"), "master_customer_id"
    )
    months = active_policy_months(stg_policies.join(holders, "policy_holder_id"), calendar)
    return months.select(*KEYS, "policy_id", "master_customer_id")


def policy_coverage(stg_policies: DataFrame, latest: DataFrame, calendar: Calendar) -> DataFrame:
    """How many active policies and people each branch covers in a month."""
    return covered_people(stg_policies, latest, calendar).groupBy(*KEYS).agg(
        F.count("policy_id").alias("active_policy_count"),
        F.count_distinct("master_customer_id").alias("covered_customer_count"),
    )


def resolve_persons(crosswalk: DataFrame) -> DataFrame:
    """``source_system, source_id, person_id``: ids that crosswalk rows tie
    together, directly or through others, are one person, named by the smallest
    master id.

    Only ids that share a master id are linked, each with the first of them; the many
    that stand alone take no part in the search for components.
    """
    sources = F.array(*[F.when(F.col(source_id).isNotNull(), F.concat_ws(":", F.lit(system), source_id)) for system, source_id in SOURCE_IDS.items()])
    tied = crosswalk.select(F.explode(sources).alias("source"), F.col("master_customer_id").alias("master"))
    ties = stored(tied.where("source IS NOT NULL").distinct(), "ties")
    first = ties.groupBy("master").agg(F.min("source").alias("first"), F.max("source").alias("last")).where("first < last")
    links = ties.join(first, "master").where("source > first").select(F.col("source").alias("a"), F.col("first").alias("b"))
    found = components(links).withColumnRenamed("id", "source")
    sources = ties.groupBy("source").agg(F.min("master").alias("master")).join(found, "source", "left")
    alone = F.col("component").isNull()
    groups = sources.where(~alone).groupBy("component").agg(F.min("master").alias("person_id"))
    people = sources.where(~alone).join(groups, "component").select("source", "person_id").union(sources.where(alone).select("source", "master"))
    name = F.split("source", ":")
    return people.select(name[0].alias("source_system"), name[1].cast("long").alias("source_id"), "person_id")


def person_portfolio(
    persons: DataFrame, stg_loans: DataFrame, stg_repayments: DataFrame, stg_policies: DataFrame, stg_claims: DataFrame
) -> DataFrame:
    """Per person: loans, principal, completed repayments, policies, premium and
    claims.

    Repayments are added up per loan and claims per policy before they are
    joined, then all per source id, so that no busy loan or customer is a hot key.
    """
    completed = stg_repayments.where(F.col("repayment_status") == "completed")
    repaid = completed.groupBy("loan_id").agg(F.sum("amount").alias("repaid_amount"))
    claimed = stg_claims.groupBy("policy_id").agg(F.count("*").alias("claim_count"), F.sum("claim_amount").alias("claim_amount"))
    lending = stg_loans.join(repaid, "loan_id", "left").groupBy(F.lit("lending_core").alias("source_system"), F.col("lending_customer_id").alias("source_id")).agg(
        F.count("*").alias("loan_count"), F.sum("principal_amount").alias("principal_amount"), F.sum("repaid_amount").alias("repaid_amount")
    )
    insurance = stg_policies.join(claimed, "policy_id", "left").groupBy(F.lit("insurance_core").alias("source_system"), F.col("policy_holder_id").alias("source_id")).agg(
        F.count("*").alias("policy_count"), F.sum("premium_amount").alias("premium_amount"), F.sum("claim_count").alias("claim_count"), F.sum("claim_amount").alias("claim_amount")
    )
    held = persons.join(lending.unionByName(insurance, allowMissingColumns=True), ["source_system", "source_id"], "left")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long" if name.endswith("count") else MONEY_TOTAL).alias(name)
    measures = ("loan_count", "principal_amount", "repaid_amount", "policy_count", "premium_amount", "claim_count", "claim_amount")
    both = (F.min("source_system") < F.max("source_system")).alias("in_both_systems")
    return held.groupBy("person_id").agg(both, *map(total, measures))


def cross_sell_prospects(
    persons: DataFrame, stg_customers: DataFrame, stg_loans: DataFrame, stg_policies: DataFrame, as_of: dt.date
) -> DataFrame:
    """Current customers with an active loan and no active policy on ``as_of``, under
    any of their ids, for the branch of their latest active loan.

    Loans and policies are reduced per source id before people are put together.
    """
    newest = stg_customers.where(F.col("loaded_at") == stg_customers.agg(F.max("loaded_at")).scalar())
    current = newest.select(F.col("lending_customer_id").alias("source_id"), F.lit(True).alias("is_customer")).distinct()
    latest = F.max(F.struct("disbursement_date", "loan_id", "branch_id")).alias("latest_loan")
    loans = stg_loans.where(F.col("loan_status") == "active").groupBy(F.col("lending_customer_id").alias("source_id")).agg(
        F.count("*").alias("loan_count"), F.sum("principal_amount").alias("principal_amount"), latest
    )
    runs_on = (F.col("policy_status") == "active") & (F.col("coverage_end_date") >= F.lit(as_of))
    policies = stg_policies.groupBy(F.col("policy_holder_id").alias("source_id")).agg(
        F.max("coverage_end_date").alias("last_coverage_end_date"), F.max(runs_on).alias("is_covered")
    )
    lending = current.join(loans, "source_id", "full").withColumn("source_system", F.lit("lending_core"))
    held = lending.unionByName(policies.withColumn("source_system", F.lit("insurance_core")), allowMissingColumns=True)
    people = persons.join(held, ["source_system", "source_id"]).groupBy("person_id").agg(
        F.max("latest_loan").alias("latest_loan"),
        F.sum("loan_count").alias("loan_count"),
        F.sum("principal_amount").cast(MONEY_TOTAL).alias("principal_amount"),
        F.max("last_coverage_end_date").alias("last_coverage_end_date"),
        F.max("is_customer").alias("is_customer"),
        F.coalesce(F.max("is_covered"), F.lit(False)).alias("is_covered"),
    )
    return people.where("is_customer AND loan_count > 0 AND NOT is_covered").select(
        "person_id", "latest_loan.branch_id", "loan_count", "principal_amount", "last_coverage_end_date"
    )
