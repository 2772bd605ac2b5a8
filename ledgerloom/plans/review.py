"""Likely matches between lending and insurance customers, for people to review.

The identity rules pair only rows that agree exactly.  Of those left over, a customer and
a policy holder of one snapshot are candidates when they share a phone, however it is
written.  They are scored by the words that their names share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.names import plain_letters, words
from ledgerloom.plans.identity import UNMATCHED_INSURANCE, UNMATCHED_LENDING

#: Pairs of one phone that a task should make; a phone with more is dealt to several.
PAIRS_PER_PART = 100_000


def compared_phone(phone: Column | str) -> Column:
    """A phone without white space, ``+84`` read as ``0``; NULL if it is empty."""
    digits = F.regexp_replace(phone, r"[\s\p{Z}\x85]+", "")
    local = F.regexp_replace(digits, r"^\+84", "0")
    return F.when(local != "", local)


def name_similarity(a: Column | str, b: Column | str) -> Column:
    """Distinct words in both names by those in either; 0 if there are none."""
    left, right = (words(plain_letters(x)) for x in (a, b))
    return F.coalesce(F.try_divide(F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))), F.lit(0.0))


def identity_review_candidates(crosswalk: DataFrame) -> DataFrame:
    """One row per candidate pair, from the newest snapshot in which it pairs."""
    at = ["loaded_at", "phone_number"]
    left_over = crosswalk.withColumn("phone_number", compared_phone("phone_number")).where("phone_number IS NOT NULL")

    def side(method: str, key: str, prefix: str) -> DataFrame:
        return left_over.where(F.col("match_method") == method).select(
            *at, key, F.col("national_id").alias(f"{prefix}_nid"), F.coalesce("normalized_full_name", F.lit("")).alias(f"{prefix}_name")
        )

    customers = side(UNMATCHED_LENDING, "lending_customer_id", "l")
    holders = side(UNMATCHED_INSURANCE, "insurance_policy_holder_id", "h")
    shared = customers.groupBy(*at).agg(F.count("*").alias("m")).join(holders.groupBy(*at).agg(F.count("*").alias("n")), at)
    parts = shared.select(*at, F.ceil(F.col("m") * F.col("n") / PAIRS_PER_PART).cast("int").alias("parts"))
    dealt = customers.join(parts, at).withColumn("part", F.pmod(F.xxhash64("lending_customer_id"), "parts").cast("int")).drop("parts")
    copied = holders.join(parts, at).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    found = F.struct("loaded_at", "phone_number", "l_name", "h_name", (F.col("l_nid") != F.col("h_nid")).alias("conflict"))
    newest = dealt.join(copied, [*at, "part"]).groupBy("lending_customer_id", "insurance_policy_holder_id").agg(F.max(found).alias("pair"))
    return newest.select(
        "lending_customer_id",
        "insurance_policy_holder_id",
        "pair.loaded_at",
        "pair.phone_number",
        name_similarity("pair.l_name", "pair.h_name").alias("name_similarity"),
        F.coalesce("pair.conflict", F.lit(False)).alias("national_id_conflict"),
    )
