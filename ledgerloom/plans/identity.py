"""Cross-system customer identity resolution.

Within each snapshot (both rows must carry the same ``loaded_at``):

1. national id: for each non-NULL national id on both sides, one pair, the
   lowest lending customer id with the lowest policy holder id;
2. phone and name: among rows rule 1 left unpaired, one pair per
   ``(phone_number, normalized_full_name)``, again lowest with lowest (made
   even when the two national ids differ);
3. every remaining row becomes ``unmatched_lending`` or
   ``unmatched_insurance``.

National id, phone and name of a crosswalk row are the lending row's values
when non-NULL, else the holder's.  ``master_customer_id`` is the MD5 of a
method-specific text, so it is deterministic across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.identity import lowest_id_pairs, unmatched_rows

NATIONAL_ID = "national_id"
PHONE_AND_NAME = "phone_and_name"
UNMATCHED_LENDING = "unmatched_lending"
UNMATCHED_INSURANCE = "unmatched_insurance"
MATCH_METHODS = (NATIONAL_ID, PHONE_AND_NAME, UNMATCHED_LENDING, UNMATCHED_INSURANCE)

CROSSWALK_COLUMNS = (
    "master_customer_id",
    "lending_customer_id",
    "insurance_policy_holder_id",
    "match_method",
    "loaded_at",
    "national_id",
    "phone_number",
    "normalized_full_name",
)

CUSTOMER_360_COLUMNS = (
    "master_customer_id",
    "lending_customer_id",
    "insurance_policy_holder_id",
    "match_method",
    "national_id",
    "phone_number",
    "normalized_full_name",
    "primary_branch_id",
    "lending_full_name",
    "insurance_full_name",
    "lending_email",
    "insurance_email",
    "record_source",
    "loaded_at",
)

_L = "lending_customer_id"
_H = "policy_holder_id"
_SNAP = ["loaded_at"]


def match_national_id(lending: DataFrame, holders: DataFrame) -> DataFrame:
    """Rule 1 pairs: ``lending_customer_id, insurance_policy_holder_id,
    loaded_at, national_id, match_method``."""
    pairs = lowest_id_pairs(lending, holders, _L, _H, ["national_id"], _SNAP)
    return pairs.select(
        _L,
        F.col(_H).alias("insurance_policy_holder_id"),
        "loaded_at",
        "national_id",
        F.lit(NATIONAL_ID).alias("match_method"),
    )


def match_phone_name(lending: DataFrame, holders: DataFrame, nid_pairs: DataFrame) -> DataFrame:
    """Rule 2 pairs among rows left unpaired by rule 1."""
    rest_l = unmatched_rows(lending, nid_pairs, _L, _SNAP)
    rest_h = unmatched_rows(
        holders, nid_pairs.withColumnRenamed("insurance_policy_holder_id", _H), _H, _SNAP
    )
    pairs = lowest_id_pairs(rest_l, rest_h, _L, _H, ["phone_number", "normalized_full_name"], _SNAP)
    return pairs.select(
        _L,
        F.col(_H).alias("insurance_policy_holder_id"),
        "loaded_at",
        "phone_number",
        "normalized_full_name",
        F.lit(PHONE_AND_NAME).alias("match_method"),
    )


def master_customer_id() -> F.Column:
    """MD5 of the method's identity text (ids as decimal text, NULL as empty)."""
    method = F.col("match_method")
    text = (
        F.when(method == NATIONAL_ID, F.concat(F.lit("nid|"), F.coalesce("national_id", F.lit(""))))
        .when(
            method == PHONE_AND_NAME,
            F.concat(
                F.lit("ph|"),
                F.coalesce("phone_number", F.lit("")),
                F.lit("|"),
                F.coalesce("normalized_full_name", F.lit("")),
            ),
        )
        .when(method == UNMATCHED_LENDING, F.concat(F.lit("len|"), F.col(_L).cast("string")))
        .otherwise(F.concat(F.lit("ins|"), F.col("insurance_policy_holder_id").cast("string")))
    )
    return F.md5(text)


#: Columns that customer 360 takes from each side, and their names there.
_LENDING_SIDE = {
    _L: _L,
    "loaded_at": "loaded_at",
    "l_national_id": "national_id",
    "l_phone_number": "phone_number",
    "l_normalized_full_name": "normalized_full_name",
    "primary_branch_id": "primary_branch_id",
    "lending_full_name": "full_name",
    "lending_email": "email",
}
_HOLDER_SIDE = {
    "insurance_policy_holder_id": _H,
    "loaded_at": "loaded_at",
    "h_national_id": "national_id",
    "h_phone_number": "phone_number",
    "h_normalized_full_name": "normalized_full_name",
    "insurance_full_name": "full_name",
    "insurance_email": "email",
}


def _columns_of(side: dict[str, str]) -> list[Column]:
    return [F.col(source).alias(name) for name, source in side.items()]


def _by_keys(side: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows with all keys, and those that lack one."""
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    return side.where(known), side.where(~known)


def resolve_customers(
    lending: DataFrame,
    holders: DataFrame,
    nid_pairs: DataFrame | None = None,
    phone_pairs: DataFrame | None = None,
) -> DataFrame:
    """Customer 360 rows: the crosswalk plus branch, names and emails.

    ``lending`` and ``holders`` are the staged snapshot tables (one row per
    id per snapshot); the rule outputs may be passed in when already stored.
    The result has one row per crosswalk row; the crosswalk is its projection
    on :data:`CROSSWALK_COLUMNS`.

    Plan: the pair list is joined to both sides on ``(id, loaded_at)``; the
    unpaired rows of each side are found with anti joins.  Every join key is
    non-NULL, so no join partition collects all unmatched rows, and there is
    no m x n candidate join anywhere.  Both joins of a side read the same rows and
    rename them only afterwards, so that Spark shuffles these wide rows once; rows
    without an id are added as they are.
    """
    nid = nid_pairs if nid_pairs is not None else match_national_id(lending, holders)
    phone = phone_pairs if phone_pairs is not None else match_phone_name(lending, holders, nid)
    pairs = nid.select(_L, "insurance_policy_holder_id", "loaded_at", "match_method").unionByName(
        phone.select(_L, "insurance_policy_holder_id", "loaded_at", "match_method")
    )

    held = [_L, "loaded_at"]
    l_known, l_nameless = _by_keys(lending, held)
    h_known, h_nameless = _by_keys(holders, [_H, "loaded_at"])
    found = pairs.withColumnRenamed("insurance_policy_holder_id", _H)
    both = found.join(l_known, held, "inner").select(_H, "match_method", *_columns_of(_LENDING_SIDE))
    newly_named = {name: source for name, source in _HOLDER_SIDE.items() if name != "loaded_at"}
    paired = both.join(h_known, [_H, "loaded_at"], "inner").select("match_method", *_LENDING_SIDE, *_columns_of(newly_named))
    lending_only = l_known.join(found.select(*held), held, "left_anti").unionByName(l_nameless).select(
        *_columns_of(_LENDING_SIDE), F.lit(UNMATCHED_LENDING).alias("match_method")
    )
    holder_only = h_known.join(found.select(_H, "loaded_at"), [_H, "loaded_at"], "left_anti").unionByName(h_nameless).select(
        *_columns_of(_HOLDER_SIDE), F.lit(UNMATCHED_INSURANCE).alias("match_method")
    )
    rows = paired.unionByName(lending_only, allowMissingColumns=True).unionByName(
        holder_only, allowMissingColumns=True
    )
    enriched = rows.select(
        "*",
        F.coalesce("l_national_id", "h_national_id").alias("national_id"),
        F.coalesce("l_phone_number", "h_phone_number").alias("phone_number"),
        F.coalesce("l_normalized_full_name", "h_normalized_full_name").alias("normalized_full_name"),
        F.lit("int_customer_identity_resolution").alias("record_source"),
    )
    return enriched.select(master_customer_id().alias("master_customer_id"), *CUSTOMER_360_COLUMNS[1:])


def crosswalk_of(customer_360: DataFrame) -> DataFrame:
    """The identity crosswalk columns of customer 360 rows."""
    return customer_360.select(*CROSSWALK_COLUMNS)


def match_method_summary(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows per match method, all snapshots counted separately."""
    return crosswalk.groupBy("match_method").agg(F.count(F.lit(1)).alias("row_count"))
