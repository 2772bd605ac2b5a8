"""Totals and ratios of declared metrics, grouped and filtered on request.

A metric belongs to one model.  It can be grouped and filtered by columns of
that model and of the models that its rows refer to: a repayment has the
attributes of its loan, its customer and its branch.  References are
many-to-one, so they never multiply an amount; a row that refers to nothing has
NULL attributes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_date
from ledgerloom.functions.ratios import safe_ratio
from ledgerloom.operators.drill import drill_across
from ledgerloom.plans.semantic import MART_DERIVED_METRICS, MART_SIMPLE_METRICS, time_bucket
from ledgerloom.plans.warehouse import Warehouse

MART = "mart_branch_monthly_performance"


@dataclass(frozen=True)
class Model:
    """Attributes of a model's own rows, the keys by which they refer to other
    models, and the column that dates them."""

    attributes: tuple[str, ...]
    keys: tuple[str, ...] = ()
    time: str | None = None


MODELS = {
    "fct_loan_disbursement": Model(("branch_id", "loan_status"), ("customer_key", "branch_key"), "disbursement_date"),
    "fct_repayment": Model(("branch_id", "repayment_status"), ("loan_id", "customer_key", "branch_key"), "paid_at"),
    "fct_policy": Model(("product_type", "policy_status"), ("customer_key",), "coverage_start_date"),
    "fct_claim": Model(("claim_status",), ("policy_id", "customer_key"), "filed_at"),
    "dim_date": Model(("year_number", "month_number", "is_weekend"), time="date_day"),
    "dim_branch": Model(("branch_id", "branch_name", "city", "is_current")),
    "dim_customer": Model(("primary_branch_id", "match_method", "is_current")),
    MART: Model(("branch_id",), time="month_start_date"),
}

#: Stands for the day of a fact's own time, by which it refers to the calendar.
DAY = "calendar_day"

#: Key -> the model that it refers to, and the attributes found there.
REFERENCES = {
    "loan_id": ("fct_loan_disbursement", ("loan_status",)),
    "policy_id": ("fct_policy", ("product_type", "policy_status")),
    "customer_key": ("dim_customer", ("primary_branch_id", "match_method")),
    "branch_key": ("dim_branch", ("branch_name", "city")),
    DAY: ("dim_date", ("year_number", "month_number", "month_name", "year_month_label", "iso_day_of_week", "is_weekend")),
}

#: Metric -> its model and the column that it adds up (None counts rows).
TOTALS = {
    "fct_total_loan_disbursement_amount": ("fct_loan_disbursement", "loan_disbursement_amount"),
    "fct_total_repayment_amount": ("fct_repayment", "repayment_amount"),
    "fct_total_premium_amount": ("fct_policy", "premium_amount"),
    "fct_total_claim_amount": ("fct_claim", "claim_amount"),
    "claim_count": ("fct_claim", None),
    "calendar_rows": ("dim_date", None),
    "branch_dimension_rows": ("dim_branch", None),
    "customer_dimension_rows": ("dim_customer", None),
    **{metric: (MART, measure) for metric, measure in MART_SIMPLE_METRICS.items()},
}

#: Metric -> the totals that it divides.
RATIOS = {
    "fct_repayment_to_disbursement_ratio": ("fct_total_repayment_amount", "fct_total_loan_disbursement_amount"),
    **MART_DERIVED_METRICS,
}


def _references(model: str, attributes: Sequence[str], grain: str | None) -> dict[str, list[str]]:
    """The attributes to fetch by each key; an error if one can't be reached."""
    found: dict[str, list[str]] = {}
    for name in attributes:
        if name not in MODELS[model].attributes:
            days = (DAY,) if model.startswith("fct_") else ()
            key = next((k for k in (*MODELS[model].keys, *days) if name in REFERENCES[k][1]), None)
            if key is None:
                raise ValueError(f"metrics of {model} can't be split by {name}")
            found.setdefault(key, []).append(name)
    if grain and (MODELS[model].time is None or (model == MART and grain in ("day", "week"))):
        raise ValueError(f"metrics of {model} can't be split by {grain}")
    return found


def _totals(
    warehouse: Warehouse, model: str, metrics: Sequence[str], by: Sequence[str], bucket: str | None, grain: str | None, where: Mapping[str, Sequence]
) -> DataFrame:
    """Totals of one model.

    Rows are added up before each reference is looked up, so a busy customer and
    the rows without one are few rows by then.
    """
    attributes = list(dict.fromkeys([*by, *where]))
    references = _references(model, attributes, grain)
    rows = getattr(warehouse, model)
    if grain:
        rows = rows.withColumn(bucket, time_bucket(utc_date(MODELS[model].time), grain))
    if DAY in references:
        rows = rows.withColumn(DAY, utc_date(MODELS[model].time))
    kept = [a for a in attributes if a in MODELS[model].attributes] + ([bucket] if grain else [])
    for name in set(where) & set(kept):
        rows = rows.where(F.col(name).isin(*where[name]))
    measures = [(F.sum(column) if (column := TOTALS[m][1]) else F.count("*")).alias(m) for m in metrics]
    keys = list(references)
    rows = rows.groupBy(*kept, *keys).agg(*measures)
    types = dict(rows.dtypes)
    while keys:
        key = keys.pop(0)
        target, names = REFERENCES[key][0], references[key]
        lookup = getattr(warehouse, target).withColumnRenamed("date_day", DAY) if key == DAY else getattr(warehouse, target)
        rows = rows.join(lookup.select(key, *names), key, "left")
        for name in set(where) & set(names):
            rows = rows.where(F.col(name).isin(*where[name]))
        kept += names
        rows = rows.groupBy(*kept, *keys).agg(*[F.sum(m).alias(m) for m in metrics])
    groups = [*([bucket] if grain else []), *by]
    return rows.groupBy(*groups).agg(*[F.sum(m).cast(types[m]).alias(m) for m in metrics])


def metric_request(
    warehouse: Warehouse, metrics: Sequence[str], by: Sequence[str] = (), grain: str | None = None, where: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """``metrics`` per group of the attributes ``by`` and the period ``grain``
    (``day``, ``week``, ``month``, ``quarter`` or ``year``).

    ``where`` maps attributes to the values to keep; rows with NULL fail.  A
    group has a row if any metric has rows there, and NULL for the others.
    Undeclared metrics, and attributes that a metric can't reach, raise
    ``ValueError`` before anything runs.
    """
    unknown = [m for m in metrics if m not in TOTALS and m not in RATIOS]
    if unknown or not metrics:
        raise ValueError(f"no such metrics: {unknown}")
    needed = dict.fromkeys(t for m in metrics for t in RATIOS.get(m, (m,)))
    per_model: dict[str, list[str]] = {}
    for total in needed:
        per_model.setdefault(TOTALS[total][0], []).append(total)
    bucket = "date_day" if grain == "day" else f"{grain}_start_date"
    for model in per_model:
        _references(model, [*by, *(where or {})], grain)
    found = [_totals(warehouse, model, names, by, bucket, grain, where or {}) for model, names in per_model.items()]
    groups = [*([bucket] if grain else []), *by]
    aligned = drill_across(found, groups, dict.fromkeys(needed))
    values = [safe_ratio(*map(F.col, RATIOS[m])).alias(m) if m in RATIOS else m for m in metrics]
    return aligned.select(*groups, *values)
