"""Metrics, serving views and reports over the mart and the facts.

Each metric formula is defined once here as a ``Column`` expression and
reused by the metric tables, the serving views and the reports.  Simple
metrics are sums; derived metrics are ratios of exact decimal totals, cast
to double, NULL when the denominator is 0 or NULL (never an average of
per-row ratios).

Note on two mart metrics: ``total_active_policies`` and
``total_cross_sell_customers`` add up per-branch-month distinct counts, so
they count branch-month slots, not distinct policies or people.  Fact-grain
repayments include failed payments; the mart's repayments do not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_date
from ledgerloom.functions.ratios import safe_ratio
from ledgerloom.operators.drill import side_by_side

# simple mart metrics: metric name -> mart measure it sums
MART_SIMPLE_METRICS = {
    "total_loan_disbursement_amount": "loan_disbursement_amount",
    "total_repayment_amount": "repayment_amount",
    "total_active_policies": "active_policy_count",
    "total_number_of_loans": "number_of_loans",
    "total_claim_amount": "claim_amount",
    "total_cross_sell_customers": "cross_sell_customer_count",
}

# derived mart metrics: metric name -> (numerator metric, denominator metric)
MART_DERIVED_METRICS = {
    "repayment_coverage_ratio": ("total_repayment_amount", "total_loan_disbursement_amount"),
    "claim_to_disbursement_ratio": ("total_claim_amount", "total_loan_disbursement_amount"),
    "avg_disbursement_per_loan": ("total_loan_disbursement_amount", "total_number_of_loans"),
    "cross_sell_per_loan_ratio": ("total_cross_sell_customers", "total_number_of_loans"),
}


def derived(name: str) -> Column:
    num, den = MART_DERIVED_METRICS[name]
    return safe_ratio(F.col(num), F.col(den)).alias(name)


def mart_simple_metrics(
    mart: DataFrame, by: Sequence[str] = ("branch_id",), where: Column | None = None
) -> DataFrame:
    """The six simple metrics summed over mart rows, grouped by ``by``."""
    rows = mart if where is None else mart.where(where)
    return rows.groupBy(*by).agg(
        *[F.sum(measure).alias(metric) for metric, measure in MART_SIMPLE_METRICS.items()]
    )


def mart_derived_metrics(
    mart: DataFrame, by: Sequence[str] = ("branch_id",), where: Column | None = None
) -> DataFrame:
    """The four ratio metrics, from the simple totals of each group."""
    totals = mart_simple_metrics(mart, by, where)
    return totals.select(*by, *[derived(m) for m in MART_DERIVED_METRICS])


def dimension_row_metrics(dim_date: DataFrame, dim_branch: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Row counts of the three dimensions (versions, not entities)."""
    return side_by_side(
        [
            dim_date.agg(F.count(F.lit(1)).alias("calendar_rows")),
            dim_branch.agg(F.count(F.lit(1)).alias("branch_dimension_rows")),
            dim_customer.agg(F.count(F.lit(1)).alias("customer_dimension_rows")),
        ]
    )


def fact_metrics(
    fct_loans: DataFrame, fct_repayments: DataFrame, fct_policies: DataFrame, fct_claims: DataFrame
) -> DataFrame:
    """One row of fact-grain totals; no status filter anywhere."""
    return side_by_side([
        fct_loans.agg(F.sum("loan_disbursement_amount").alias("fct_total_loan_disbursement_amount")),
        fct_repayments.agg(F.sum("repayment_amount").alias("fct_total_repayment_amount")),
        fct_policies.agg(F.sum("premium_amount").alias("fct_total_premium_amount")),
        fct_claims.agg(F.sum("claim_amount").alias("fct_total_claim_amount")),
    ])


def cross_fact_ratio(fct_repayments: DataFrame, fct_loans: DataFrame, by: Sequence[str] = ("branch_id",)) -> DataFrame:
    """Repayment-to-disbursement ratio from two facts, per ``by`` group.

    Each fact is aggregated on its own, then the two small aggregates are
    full-outer joined with NULL-safe key equality.
    """
    rep = fct_repayments.groupBy(*by).agg(F.sum("repayment_amount").alias("fct_total_repayment_amount"))
    dis = fct_loans.groupBy(*by).agg(
        F.sum("loan_disbursement_amount").alias("fct_total_loan_disbursement_amount")
    )
    r, d = rep.alias("r"), dis.alias("d")
    cond = None
    for k in by:
        c = F.col(f"r.{k}").eqNullSafe(F.col(f"d.{k}"))
        cond = c if cond is None else cond & c
    joined = r.join(d, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"r.{k}"), F.col(f"d.{k}")).alias(k) for k in by],
        "fct_total_repayment_amount",
        "fct_total_loan_disbursement_amount",
        safe_ratio(F.col("fct_total_repayment_amount"), F.col("fct_total_loan_disbursement_amount")).alias(
            "fct_repayment_to_disbursement_ratio"
        ),
    )


_GRAINS = {"day": None, "week": "week", "month": "month", "quarter": "quarter", "year": "year"}


def time_bucket(col: Column, grain: str) -> Column:
    """Start date of the ``grain`` period containing a date."""
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {tuple(_GRAINS)}")
    if grain == "day":
        return col
    return F.to_date(F.date_trunc(grain, col))


def metrics_by_time(fct_loans: DataFrame, fct_repayments: DataFrame, grain: str = "month") -> DataFrame:
    """Disbursed and repaid totals per period, each fact on its own default
    time column (disbursement date; UTC date of payment)."""
    name = f"{grain}_start_date" if grain != "day" else "date_day"
    dis = fct_loans.groupBy(time_bucket(F.col("disbursement_date"), grain).alias(name)).agg(
        F.sum("loan_disbursement_amount").alias("fct_total_loan_disbursement_amount")
    )
    rep = fct_repayments.groupBy(time_bucket(utc_date("paid_at"), grain).alias(name)).agg(
        F.sum("repayment_amount").alias("fct_total_repayment_amount")
    )
    return dis.join(rep, name, "full_outer").select(
        name, "fct_total_loan_disbursement_amount", "fct_total_repayment_amount"
    )


def regional_quarterly_performance(mart: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """The ten mart metrics per quarter and city, by each branch's current city."""
    quarters = mart.withColumn("quarter_start_date", time_bucket(F.col("month_start_date"), "quarter"))
    per_branch = quarters.join(dim_branch.where("is_current").select("branch_id", "city"), "branch_id", "left")
    totals = mart_simple_metrics(per_branch, by=("city", "quarter_start_date"))
    return totals.select("*", *[derived(m) for m in MART_DERIVED_METRICS])


# serving views ------------------------------------------------------------


def branch_monthly_kpi_base(mart: DataFrame) -> DataFrame:
    """Every mart row with the six measures as metrics and four ratios."""
    renamed = mart.select(
        "month_start_date",
        "branch_id",
        *[F.col(measure).alias(metric) for metric, measure in MART_SIMPLE_METRICS.items()],
    )
    return renamed.select("*", *[derived(m) for m in MART_DERIVED_METRICS])


def executive_monthly_trend(mart: DataFrame) -> DataFrame:
    """Monthly totals across branches with three ratios of totals."""
    totals = mart_simple_metrics(mart, by=("month_start_date",))
    return totals.select(
        "month_start_date",
        "total_loan_disbursement_amount",
        "total_repayment_amount",
        "total_claim_amount",
        "total_cross_sell_customers",
        derived("repayment_coverage_ratio"),
        derived("claim_to_disbursement_ratio"),
        derived("avg_disbursement_per_loan"),
    )


def branch_risk_watchlist(mart: DataFrame) -> DataFrame:
    """Branch-months with disbursement, their claims and claim ratio."""
    return mart.where(F.col("loan_disbursement_amount") > 0).select(
        "month_start_date",
        "branch_id",
        F.col("claim_amount").alias("total_claim_amount"),
        F.col("loan_disbursement_amount").alias("total_loan_disbursement_amount"),
        safe_ratio(F.col("claim_amount"), F.col("loan_disbursement_amount")).alias(
            "claim_to_disbursement_ratio"
        ),
    )


# reports ------------------------------------------------------------------


def report_monthly_trend(trend: DataFrame) -> DataFrame:
    """The executive trend in ascending month order."""
    return trend.orderBy(F.col("month_start_date").asc())


def report_branch_ranking(kpi_base: DataFrame, report_month) -> DataFrame:
    """One month's branches by disbursement, largest first, ties by id."""
    return (
        kpi_base.where(F.col("month_start_date") == F.lit(report_month))
        .orderBy(F.col("total_loan_disbursement_amount").desc_nulls_last(), F.col("branch_id").asc())
        .select(
            "branch_id",
            "total_loan_disbursement_amount",
            "total_repayment_amount",
            "total_claim_amount",
            "total_cross_sell_customers",
            "repayment_coverage_ratio",
            "claim_to_disbursement_ratio",
            "avg_disbursement_per_loan",
        )
    )


def report_risk_top_k(watchlist: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` riskiest branch-months (a top-k: the limit is the report)."""
    return watchlist.orderBy(
        F.col("claim_to_disbursement_ratio").desc_nulls_last(),
        F.col("total_claim_amount").desc_nulls_last(),
        F.col("month_start_date").asc(),
        F.col("branch_id").asc(),
    ).limit(k)


def report_mart_preview(mart: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most recent branch-month rows of the mart."""
    return mart.orderBy(F.col("month_start_date").desc(), F.col("branch_id").asc()).limit(k)
