"""Publishing serving views over a stored mart, and reconciling them.

View definitions are ``{name, type, sql}`` entries whose SQL reads
``{source_relation}``.  The SQL is generated from the metric definitions in
:mod:`ledgerloom.plans.semantic`, so each formula is written once.  The
whole definition list is validated before any view is created.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.drill import side_by_side
from ledgerloom.plans.semantic import MART_DERIVED_METRICS, MART_SIMPLE_METRICS
from ledgerloom.plans.warehouse import STORED_MODELS, Warehouse
from ledgerloom.sources.store import materialize, run_concurrently

SEMANTIC_NAMESPACE = "semantic"
VIEW_NAMES = ("branch_monthly_kpi_base", "executive_monthly_trend", "branch_risk_watchlist")

#: Layer -> published model -> its name in the warehouse.
MODEL_LAYERS = {
    "staging": {
        name: name
        for name in (
            "stg_lending_branches",
            "stg_lending_customers",
            "stg_lending_loan_applications",
            "stg_lending_loans",
            "stg_lending_repayments",
            "stg_insurance_policy_holders",
            "stg_insurance_policies",
            "stg_insurance_claims",
        )
    },
    "intermediate": {
        "int_customer_identity_resolution": "customer_identity_crosswalk",
        "int_customer_360": "customer_360",
        "int_daily_loan_cashflow": "int_daily_loan_cashflow",
        "int_policy_claim_summary": "int_policy_claim_summary",
    },
    "marts": {
        name: name
        for name in (
            "dim_date",
            "dim_branch",
            "dim_customer",
            "fct_loan_disbursement",
            "fct_repayment",
            "fct_policy",
            "fct_claim",
            "mart_branch_monthly_performance",
        )
    },
}


def publish_models(warehouse: Warehouse, root: str) -> DataFrame:
    """Publish every model in its layer and report ``layer, model_name, kind,
    row_count``, counted from what was published.

    Marts and staged loans are tables stored under ``root``; the rest are views.
    Models published earlier are replaced.

    Each group of models reads those published before it, so nothing is built twice.
    """
    layer_of = {name: layer for layer, names in MODEL_LAYERS.items() for name in names}
    source_of = {name: source for names in MODEL_LAYERS.values() for name, source in names.items()}
    kind_of = {name: "table" if layer == "marts" or name == "stg_lending_loans" else "view" for name, layer in layer_of.items()}
    plan_of = {"int_customer_360": "resolved_customers", "dim_customer": "customer_versions"}

    def publish(name: str, model: DataFrame) -> tuple[str, DataFrame]:
        layer = layer_of[name]
        return source_of[name], materialize(model, layer, name, kind_of[name], f"{root}/{layer}/{name}")

    dimensions, *later = STORED_MODELS
    first = (*MODEL_LAYERS["staging"], "int_customer_360")
    second = (*[n for n in MODEL_LAYERS["intermediate"] if n not in first], *dimensions)
    found: dict[str, DataFrame] = {}
    for group in (first, second, *later):
        models = [(n, getattr(warehouse, plan_of.get(n, source_of[n]))) for n in group]
        published = dict(run_concurrently([partial(publish, *m) for m in models]))
        warehouse.take(published)
        found.update(published)
    counts = [
        found[source_of[name]].agg(F.count("*").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("model_name"), F.lit(kind_of[name]).alias("kind"), "row_count"
        )
        for name, layer in layer_of.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _ratio_sql(num: str, den: str) -> str:
    return (
        f"CASE WHEN CAST({den} AS DOUBLE) <> 0 "
        f"THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"
    )


def view_definitions() -> list[dict[str, str]]:
    """The three serving views as SQL over ``{source_relation}``."""
    renames = ",\n  ".join(f"{measure} AS {metric}" for metric, measure in MART_SIMPLE_METRICS.items())
    measure_of = dict(MART_SIMPLE_METRICS)
    ratios_row = ",\n  ".join(
        f"{_ratio_sql(measure_of[n], measure_of[d])} AS {name}" for name, (n, d) in MART_DERIVED_METRICS.items()
    )
    kpi = f"SELECT month_start_date, branch_id,\n  {renames},\n  {ratios_row}\nFROM {{source_relation}}"

    sums = {m: f"SUM({measure})" for m, measure in MART_SIMPLE_METRICS.items()}
    trend_ratios = ",\n  ".join(
        f"{_ratio_sql(sums[n], sums[d])} AS {name}"
        for name, (n, d) in MART_DERIVED_METRICS.items()
        if name != "cross_sell_per_loan_ratio"
    )
    trend = (
        "SELECT month_start_date,\n"
        f"  {sums['total_loan_disbursement_amount']} AS total_loan_disbursement_amount,\n"
        f"  {sums['total_repayment_amount']} AS total_repayment_amount,\n"
        f"  {sums['total_claim_amount']} AS total_claim_amount,\n"
        f"  {sums['total_cross_sell_customers']} AS total_cross_sell_customers,\n"
        f"  {trend_ratios}\n"
        "FROM {source_relation}\nGROUP BY month_start_date"
    )
    watch = (
        "SELECT month_start_date, branch_id,\n"
        "  claim_amount AS total_claim_amount,\n"
        "  loan_disbursement_amount AS total_loan_disbursement_amount,\n"
        f"  {_ratio_sql('claim_amount', 'loan_disbursement_amount')} AS claim_to_disbursement_ratio\n"
        "FROM {source_relation}\nWHERE loan_disbursement_amount > 0"
    )
    return [
        {"name": "branch_monthly_kpi_base", "type": "view", "sql": kpi},
        {"name": "executive_monthly_trend", "type": "view", "sql": trend},
        {"name": "branch_risk_watchlist", "type": "view", "sql": watch},
    ]


def validate_definitions(definitions: Sequence[Mapping[str, str]]) -> None:
    """Reject an empty list, entries without name or SQL, and non-views."""
    if not definitions:
        raise ValueError("no view definitions given")
    for i, d in enumerate(definitions):
        if not str(d.get("name") or "").strip():
            raise ValueError(f"definition {i} has no name")
        if not str(d.get("sql") or "").strip():
            raise ValueError(f"definition {d.get('name')!r} has no SQL")
        if str(d.get("type", "view")).strip().lower() != "view":
            raise ValueError(f"definition {d.get('name')!r} is of type {d.get('type')!r}, not view")


def publish_semantic_views(
    spark: SparkSession,
    mart: DataFrame,
    mart_path: str,
    definitions: Sequence[Mapping[str, str]] | None = None,
    namespace: str = SEMANTIC_NAMESPACE,
) -> DataFrame:
    """Store the mart at ``mart_path``, create or replace each view in
    ``namespace`` over it, and return ``view_name, row_count``."""
    defs = view_definitions() if definitions is None else list(definitions)
    validate_definitions(defs)
    mart.write.mode("overwrite").parquet(mart_path)
    source = f"parquet.`{mart_path}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for d in defs:
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{d['name']} AS "
            + d["sql"].format(source_relation=source)
        )
    counts = [
        spark.table(f"{namespace}.{d['name']}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(d["name"]).alias("view_name"), "row_count"
        )
        for d in defs
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def reconcile_semantic_totals(
    spark: SparkSession,
    mart: DataFrame,
    namespace: str = SEMANTIC_NAMESPACE,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Compare mart totals with the published monthly trend view.

    Both sides are one-row aggregates (0 when empty) placed side by side;
    ``passed`` also requires every published view to exist.
    """
    exist = all(spark.catalog.tableExists(f"{namespace}.{v}") for v in VIEW_NAMES)
    money = "decimal(34,2)"
    zero = F.lit(0).cast(money)
    mart_side = mart.agg(
        F.coalesce(F.sum("loan_disbursement_amount").cast(money), zero).alias("mart_disbursed"),
        F.coalesce(F.sum("repayment_amount").cast(money), zero).alias("mart_repaid"),
        F.coalesce(F.sum("claim_amount").cast(money), zero).alias("mart_claimed"),
    )
    trend = spark.table(f"{namespace}.executive_monthly_trend")
    view_side = trend.agg(
        F.coalesce(F.sum("total_loan_disbursement_amount").cast(money), zero).alias("view_disbursed"),
        F.coalesce(F.sum("total_repayment_amount").cast(money), zero).alias("view_repaid"),
        F.coalesce(F.sum("total_claim_amount").cast(money), zero).alias("view_claimed"),
    )
    out = side_by_side([mart_side, view_side]).select(
        "mart_disbursed",
        "view_disbursed",
        "mart_repaid",
        "view_repaid",
        "mart_claimed",
        "view_claimed",
        F.lit(exist).alias("views_exist"),
        (
            (F.col("mart_disbursed") == F.col("view_disbursed"))
            & (F.col("mart_repaid") == F.col("view_repaid"))
            & (F.col("mart_claimed") == F.col("view_claimed"))
            & F.lit(exist)
        ).alias("passed"),
    )
    if raise_on_failure and not out.first()["passed"]:
        raise RuntimeError("semantic totals do not reconcile with the mart")
    return out
