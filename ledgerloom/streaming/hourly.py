"""Repayments per branch and hour from a stream of payments.

The stream's state remembers the id of every payment ever delivered, so a copy counts
once however late it comes, and it has no watermark, so a late payment always counts.
Each micro-batch updates the totals of the hours that it changes in a keyed table.  The
state grows with the number of payments: on a large stream keep it on disk by setting
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.

A payment belongs to the branch of its loan; payments on unknown loans are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.keyed import KeyedTable
from ledgerloom.sources.landing import upsert
from ledgerloom.streaming.merge import drain

KEYS = ["branch_id", "hour_start"]


def hourly_totals(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Completed amount, failed payments and all payments per branch and UTC hour."""
    status, amount = F.col("status"), F.col("amount")
    once = payments.dropDuplicates(["repayment_id"])
    return (
        once.join(loans.select("loan_id", "branch_id"), "loan_id")
        .groupBy("branch_id", F.date_trunc("hour", "paid_at").alias("hour_start"))
        .agg(
            F.sum(F.when(status == "completed", amount).otherwise(0)).cast("decimal(24,2)").alias("completed_amount"),
            F.count_if(status == "failed").alias("failed_count"),
            F.count("*").alias("repayment_count"),
        )
    )


def collect_hourly(payments: DataFrame, loans: DataFrame, table: KeyedTable, checkpoint: str, timeout_seconds: float | None = None) -> DataFrame:
    """Drain a stream of payments into ``table``, which is keyed by ``KEYS``."""

    def replace(stored: DataFrame | None, totals: DataFrame) -> DataFrame:
        return totals if stored is None else upsert(stored, totals, KEYS)

    return drain(hourly_totals(payments, loans), table, replace, checkpoint, "update", timeout_seconds)
