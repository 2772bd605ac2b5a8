"""Conformed dimensions: calendar, branch (type 2) and customer (type 2)."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_of_literal, date_key, iso_day_of_week, month_start
from ledgerloom.operators.scd2 import scd2_from_snapshots

DIM_BRANCH_COLUMNS = (
    "branch_key",
    "branch_id",
    "branch_name",
    "city",
    "opened_at",
    "record_source",
    "source_system",
    "valid_from_ts",
    "valid_to_ts",
    "is_current",
    "version_number",
    "loaded_at",
)

DIM_CUSTOMER_COLUMNS = (
    "customer_key",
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
    "valid_from_ts",
    "valid_to_ts",
    "is_current",
    "version_number",
    "loaded_at",
)

CUSTOMER_TRACKED = (
    "match_method",
    "national_id",
    "phone_number",
    "normalized_full_name",
    "primary_branch_id",
    "lending_full_name",
    "insurance_full_name",
    "lending_email",
    "insurance_email",
)


@dataclass(frozen=True)
class Calendar:
    """An inclusive, contiguous range of calendar days."""

    start: dt.date
    end: dt.date

    @classmethod
    def around(cls, as_of: dt.datetime, days: int = 800) -> Calendar:
        """The run date plus and minus ``days`` days (1,601 days by default)."""
        today = as_of.astimezone(dt.timezone.utc).date()
        return cls(today - dt.timedelta(days=days), today + dt.timedelta(days=days))

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def contains(self, day_col) -> F.Column:
        """True when the date column is a calendar day."""
        return day_col.between(F.lit(self.start), F.lit(self.end))

    def contains_instant(self, ts_col) -> F.Column:
        """True when a timestamp falls on a calendar day (UTC).

        Written as a half-open range on the raw column rather than on its
        date: no per-row conversion, and wherever the predicate reaches a
        Parquet scan it can skip row groups by min/max statistics.
        """
        lo = dt.datetime.combine(self.start, dt.time())
        hi = dt.datetime.combine(self.end + dt.timedelta(days=1), dt.time())
        return (ts_col >= F.lit(lo.isoformat(sep=" ")).cast("timestamp")) & (
            ts_col < F.lit(hi.isoformat(sep=" ")).cast("timestamp")
        )


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """One row per calendar day, generated in parallel from ``spark.range``."""
    days = spark.range(calendar.n_days).select(
        F.date_add(F.lit(calendar.start), F.col("id").cast("int")).alias("date_day")
    )
    d = F.col("date_day")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date_day"),
        iso_day_of_week(d).alias("iso_day_of_week"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).alias("year_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "yyyy-MM").alias("year_month_label"),
        month_start(d).alias("month_start_date"),
        (iso_day_of_week(d) >= 6).alias("is_weekend"),
    )


def dim_branch(stg_branches: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type-2 branches tracking name, city and opening time."""
    versions = scd2_from_snapshots(
        stg_branches,
        key="branch_id",
        tracked=["branch_name", "city", "opened_at"],
        surrogate_name="branch_key",
    )
    return versions.withColumn("loaded_at", as_of_literal(as_of)).select(*DIM_BRANCH_COLUMNS)


def dim_customer(customer_360: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type-2 customers keyed by master id; source ids are not tracked.

    A superseded master is never closed, so one person can have several
    current rows (one per master id they were known under).
    """
    versions = scd2_from_snapshots(
        customer_360,
        key="master_customer_id",
        tracked=list(CUSTOMER_TRACKED),
        surrogate_name="customer_key",
    )
    return versions.withColumn("loaded_at", as_of_literal(as_of)).select(*DIM_CUSTOMER_COLUMNS)
