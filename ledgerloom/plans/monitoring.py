"""Daily watch over the landing tables: what was loaded, what came late, what is missing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_date

#: When the event of a row happened, for tables whose rows can come late.
EVENT_TIMES = {
    "lending_loan_applications": "applied_at",
    "lending_loans": "created_at",
    "lending_repayments": "paid_at",
    "insurance_claims": "filed_at",
}
LATE = "INTERVAL 48 HOURS"
#: Loads that a table needs before a small one stands out.
KNOWN_LOADS = 3


def daily_loads(table: str, rows: DataFrame) -> DataFrame:
    """Rows and late rows per day with a load.  Only a loan's first load can be late,
    as the later ones bring changes."""
    event = EVENT_TIMES.get(table)
    late = F.lit(None).cast("long")
    if event:
        late = F.count_if(F.col("loaded_at") >= F.col(event) + F.expr(LATE))
    if table == "lending_loans":
        first = rows.groupBy("loan_id").agg(F.min("loaded_at").alias("first_load"))
        rows = rows.join(first, "loan_id")
        late = F.count_if((F.col("loaded_at") == F.col("first_load")) & (F.col("loaded_at") >= F.col(event) + F.expr(LATE)))
    return rows.groupBy(F.lit(table).alias("table_name"), utc_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("row_count"), late.alias("late_row_count")
    )


def monitor_landing_loads(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and day, from its first load to the latest load of any table.

    ``row_count_dropped`` is true on a day with a load if it brought less than half of
    the median load so far, and fewer rows than chance explains (three times the square
    root of the median).  It is true on a day without one if the last load is over one
    and a half times as long ago as any two loads before lay apart.
    """
    loads = reduce(DataFrame.unionByName, [daily_loads(name, rows) for name, rows in tables.items()])
    spans = loads.groupBy("table_name").agg(F.min("load_date").alias("first"))
    days = spans.select("table_name", F.explode(F.sequence("first", loads.agg(F.max("load_date")).scalar())).alias("load_date"))
    in_order = Window.partitionBy("table_name").orderBy("load_date")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    loaded = F.col("row_count").isNotNull()
    watched = (
        days.join(loads, ["table_name", "load_date"], "left")
        .withColumn("last_load", F.max(F.when(loaded, F.col("load_date"))).over(in_order))
        .withColumn("gap", F.when(loaded, F.date_diff("load_date", F.max(F.when(loaded, F.col("load_date"))).over(earlier))))
    )
    usual, known, longest = F.percentile_approx("row_count", 0.5).over(earlier), F.count("row_count").over(earlier), F.max("gap").over(earlier)
    since = F.date_diff("load_date", "last_load")
    low = (known >= KNOWN_LOADS) & (F.col("row_count") < F.least(usual / 2, usual - 3 * F.sqrt(usual)))
    dropped = F.when(loaded, low).otherwise(since > 1.5 * longest)
    return watched.select(
        "table_name",
        "load_date",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        since.alias("days_since_load"),
        F.when(F.col("table_name").isin(*EVENT_TIMES), F.coalesce("late_row_count", F.lit(0))).alias("late_row_count"),
        F.coalesce(dropped, F.lit(False)).alias("row_count_dropped"),
    )
