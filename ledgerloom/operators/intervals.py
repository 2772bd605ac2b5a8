"""Expansion of day intervals to the calendar months they touch.

The naive form joins every interval to every calendar day it covers (a
range join that Spark plans as a nested loop) and then truncates days to
months.  Here each interval is clipped to the calendar and expanded directly
to its months with ``explode(sequence(...))``: about 30 times fewer rows, no
join, and the work stays inside the interval's own task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_to_months(
    df: DataFrame,
    start: str,
    end: str,
    calendar_start: dt.date,
    calendar_end: dt.date,
    month_col: str = "month_start_date",
) -> DataFrame:
    """One row per (input row, month containing a covered calendar day).

    Both ends are inclusive; an interval ending before it starts covers
    nothing, and days outside ``[calendar_start, calendar_end]`` are not
    calendar days.  Filtering on the clipped dates happens before the month
    truncation, so ``sequence`` never runs backwards.
    """
    lo = F.greatest(F.col(start), F.lit(calendar_start))
    hi = F.least(F.col(end), F.lit(calendar_end))
    clipped = df.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
    months = F.sequence(
        F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH")
    )
    return clipped.withColumn(month_col, F.explode(months)).drop("_lo", "_hi")
