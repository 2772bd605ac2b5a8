"""Generic DataFrame operators.  None of them knows about lending or
insurance: they take column names and return lazy DataFrames."""

from ledgerloom.operators.asof import asof_join, with_next_start
from ledgerloom.operators.drill import drill_across
from ledgerloom.operators.identity import lowest_id_pairs, unmatched_rows
from ledgerloom.operators.intervals import expand_to_months
from ledgerloom.operators.rows import distinct_rows, latest_per_key
from ledgerloom.operators.scd2 import scd2_from_snapshots
from ledgerloom.operators.sizing import broadcast_if_bounded, reuse

__all__ = [
    "asof_join",
    "broadcast_if_bounded",
    "distinct_rows",
    "drill_across",
    "expand_to_months",
    "latest_per_key",
    "lowest_id_pairs",
    "reuse",
    "scd2_from_snapshots",
    "unmatched_rows",
    "with_next_start",
]
