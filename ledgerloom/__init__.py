"""ledgerloom: a Spark-native dimensional warehouse for a lender and an insurer.

The package turns raw landing tables from two operational systems (a lending
core and an insurance core) into staged tables, a cross-system customer
identity crosswalk, type-2 dimensions, point-in-time facts, a branch-by-month
KPI mart, metrics, serving views and data-quality reports.

Layout:

* ``functions``  -- ``Column`` expressions (name normalisation, keys, dates, ratios)
* ``operators``  -- generic ``DataFrame -> DataFrame`` building blocks
  (exact dedupe, identity rules, SCD2, as-of join, interval expansion,
  drill-across, quality checks, size-checked broadcast)
* ``sources``    -- landing schemas, load stamping, snapshot/full-refresh/append/
  upsert writers and a versioned table store with an incremental merge
* ``plans``      -- the lending/insurance models composed from the operators
* ``streaming``  -- Structured Streaming micro-batch merge of landing files
"""

from ledgerloom.session import warehouse_session

__all__ = ["warehouse_session"]
