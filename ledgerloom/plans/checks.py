"""Declared test suites, table-level checks and data contracts.

Three suites guard the warehouse:

* source tests on the landing tables (not-null, unique, compound unique,
  accepted values, relationships);
* mart tests on dimensions, facts and the mart (adding type-2 overlap tests);
* table-level checks on landing tables (missing, duplicate, valid values,
  email regex, minimum, freshness).

Each suite evaluates to one report row per declared test.  Row-predicate
tests of one table are folded into a single aggregation pass over that
table.  Keyed tests (unique, compound unique, relationships) read each
table once: every row is exploded into one ``(test, key)`` entry per test,
so all uniqueness tests share one shuffle and all relationship tests one
anti join, however many tests are declared.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_of_literal
from ledgerloom.operators.quality import EMAIL_PATTERN, check_scd2_overlap

REPORT_COLUMNS = ("test_name", "table_name", "column_name", "test_type", "failures", "passed")

# accepted status values of the operational systems
STATUS_VALUES = {
    "lending_loan_applications": ("pending", "approved", "rejected"),
    "lending_loans": ("active", "closed", "defaulted"),
    "lending_repayments": ("completed", "failed"),
    "insurance_policies": ("active", "lapsed", "cancelled"),
    "insurance_claims": ("open", "approved", "denied", "closed"),
}


@dataclass(frozen=True)
class Test:
    """One declared test.  ``kind`` is not_null, unique, unique_combination,
    accepted_values, relationships or scd2_overlap."""

    table: str
    kind: str
    columns: tuple[str, ...]
    values: tuple = ()
    parent: tuple[str, str] | None = None
    extra: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        target = f"__{self.parent[0]}" if self.parent else ""
        return f"{self.kind}__{self.table}__{'__'.join(self.columns)}{target}"


def _nn(table: str, *cols: str) -> list[Test]:
    return [Test(table, "not_null", (c,)) for c in cols]


def _uq(table: str, col: str) -> list[Test]:
    return [Test(table, "unique", (col,)), Test(table, "not_null", (col,))]


def _rel(table: str, col: str, parent: str, field_: str) -> Test:
    return Test(table, "relationships", (col,), parent=(parent, field_))


def _av(table: str, col: str, values: Sequence) -> Test:
    return Test(table, "accepted_values", (col,), values=tuple(values))


# The 47 tests declared on the landing tables, table by table.
SOURCE_TESTS: tuple[Test, ...] = (
    Test("lending_branches", "unique_combination", ("branch_id", "loaded_at")),
    *_nn("lending_branches", "branch_id", "branch_name", "city"),
    Test("lending_customers", "unique_combination", ("customer_id", "loaded_at")),
    *_nn("lending_customers", "customer_id", "phone_number", "full_name", "primary_branch_id"),
    _rel("lending_customers", "primary_branch_id", "lending_branches", "branch_id"),
    *_uq("lending_loan_applications", "application_id"),
    *_nn("lending_loan_applications", "status"),
    _av("lending_loan_applications", "status", STATUS_VALUES["lending_loan_applications"]),
    *_nn("lending_loan_applications", "customer_id"),
    _rel("lending_loan_applications", "customer_id", "lending_customers", "customer_id"),
    _rel("lending_loan_applications", "branch_id", "lending_branches", "branch_id"),
    *_uq("lending_loans", "loan_id"),
    *_nn("lending_loans", "status"),
    _av("lending_loans", "status", STATUS_VALUES["lending_loans"]),
    *_nn("lending_loans", "customer_id"),
    _rel("lending_loans", "customer_id", "lending_customers", "customer_id"),
    *_nn("lending_loans", "branch_id"),
    _rel("lending_loans", "branch_id", "lending_branches", "branch_id"),
    _rel("lending_loans", "application_id", "lending_loan_applications", "application_id"),
    *_uq("lending_repayments", "repayment_id"),
    _av("lending_repayments", "status", STATUS_VALUES["lending_repayments"]),
    *_nn("lending_repayments", "loan_id"),
    _rel("lending_repayments", "loan_id", "lending_loans", "loan_id"),
    Test("insurance_policy_holders", "unique_combination", ("policy_holder_id", "loaded_at")),
    *_nn("insurance_policy_holders", "policy_holder_id", "phone_number", "full_name"),
    *_uq("insurance_policies", "policy_id"),
    *_uq("insurance_policies", "policy_number"),
    _av("insurance_policies", "status", STATUS_VALUES["insurance_policies"]),
    *_nn("insurance_policies", "policy_holder_id"),
    _rel("insurance_policies", "policy_holder_id", "insurance_policy_holders", "policy_holder_id"),
    *_uq("insurance_claims", "claim_id"),
    _av("insurance_claims", "status", STATUS_VALUES["insurance_claims"]),
    *_nn("insurance_claims", "policy_id"),
    _rel("insurance_claims", "policy_id", "insurance_policies", "policy_id"),
)


def _scd2_tests(table: str, key: str, surrogate: str) -> list[Test]:
    return [
        Test(table, "scd2_overlap", (key,), extra={"start": "valid_from_ts", "end": "valid_to_ts"}),
        Test(table, "unique_combination", (key, "valid_from_ts")),
        *_uq(table, surrogate),
        *_nn(table, key, "valid_from_ts", "is_current"),
        _av(table, "is_current", (True, False)),
        *_nn(table, "version_number"),
    ]


# The 42 tests declared on dimensions, facts and the mart.
MART_TESTS: tuple[Test, ...] = (
    *_uq("dim_date", "date_key"),
    *_uq("dim_date", "date_day"),
    *_scd2_tests("dim_branch", "branch_id", "branch_key"),
    *_scd2_tests("dim_customer", "master_customer_id", "customer_key"),
    *_uq("fct_loan_disbursement", "loan_id"),
    *_nn("fct_loan_disbursement", "customer_key"),
    _rel("fct_loan_disbursement", "customer_key", "dim_customer", "customer_key"),
    *_nn("fct_loan_disbursement", "branch_key"),
    _rel("fct_loan_disbursement", "branch_key", "dim_branch", "branch_key"),
    *_nn("fct_loan_disbursement", "disbursement_date_key"),
    _rel("fct_loan_disbursement", "disbursement_date_key", "dim_date", "date_key"),
    *_uq("fct_repayment", "repayment_id"),
    *_nn("fct_repayment", "customer_key"),
    _rel("fct_repayment", "customer_key", "dim_customer", "customer_key"),
    *_uq("fct_policy", "policy_id"),
    *_uq("fct_claim", "claim_id"),
    *_uq("mart_branch_monthly_performance", "branch_month_sk"),
    *_nn("mart_branch_monthly_performance", "branch_id", "month_start_date"),
)


def _row_predicate(test: Test) -> Column | None:
    """Failing-row predicate for tests decidable row by row."""
    c = F.col(test.columns[0])
    if test.kind == "not_null":
        return c.isNull()
    if test.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(test.values))
    return None


def _key_text(cols: Sequence[str]) -> Column:
    """One comparable text per key value; a tuple keeps its NULLs apart."""
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def _stacked_keys(parts: dict[str, list], tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(test, key)`` rows for several tests, one scan per table: each row
    of a table is exploded into one entry per test that reads it.  Entries
    with a NULL key are dropped where the test ignores NULLs."""
    stacked = None
    for table, specs in parts.items():
        entries = []
        for idx, cols, skip_null in specs:
            entry = F.struct(F.lit(idx).alias("test"), _key_text(cols).alias("key"))
            if skip_null:
                entry = F.when(F.col(cols[0]).isNotNull(), entry)
            entries.append(entry)
        rows = (
            tables[table]
            .select(F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e").isNotNull())
            .select("e.test", "e.key")
        )
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def _keyed_failures(tests: Sequence[Test], tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Failures of all uniqueness and relationship tests, as ``(test, n)``.

    Uniqueness: all tests share one aggregation over ``(test, key)``.
    Relationships: child keys are counted per ``(test, key)`` (failures count
    child rows) and one anti join against the stacked parent keys finds the
    orphans of every test.
    """
    uniq: dict[str, list] = {}
    child: dict[str, list] = {}
    parent: dict[str, list] = {}
    for i, t in enumerate(tests):
        if t.kind == "unique":
            uniq.setdefault(t.table, []).append((i, t.columns, True))
        elif t.kind == "unique_combination":
            uniq.setdefault(t.table, []).append((i, t.columns, False))
        elif t.kind == "relationships":
            child.setdefault(t.table, []).append((i, t.columns, True))
            parent.setdefault(t.parent[0], []).append((i, (t.parent[1],), True))
    parts = []
    if uniq:
        parts.append(
            _stacked_keys(uniq, tables)
            .groupBy("test", "key")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .groupBy("test")
            .agg(F.count(F.lit(1)).alias("n"))
        )
    if child:
        keys = _stacked_keys(child, tables).groupBy("test", "key").agg(F.count(F.lit(1)).alias("rows"))
        known = _stacked_keys(parent, tables).distinct()
        parts.append(
            keys.join(known, ["test", "key"], "left_anti").groupBy("test").agg(F.sum("rows").alias("n"))
        )
    return parts


def _overlap_failures(test: Test, tables: Mapping[str, DataFrame], idx: int) -> DataFrame:
    bad = check_scd2_overlap(tables[test.table], test.columns[0], test.extra["start"], test.extra["end"])
    return bad.agg(F.count(F.lit(1)).alias("n")).select(F.lit(idx).alias("test"), "n")


def run_tests(tests: Sequence[Test], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate declared tests into one report row each.

    Row-predicate tests of a table share one aggregation over it; keyed
    tests share one scan per table and one shuffle per kind.
    """
    spark = next(iter(tables.values())).sparkSession
    counts: list[DataFrame] = []
    by_table: dict[str, list[int]] = {}
    for i, t in enumerate(tests):
        if _row_predicate(t) is not None:
            by_table.setdefault(t.table, []).append(i)
        elif t.kind == "scd2_overlap":
            counts.append(_overlap_failures(t, tables, i))
    for table, idxs in by_table.items():
        agg = tables[table].agg(*[F.count_if(_row_predicate(tests[i])).alias(f"c{i}") for i in idxs])
        stack = F.explode(
            F.array(*[F.struct(F.lit(i).alias("test"), F.col(f"c{i}").alias("n")) for i in idxs])
        )
        counts.append(agg.select(stack.alias("e")).select("e.test", "e.n"))
    counts.extend(_keyed_failures(tests, tables))
    found = counts[0]
    for c in counts[1:]:
        found = found.unionByName(c)
    meta = spark.createDataFrame(
        [(i, t.name, t.table, ",".join(t.columns), t.kind) for i, t in enumerate(tests)],
        "test int, test_name string, table_name string, column_name string, test_type string",
    )
    report = meta.join(found.groupBy("test").agg(F.sum("n").alias("n")), "test", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return report.orderBy("test").select(
        "test_name", "table_name", "column_name", "test_type", n.alias("failures"), (n == 0).alias("passed")
    )


# table-level checks -------------------------------------------------------

CHECK_COLUMNS = ("table_name", "check", "observed", "passed")


@dataclass(frozen=True)
class TableCheck:
    """One table-level check: missing, duplicate, valid_values, regex,
    minimum or freshness."""

    table: str
    kind: str
    column: str
    values: tuple = ()

    @property
    def name(self) -> str:
        return f"{self.kind}({self.column})"


def _missing(table: str, *cols: str) -> list[TableCheck]:
    return [TableCheck(table, "missing", c) for c in cols]


# The 81 table-level checks on the landing tables, table by table.
TABLE_CHECKS: tuple[TableCheck, ...] = (
    *_missing("lending_branches", "branch_id"),
    TableCheck("lending_branches", "duplicate", "branch_id"),
    *_missing("lending_branches", "branch_name", "city", "opened_at", "loaded_at"),
    TableCheck("lending_branches", "freshness", "loaded_at"),
    *_missing("lending_customers", "customer_id"),
    TableCheck("lending_customers", "duplicate", "customer_id"),
    *_missing("lending_customers", "phone_number", "full_name", "primary_branch_id", "created_at", "loaded_at"),
    TableCheck("lending_customers", "freshness", "loaded_at"),
    TableCheck("lending_customers", "regex", "email"),
    *_missing("lending_loan_applications", "application_id"),
    TableCheck("lending_loan_applications", "duplicate", "application_id"),
    *_missing("lending_loan_applications", "customer_id", "branch_id", "amount_requested"),
    TableCheck("lending_loan_applications", "minimum", "amount_requested"),
    *_missing("lending_loan_applications", "status"),
    TableCheck("lending_loan_applications", "valid_values", "status", STATUS_VALUES["lending_loan_applications"]),
    *_missing("lending_loan_applications", "applied_at", "loaded_at"),
    TableCheck("lending_loan_applications", "freshness", "loaded_at"),
    *_missing("lending_loans", "loan_id"),
    TableCheck("lending_loans", "duplicate", "loan_id"),
    *_missing("lending_loans", "customer_id", "branch_id", "principal_amount"),
    TableCheck("lending_loans", "minimum", "principal_amount"),
    *_missing("lending_loans", "status"),
    TableCheck("lending_loans", "valid_values", "status", STATUS_VALUES["lending_loans"]),
    *_missing("lending_loans", "disbursement_date", "created_at", "loaded_at"),
    TableCheck("lending_loans", "freshness", "loaded_at"),
    *_missing("lending_repayments", "repayment_id"),
    TableCheck("lending_repayments", "duplicate", "repayment_id"),
    *_missing("lending_repayments", "loan_id", "amount"),
    TableCheck("lending_repayments", "minimum", "amount"),
    *_missing("lending_repayments", "paid_at", "status"),
    TableCheck("lending_repayments", "valid_values", "status", STATUS_VALUES["lending_repayments"]),
    *_missing("lending_repayments", "loaded_at"),
    TableCheck("lending_repayments", "freshness", "loaded_at"),
    *_missing("insurance_policy_holders", "policy_holder_id"),
    TableCheck("insurance_policy_holders", "duplicate", "policy_holder_id"),
    *_missing("insurance_policy_holders", "phone_number", "full_name", "created_at", "loaded_at"),
    TableCheck("insurance_policy_holders", "freshness", "loaded_at"),
    TableCheck("insurance_policy_holders", "regex", "email"),
    *_missing("insurance_policies", "policy_id"),
    TableCheck("insurance_policies", "duplicate", "policy_id"),
    *_missing("insurance_policies", "policy_holder_id", "policy_number"),
    TableCheck("insurance_policies", "duplicate", "policy_number"),
    *_missing("insurance_policies", "product_type", "premium_amount"),
    TableCheck("insurance_policies", "minimum", "premium_amount"),
    *_missing("insurance_policies", "coverage_start_date", "coverage_end_date", "status"),
    TableCheck("insurance_policies", "valid_values", "status", STATUS_VALUES["insurance_policies"]),
    *_missing("insurance_policies", "loaded_at"),
    TableCheck("insurance_policies", "freshness", "loaded_at"),
    *_missing("insurance_claims", "claim_id"),
    TableCheck("insurance_claims", "duplicate", "claim_id"),
    *_missing("insurance_claims", "policy_id", "claim_amount"),
    TableCheck("insurance_claims", "minimum", "claim_amount"),
    *_missing("insurance_claims", "status"),
    TableCheck("insurance_claims", "valid_values", "status", STATUS_VALUES["insurance_claims"]),
    *_missing("insurance_claims", "filed_at", "loaded_at"),
    TableCheck("insurance_claims", "freshness", "loaded_at"),
)

FRESHNESS_SECONDS = 172_800


def _table_check_aggs(check: TableCheck, now: Column) -> tuple[Column, Callable[[Column], Column]]:
    """Aggregate giving the observed value, and the pass rule on it."""
    c = F.col(check.column)
    if check.kind == "missing":
        return F.count_if(c.isNull()).cast("double"), lambda v: v == 0
    if check.kind == "valid_values":
        return F.count_if(c.isNotNull() & ~c.isin(list(check.values))).cast("double"), lambda v: v == 0
    if check.kind == "regex":
        return F.count_if(c.isNotNull() & ~c.rlike(EMAIL_PATTERN)).cast("double"), lambda v: v == 0
    if check.kind == "minimum":
        return F.min(c).cast("double"), lambda v: F.coalesce(v >= 0, F.lit(False))
    if check.kind == "freshness":
        age = F.floor((F.unix_micros(now) - F.unix_micros(F.max(c))) / F.lit(1_000_000))
        return age.cast("double"), lambda v: F.coalesce(v < FRESHNESS_SECONDS, F.lit(False))
    raise ValueError(check.kind)


def run_table_checks(
    tables: Mapping[str, DataFrame], now: dt.datetime, checks: Sequence[TableCheck] = TABLE_CHECKS
) -> DataFrame:
    """One report row per check: ``table_name, check, observed, passed``.

    ``observed`` is the violating row count, the smallest value, the number
    of duplicated values, or the age of the newest load in seconds.
    """
    now_col = as_of_literal(now)
    parts: list[DataFrame] = []
    by_table: dict[str, list[TableCheck]] = {}
    dup_specs: dict[str, list] = {}
    dup_checks: list[TableCheck] = []
    for chk in checks:
        if chk.kind == "duplicate":
            dup_specs.setdefault(chk.table, []).append((len(dup_checks), (chk.column,), True))
            dup_checks.append(chk)
        else:
            by_table.setdefault(chk.table, []).append(chk)
    if dup_checks:
        # all duplicate checks share one scan per table and one shuffle
        dup_counts = (
            _stacked_keys(dup_specs, tables)
            .groupBy("test", "key")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .groupBy("test")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        meta = tables[dup_checks[0].table].sparkSession.createDataFrame(
            [(i, c.table, c.name) for i, c in enumerate(dup_checks)], "test int, table_name string, check string"
        )
        observed = F.coalesce(F.col("n"), F.lit(0)).cast("double")
        parts.append(
            meta.join(dup_counts, "test", "left").select(
                "table_name", "check", observed.alias("observed"), (observed == 0).alias("passed")
            )
        )
    for table, row_checks in by_table.items():
        aggs = [_table_check_aggs(chk, now_col) for chk in row_checks]
        values = tables[table].agg(*[a.alias(f"v{i}") for i, (a, _) in enumerate(aggs)])
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(chk.name).alias("check"),
                F.col(f"v{i}").alias("observed"),
                rule(F.col(f"v{i}")).alias("passed"),
            )
            for i, (chk, (_, rule)) in enumerate(zip(row_checks, aggs))
        ]
        parts.append(values.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(*CHECK_COLUMNS)


# data contracts -----------------------------------------------------------


@dataclass(frozen=True)
class ColumnContract:
    physical_type: str
    nullable: bool
    unique: bool = False
    enum: tuple[str, ...] = ()


# Spark types accepted for each declared physical type
PHYSICAL_TYPES = {
    "integer": ("int", "bigint", "smallint"),
    "numeric": ("decimal",),
    "varchar": ("string",),
    "date": ("date",),
    "timestamptz": ("timestamp",),
}


def _cc(kind: str, nullable: bool = False, unique: bool = False, enum: Sequence[str] = ()) -> ColumnContract:
    return ColumnContract(kind, nullable, unique, tuple(enum))


# Declared contracts of the eight landing tables (type, nullability,
# uniqueness and enums per column).
CONTRACT_VERSION = "1.0.0"
LANDING_CONTRACTS: dict[str, dict[str, ColumnContract]] = {
    "lending_branches": {
        "branch_id": _cc("integer"),
        "branch_name": _cc("varchar"),
        "city": _cc("varchar"),
        "opened_at": _cc("timestamptz"),
        "loaded_at": _cc("timestamptz"),
    },
    "lending_customers": {
        "customer_id": _cc("integer"),
        "national_id": _cc("varchar", nullable=True),
        "phone_number": _cc("varchar"),
        "full_name": _cc("varchar"),
        "email": _cc("varchar", nullable=True),
        "primary_branch_id": _cc("integer"),
        "created_at": _cc("timestamptz"),
        "loaded_at": _cc("timestamptz"),
    },
    "lending_loan_applications": {
        "application_id": _cc("integer", unique=True),
        "customer_id": _cc("integer"),
        "branch_id": _cc("integer"),
        "amount_requested": _cc("numeric"),
        "status": _cc("varchar", enum=STATUS_VALUES["lending_loan_applications"]),
        "applied_at": _cc("timestamptz"),
        "loaded_at": _cc("timestamptz"),
    },
    "lending_loans": {
        "loan_id": _cc("integer", unique=True),
        "application_id": _cc("integer", nullable=True),
        "customer_id": _cc("integer"),
        "branch_id": _cc("integer"),
        "principal_amount": _cc("numeric"),
        "status": _cc("varchar", enum=STATUS_VALUES["lending_loans"]),
        "disbursement_date": _cc("date"),
        "created_at": _cc("timestamptz"),
        "loaded_at": _cc("timestamptz"),
    },
    "lending_repayments": {
        "repayment_id": _cc("integer", unique=True),
        "loan_id": _cc("integer"),
        "amount": _cc("numeric"),
        "paid_at": _cc("timestamptz"),
        "status": _cc("varchar", enum=STATUS_VALUES["lending_repayments"]),
        "loaded_at": _cc("timestamptz"),
    },
    "insurance_policy_holders": {
        "policy_holder_id": _cc("integer"),
        "national_id": _cc("varchar", nullable=True),
        "phone_number": _cc("varchar"),
        "full_name": _cc("varchar"),
        "email": _cc("varchar", nullable=True),
        "created_at": _cc("timestamptz"),
        "loaded_at": _cc("timestamptz"),
    },
    "insurance_policies": {
        "policy_id": _cc("integer", unique=True),
        "policy_holder_id": _cc("integer"),
        "policy_number": _cc("varchar", unique=True),
        "product_type": _cc("varchar"),
        "premium_amount": _cc("numeric"),
        "coverage_start_date": _cc("date"),
        "coverage_end_date": _cc("date"),
        "status": _cc("varchar", enum=STATUS_VALUES["insurance_policies"]),
        "loaded_at": _cc("timestamptz"),
    },
    "insurance_claims": {
        "claim_id": _cc("integer", unique=True),
        "policy_id": _cc("integer"),
        "claim_amount": _cc("numeric"),
        "status": _cc("varchar", enum=STATUS_VALUES["insurance_claims"]),
        "filed_at": _cc("timestamptz"),
        "settled_at": _cc("timestamptz", nullable=True),
        "loaded_at": _cc("timestamptz"),
    },
}

CONTRACT_REPORT_COLUMNS = ("table_name", "column_name", "check", "observed", "passed")


def enforce_contract(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    contracts: Mapping[str, Mapping[str, ColumnContract]] = LANDING_CONTRACTS,
) -> DataFrame:
    """Compare tables with their contracts.

    Structural findings (missing or orphan tables, missing or extra columns,
    type mismatches) come from the schemas alone; then ``nullable`` and
    ``enum`` are checked on the rows with one aggregation per table, and all
    ``unique`` columns with one scan per table and one shared shuffle.
    """
    static: list[tuple[str, str, str, float, bool]] = []
    parts: list[DataFrame] = []
    uniq_specs: dict[str, list] = {}
    uniq_meta: list[tuple[int, str, str]] = []
    for table in sorted(set(contracts) | set(tables)):
        if table not in tables:
            static.append((table, "", "table_present", 0.0, False))
            continue
        if table not in contracts:
            static.append((table, "", "table_has_contract", 0.0, False))
            continue
        static.append((table, "", "table_present", 1.0, True))
        df, contract = tables[table], contracts[table]
        actual = dict(df.dtypes)
        for col in actual:
            if col not in contract:
                static.append((table, col, "extra_column", 1.0, False))
        aggs: list[tuple[str, str, Column]] = []
        for col, spec in contract.items():
            if col not in actual:
                static.append((table, col, "column_present", 0.0, False))
                continue
            base_type = actual[col].split("(")[0]
            ok = base_type in PHYSICAL_TYPES[spec.physical_type]
            static.append((table, col, f"physical_type:{spec.physical_type}", 1.0 if ok else 0.0, ok))
            if not spec.nullable:
                aggs.append((col, "not_nullable", F.count_if(F.col(col).isNull())))
            if spec.enum:
                aggs.append((col, "enum", F.count_if(F.col(col).isNotNull() & ~F.col(col).cast("string").isin(list(spec.enum)))))
            if spec.unique:
                uniq_specs.setdefault(table, []).append((len(uniq_meta), (col,), True))
                uniq_meta.append((len(uniq_meta), table, col))
        if aggs:
            values = df.agg(*[a.alias(f"v{i}") for i, (_, _, a) in enumerate(aggs)])
            rows = [
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.lit(name).alias("check"),
                    F.col(f"v{i}").cast("double").alias("observed"),
                    (F.col(f"v{i}") == 0).alias("passed"),
                )
                for i, (col, name, _) in enumerate(aggs)
            ]
            parts.append(values.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    if uniq_meta:
        dup = (
            _stacked_keys(uniq_specs, tables)
            .groupBy("test", "key")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .groupBy("test")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        meta = spark.createDataFrame(uniq_meta, "test int, table_name string, column_name string")
        observed = F.coalesce(F.col("n"), F.lit(0)).cast("double")
        parts.append(
            meta.join(dup, "test", "left").select(
                "table_name", "column_name", F.lit("unique").alias("check"),
                observed.alias("observed"), (observed == 0).alias("passed"),
            )
        )
    schema = "table_name string, column_name string, check string, observed double, passed boolean"
    report = spark.createDataFrame(static, schema)
    for p in parts:
        report = report.unionByName(p)
    return report.select(*CONTRACT_REPORT_COLUMNS)
