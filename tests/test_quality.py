"""Each check passes clean input and catches a planted fault."""

from __future__ import annotations

import datetime as dt

from ledgerloom.operators import quality
from ledgerloom.plans import checks

NOW = dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)


def ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 12, day)


def test_row_checks_catch_faults(spark):
    df = spark.createDataFrame(
        [(1, "completed", "a@b.co", 5.0), (1, " failed", "bad email@x.y", -1.0), (2, None, None, 3.0), (3, "failed", "a@b.co ", 0.0)],
        "id long, status string, email string, amount double",
    )
    assert quality.check_not_null(df, "status").count() == 1
    assert [tuple(r) for r in quality.check_unique(df, "id").collect()] == [(1, 2)]
    assert [tuple(r) for r in quality.check_accepted_values(df, "status", ["completed", "failed"]).collect()] == [
        (" failed", 1)
    ]
    assert quality.check_regex(df, "email").count() == 2
    m = quality.check_minimum(df, "t", "amount").first()
    assert m["below_zero_rows"] == 1 and m["passed"] is False
    clean = df.where("amount >= 0 and id > 1")
    assert quality.check_minimum(clean, "t", "amount").first()["passed"] is True


def test_relationship_and_combination(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "loan_id long")
    parent = spark.createDataFrame([(1,), (2,)], "loan_id long")
    assert [tuple(r) for r in quality.check_relationship(child, "loan_id", parent, "loan_id").collect()] == [(9, 2)]
    combo = spark.createDataFrame([(1, None), (1, None), (2, None)], "a long, b string")
    assert [tuple(r) for r in quality.check_unique_combination(combo, ["a", "b"]).collect()] == [(1, None, 2)]


def test_scd2_overlap(spark):
    dim = spark.createDataFrame(
        [("k", ts(1), ts(2)), ("k", ts(2), ts(5)), ("k", ts(4), None), ("j", ts(1), None), ("j", ts(3), None)],
        "master_customer_id string, valid_from_ts timestamp, valid_to_ts timestamp",
    )
    bad = quality.check_scd2_overlap(dim, "master_customer_id").collect()
    assert [(r["master_customer_id"], r["valid_from_ts"]) for r in bad] == [("k", ts(2))]
    assert quality.check_scd2_overlap(dim, "master_customer_id", strict=True).count() == 2


def test_freshness_and_history(spark):
    df = spark.createDataFrame([(1, ts(30)), (1, ts(31)), (2, ts(29))], "id long, loaded_at timestamp")
    f = quality.check_freshness(df, "t", NOW).first()
    assert f["passed"] is True and f["age_seconds"] == 86399
    stale = quality.check_freshness(df.where("loaded_at < '2024-12-30'"), "t", NOW).first()
    assert stale["passed"] is False
    h = quality.check_snapshot_history(df, "t", "id").first()
    assert (h["batch_count"], h["max_rows_per_key"], h["passed"]) == (3, 2, True)
    assert quality.check_snapshot_history(df.where("id = 2"), "t", "id").first()["passed"] is False


def test_declared_suites_have_their_sizes():
    assert len(checks.SOURCE_TESTS) == 47
    assert len(checks.MART_TESTS) == 42
    assert len(checks.TABLE_CHECKS) == 81
    assert len({t.name for t in checks.SOURCE_TESTS}) == 47


def test_suites_run_on_landing(spark, data_dir):
    from ledgerloom import runs

    landing = f"{data_dir}/sf0.001"
    report = runs.run_source_tests(spark, landing).collect()
    assert len(report) == 47
    by_name = {r["test_name"]: r for r in report}
    assert by_name["unique__lending_repayments__repayment_id"]["failures"] >= 0
    table = runs.run_table_level_checks(spark, landing).collect()
    assert len(table) == 81
    contract = runs.enforce_contract(spark, landing).collect()
    assert any(r["check"] == "table_present" and r["passed"] for r in contract)
    mart = runs.run_mart_tests(spark, landing).collect()
    assert len(mart) == 42
    overlap = [r for r in mart if r["test_type"] == "scd2_overlap"]
    assert overlap and all(r["passed"] for r in overlap)


def test_contract_reports_drift(spark):
    df = spark.createDataFrame([(1, "x")], "branch_id long, surprise string")
    rows = checks.enforce_contract(spark, {"lending_branches": df}).collect()
    rep = {(r["table_name"], r["column_name"], r["check"]): r["passed"] for r in rows}
    assert rep[("lending_branches", "surprise", "extra_column")] is False
    assert rep[("lending_branches", "branch_name", "column_present")] is False
    assert rep[("lending_branches", "", "table_present")] is True
    missing = [k for k, v in rep.items() if k[2] == "table_present" and not v]
    assert len(missing) == 7


def test_stacked_suite_equals_one_test_at_a_time(spark, data_dir):
    from pyspark.sql import functions as F

    from ledgerloom import runs

    landing = f"{data_dir}/odd"
    tables = {t: runs._landing(spark, landing, t) for t in {x.table for x in checks.SOURCE_TESTS}}
    expected = {}
    for t in checks.SOURCE_TESTS:
        df, col = tables[t.table], t.columns[0]
        if t.kind == "not_null":
            n = quality.check_not_null(df, col).count()
        elif t.kind == "accepted_values":
            n = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(t.values))).count()
        elif t.kind == "unique":
            n = quality.check_unique(df, col).count()
        elif t.kind == "unique_combination":
            n = quality.check_unique_combination(df, list(t.columns)).count()
        else:
            bad = quality.check_relationship(df, col, tables[t.parent[0]], t.parent[1])
            n = bad.agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0]
        expected[t.name] = n
    got = {r["test_name"]: r["failures"] for r in checks.run_tests(checks.SOURCE_TESTS, tables).collect()}
    assert got == expected
    assert any(v > 0 for v in expected.values())


def test_contract_unique_counts_match_single_checks(spark, data_dir):
    from ledgerloom import runs

    landing = f"{data_dir}/odd"
    rows = runs.enforce_contract(spark, landing).where("check = 'unique'").collect()
    assert len(rows) == 6
    for r in rows:
        df = runs._landing(spark, landing, r["table_name"])
        assert r["observed"] == quality.check_unique(df, r["column_name"]).count()


def test_contract_sees_the_files_as_they_are(spark, data_dir, tmp_dir):
    from pyspark.sql import functions as F

    from ledgerloom import runs
    from ledgerloom.sources.reader import read_table

    branches = read_table(spark, f"{data_dir}/sf0.001", "lending_branches")
    changed = branches.withColumns({"branch_id": F.col("branch_id").cast("string"), "note": F.lit("x")}).drop("city")
    changed.write.parquet(f"{tmp_dir}/lending_branches.parquet")
    failed = {(r["table_name"], r["column_name"], r["check"]) for r in runs.enforce_contract(spark, tmp_dir).where("NOT passed").collect()}
    assert {
        ("lending_branches", "note", "extra_column"),
        ("lending_branches", "city", "column_present"),
        ("lending_branches", "branch_id", "physical_type:integer"),
        ("lending_loans", "", "table_present"),
    } <= failed
