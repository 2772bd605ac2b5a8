"""Which version number a change of a data contract needs."""

from __future__ import annotations

import pytest

from ledgerloom.plans.checks import ColumnContract
from ledgerloom.plans.contract_versions import compare_contracts, contract_changes, contract_kept_by, next_version

OLD = {"id": ColumnContract("integer", False, True), "city": ColumnContract("varchar", False), "kind": ColumnContract("varchar", False, enum=("a", "b"))}


@pytest.mark.parametrize(
    ("new", "change", "version"),
    [
        (OLD, None, "1.4.2"),
        (OLD | {"note": ColumnContract("varchar", True)}, "added", "1.5.0"),
        ({"id": OLD["id"], "kind": OLD["kind"]}, "dropped", "2.0.0"),
        ({"id": OLD["id"], "town": OLD["city"], "kind": OLD["kind"]}, "renamed", "2.0.0"),
        (OLD | {"id": ColumnContract("varchar", False, True)}, "type", "2.0.0"),
        (OLD | {"city": ColumnContract("varchar", True)}, "nullable", "2.0.0"),
        (OLD | {"city": ColumnContract("varchar", False, True)}, "unique", "1.5.0"),
        (OLD | {"kind": ColumnContract("varchar", False, enum=("b", "a"))}, None, "1.4.2"),
        (OLD | {"kind": ColumnContract("varchar", False, enum=("a",))}, "values", "1.5.0"),
        (OLD | {"kind": ColumnContract("varchar", False, enum=("a", "b", "c"))}, "values", "2.0.0"),
        (OLD | {"kind": ColumnContract("varchar", False)}, "values", "2.0.0"),
        (None, "dropped table", "2.0.0"),
    ],
)
def test_changes_and_their_versions(new, change, version):
    changes = contract_changes(OLD, new)
    assert [c[1] for c in changes] == ([change] if change else [])
    assert next_version("1.4.2", changes) == version


def test_report_tells_wrong_version_numbers(spark):
    new = {"same": OLD, "more": OLD | {"note": ColumnContract("varchar", True)}, "added": OLD}
    found = compare_contracts(spark, {"same": OLD, "more": OLD, "gone": OLD}, new, "1.0.0", "1.1.0")
    assert {(r["table_name"], r["level"], r["next_version"], r["version_fits"]) for r in found.collect()} == {
        ("same", "none", "1.0.0", False), ("more", "minor", "1.1.0", True), ("added", "minor", "1.1.0", True), ("gone", "major", "2.0.0", False),
    }


def test_contract_that_rows_keep(spark):
    rows = spark.createDataFrame([(1, None, "c", 1.5), (1, "Hue", "a", 2.5)], "id long, city string, kind string, share double")
    assert contract_kept_by(spark, {"t": rows}, {"t": OLD}) == {
        "t": {"id": ColumnContract("integer", False), "city": ColumnContract("varchar", True), "kind": ColumnContract("varchar", False), "share": ColumnContract("double", True)}
    }
