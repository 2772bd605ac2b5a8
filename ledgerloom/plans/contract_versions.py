"""Versions of data contracts: what changed, and which version number that needs.

A change is major if readers may have relied on what no longer holds: a dropped,
renamed or retyped column, values that can now be missing or repeated, or statuses
outside the agreed list.  Additions and stricter promises are minor.  A major change
needs the next major version, a minor one the next minor version.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.checks import PHYSICAL_TYPES, ColumnContract, enforce_contract

Contract = Mapping[str, ColumnContract]
#: column, what changed, before, after, level
Change = tuple[str, str, str, str, str]

MAJOR, MINOR, NONE = "major", "minor", "none"
REPORT = "table_name string, column_name string, change string, before string, after string, level string, next_version string, version_fits boolean"


def column_changes(name: str, old: ColumnContract, new: ColumnContract) -> list[Change]:
    """Differences between two promises about one column."""
    found = []
    if old.physical_type != new.physical_type:
        found.append((name, "type", old.physical_type, new.physical_type, MAJOR))
    if old.nullable != new.nullable:
        found.append((name, "nullable", str(old.nullable), str(new.nullable), MAJOR if new.nullable else MINOR))
    if old.unique != new.unique:
        found.append((name, "unique", str(old.unique), str(new.unique), MAJOR if old.unique else MINOR))
    if set(old.enum) != set(new.enum):
        within = bool(new.enum) and (not old.enum or set(new.enum) < set(old.enum))
        found.append((name, "values", ", ".join(old.enum), ", ".join(new.enum), MINOR if within else MAJOR))
    return found


def contract_changes(old: Contract | None, new: Contract | None) -> list[Change]:
    """Differences between two versions of a table's contract; None is no table.

    A dropped column counts as renamed if exactly one new column makes the same
    promises and no other dropped column does.
    """
    if old is None or new is None:
        return [] if old is new else [("", "added table", "", "", MINOR) if old is None else ("", "dropped table", "", "", MAJOR)]
    dropped, added = [c for c in old if c not in new], [c for c in new if c not in old]
    renamed = {}
    for column in dropped:
        same = [c for c in added if new[c] == old[column]]
        if len(same) == 1 and sum(old[c] == old[column] for c in dropped) == 1:
            renamed[column] = same[0]
    found = [(c, "renamed", c, renamed[c], MAJOR) if c in renamed else (c, "dropped", old[c].physical_type, "", MAJOR) for c in dropped]
    found += [(c, "added", "", new[c].physical_type, MINOR) for c in added if c not in renamed.values()]
    return found + [change for c in old if c in new for change in column_changes(c, old[c], new[c])]


def next_version(version: str, changes: list[Change]) -> str:
    """The version number that ``changes`` to ``version`` need."""
    major, minor, _ = map(int, version.split("."))
    levels = {change[-1] for change in changes}
    return f"{major + 1}.0.0" if MAJOR in levels else f"{major}.{minor + 1}.0" if MINOR in levels else version


def compare_contracts(
    spark: SparkSession, old: Mapping[str, Contract], new: Mapping[str, Contract], version: str, new_version: str
) -> DataFrame:
    """One row per change, or one with level ``none`` for an unchanged table.

    ``version_fits`` tells whether ``new_version`` is the number that the table needs.
    """
    rows = []
    for table in sorted(old.keys() | new.keys()):
        changes = contract_changes(old.get(table), new.get(table))
        needed = next_version(version, changes)
        rows += [(table, *change, needed, needed == new_version) for change in changes or [("", "unchanged", "", "", NONE)]]
    return spark.createDataFrame(rows, REPORT)


def contract_kept_by(spark: SparkSession, tables: Mapping[str, DataFrame], contracts: Mapping[str, Contract]) -> dict[str, Contract]:
    """The contracts that ``tables`` keep: ``contracts`` without the promises that
    rows break, and with the tables' own columns and types."""
    broken = {(r["table_name"], r["column_name"], r["check"]) for r in enforce_contract(spark, tables, contracts).where("NOT passed").collect()}
    declared = {spark_type: name for name, types in PHYSICAL_TYPES.items() for spark_type in types}
    found = {}
    for table, rows in tables.items():
        promised, columns = contracts.get(table, {}), {}
        for column, spark_type in rows.dtypes:
            kind = declared.get(spark_type.split("(")[0], spark_type)
            promise = promised.get(column, ColumnContract(kind, nullable=True))
            columns[column] = replace(
                promise,
                physical_type=kind,
                nullable=promise.nullable or (table, column, "not_nullable") in broken,
                unique=promise.unique and (table, column, "unique") not in broken,
                enum=() if (table, column, "enum") in broken else promise.enum,
            )
        found[table] = columns
    return found
