"""Landing-table schemas of the two operational systems.

Each landing row carries ``loaded_at``, the instant of the load that
delivered it.  Snapshot tables hold one full copy per load; transactional
tables hold one row per business key per load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(14, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


LENDING_BRANCHES = _schema(
    ("branch_id", LongType(), False),
    ("branch_name", StringType(), False),
    ("city", StringType(), True),
    ("opened_at", TimestampType(), False),
    ("loaded_at", TimestampType(), False),
)

LENDING_CUSTOMERS = _schema(
    ("customer_id", LongType(), False),
    ("national_id", StringType(), True),
    ("phone_number", StringType(), False),
    ("full_name", StringType(), False),
    ("email", StringType(), True),
    ("primary_branch_id", LongType(), False),
    ("created_at", TimestampType(), False),
    ("loaded_at", TimestampType(), False),
)

INSURANCE_POLICY_HOLDERS = _schema(
    ("policy_holder_id", LongType(), False),
    ("national_id", StringType(), True),
    ("phone_number", StringType(), False),
    ("full_name", StringType(), False),
    ("email", StringType(), True),
    ("created_at", TimestampType(), False),
    ("loaded_at", TimestampType(), False),
)

LENDING_LOAN_APPLICATIONS = _schema(
    ("application_id", LongType(), False),
    ("customer_id", LongType(), False),
    ("branch_id", LongType(), False),
    ("amount_requested", MONEY, False),
    ("status", StringType(), False),
    ("applied_at", TimestampType(), False),
    ("loaded_at", TimestampType(), False),
)

LENDING_LOANS = _schema(
    ("loan_id", LongType(), False),
    ("application_id", LongType(), True),
    ("customer_id", LongType(), False),
    ("branch_id", LongType(), False),
    ("principal_amount", MONEY, False),
    ("status", StringType(), False),
    ("disbursement_date", DateType(), False),
    ("created_at", TimestampType(), False),
    ("loaded_at", TimestampType(), False),
)

LENDING_REPAYMENTS = _schema(
    ("repayment_id", LongType(), False),
    ("loan_id", LongType(), False),
    ("amount", MONEY, False),
    ("paid_at", TimestampType(), False),
    ("status", StringType(), False),
    ("loaded_at", TimestampType(), False),
)

INSURANCE_POLICIES = _schema(
    ("policy_id", LongType(), False),
    ("policy_holder_id", LongType(), False),
    ("policy_number", StringType(), False),
    ("product_type", StringType(), False),
    ("premium_amount", MONEY, False),
    ("coverage_start_date", DateType(), False),
    ("coverage_end_date", DateType(), False),
    ("status", StringType(), False),
    ("loaded_at", TimestampType(), False),
)

INSURANCE_CLAIMS = _schema(
    ("claim_id", LongType(), False),
    ("policy_id", LongType(), False),
    ("claim_amount", MONEY, False),
    ("status", StringType(), False),
    ("filed_at", TimestampType(), False),
    ("settled_at", TimestampType(), True),
    ("loaded_at", TimestampType(), False),
)


@dataclass(frozen=True)
class LandingTable:
    """A landing table: its schema, business key and load style."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    snapshot: bool
    system: str

    @property
    def copy_key(self) -> tuple[str, ...]:
        """Columns whose equality makes two rows redelivered copies."""
        if self.snapshot or self.name == "lending_loans":
            return (*self.key, "loaded_at")
        return self.key


LANDING_TABLES: dict[str, LandingTable] = {
    t.name: t
    for t in (
        LandingTable("lending_branches", LENDING_BRANCHES, ("branch_id",), True, "lending_core"),
        LandingTable("lending_customers", LENDING_CUSTOMERS, ("customer_id",), True, "lending_core"),
        LandingTable(
            "insurance_policy_holders",
            INSURANCE_POLICY_HOLDERS,
            ("policy_holder_id",),
            True,
            "insurance_core",
        ),
        LandingTable(
            "lending_loan_applications",
            LENDING_LOAN_APPLICATIONS,
            ("application_id",),
            False,
            "lending_core",
        ),
        LandingTable("lending_loans", LENDING_LOANS, ("loan_id",), False, "lending_core"),
        LandingTable("lending_repayments", LENDING_REPAYMENTS, ("repayment_id",), False, "lending_core"),
        LandingTable("insurance_policies", INSURANCE_POLICIES, ("policy_id",), False, "insurance_core"),
        LandingTable("insurance_claims", INSURANCE_CLAIMS, ("claim_id",), False, "insurance_core"),
    )
}

SNAPSHOT_TABLES = tuple(n for n, t in LANDING_TABLES.items() if t.snapshot)
TRANSACTIONAL_TABLES = tuple(n for n, t in LANDING_TABLES.items() if not t.snapshot)
