"""One warehouse build over a landing folder.

A :class:`Warehouse` reads the eight landing tables lazily and exposes each
model as a memoised DataFrame, so models that share inputs share one logical
plan.  Small inputs read by several steps (the rule pairs, current loans and
policies, the branch dimension) are cached lazily with
:func:`ledgerloom.operators.sizing.keep`.  Tables of people are wide: customer 360
and the customer dimension are cached too, or, with
``store_shared=True``, stored once per run in the session's shared folder.  Stored
rows take a fraction of their size in a cache, leave the memory to joins and sorts,
and are read by the columns that a step needs.
A session caches the models of one landing folder at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerloom.functions.dates import DEFAULT_AS_OF, parse_as_of
from ledgerloom.operators.sizing import keep, release_kept
from ledgerloom.plans import dimensions as dims
from ledgerloom.plans import facts
from ledgerloom.plans import identity
from ledgerloom.plans import mart
from ledgerloom.plans import staging
from ledgerloom.session import require_utc
from ledgerloom.sources.reader import read_landing
from ledgerloom.sources.store import store_tables, stored

#: The models that a refresh stores: each group reads those before it.
STORED_MODELS = (
    ("dim_date", "dim_branch", "dim_customer"),
    ("fct_loan_disbursement", "fct_repayment", "fct_policy", "fct_claim"),
    ("mart_branch_monthly_performance",),
)


class Warehouse:
    """Models of one run over ``landing_root``.

    ``as_of`` is the run clock: it stamps ``loaded_at`` on dimensions, facts
    and the mart and centres the calendar (``calendar_days`` either side).
    ``attribution`` selects how the mart credits insurance measures to
    branches (see :mod:`ledgerloom.plans.mart`).  ``calendar`` overrides the
    calendar range; ``stg_loans`` substitutes a stored incremental loans
    table for the one-pass rebuild.  ``store_shared`` stores the tables of people
    in the shared folder instead of caching them (jobs over whole tables do).  ``only`` gives the
    condition that rows of a landing table must meet, to build the warehouse as it was
    before some loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_root: str,
        as_of: str | dt.datetime | None = DEFAULT_AS_OF,
        calendar_days: int = 800,
        attribution: str = mart.ALL_SNAPSHOTS,
        stg_loans: DataFrame | None = None,
        calendar: dims.Calendar | None = None,
        store_shared: bool = False,
        only: Callable[[str], Column] | None = None,
    ) -> None:
        require_utc(spark)
        release_kept(spark, but=landing_root)
        self.spark = spark
        self.landing_root = landing_root
        self.as_of = parse_as_of(as_of)
        self.calendar = calendar or dims.Calendar.around(self.as_of, calendar_days)
        self.attribution = attribution
        self._stg_loans = stg_loans
        self.store_shared = store_shared
        self.only = only

    def _keep(self, df: DataFrame) -> DataFrame:
        return keep(df, self.landing_root)

    def _share(self, df: DataFrame, label: str) -> DataFrame:
        """Wide rows that several models read: stored (lineage cut) or cached."""
        return stored(df, label) if self.store_shared else self._keep(df)

    def _people(self, staged: DataFrame) -> DataFrame:
        """Staged people, cached or, in jobs over whole tables, read anew by each rule:
        a stored copy would have to be shuffled again to join it by id and load time."""
        return staged if self.store_shared else self._keep(staged)

    def landing(self, table: str) -> DataFrame:
        rows = read_landing(self.spark, self.landing_root, table)
        return rows if self.only is None else rows.where(self.only(table))

    def take(self, models: dict[str, DataFrame]) -> None:
        """Let later models read these stored ones instead of building them again."""
        vars(self).update(models)

    # staging -----------------------------------------------------------------
    @cached_property
    def stg_lending_branches(self) -> DataFrame:
        return staging.stg_lending_branches(self.landing("lending_branches"), self.as_of)

    @cached_property
    def stg_lending_customers(self) -> DataFrame:
        return self._people(staging.stg_lending_customers(self.landing("lending_customers"), self.as_of))

    @cached_property
    def stg_insurance_policy_holders(self) -> DataFrame:
        return self._people(staging.stg_insurance_policy_holders(self.landing("insurance_policy_holders"), self.as_of))

    @cached_property
    def stg_lending_loan_applications(self) -> DataFrame:
        return staging.stg_lending_loan_applications(self.landing("lending_loan_applications"), self.as_of)

    @cached_property
    def stg_lending_loans(self) -> DataFrame:
        """Current loans; a stored incremental table when one was given."""
        if self._stg_loans is not None:
            return self._stg_loans
        return self._keep(staging.stg_lending_loans(self.landing("lending_loans"), self.as_of))

    @cached_property
    def stg_lending_repayments(self) -> DataFrame:
        return staging.stg_lending_repayments(self.landing("lending_repayments"), self.as_of)

    @cached_property
    def stg_insurance_policies(self) -> DataFrame:
        return self._keep(staging.stg_insurance_policies(self.landing("insurance_policies"), self.as_of))

    @cached_property
    def stg_insurance_claims(self) -> DataFrame:
        return staging.stg_insurance_claims(self.landing("insurance_claims"), self.as_of)

    # identity ----------------------------------------------------------------
    @cached_property
    def match_national_id(self) -> DataFrame:
        return self._keep(
            identity.match_national_id(self.stg_lending_customers, self.stg_insurance_policy_holders)
        )

    @cached_property
    def match_phone_name(self) -> DataFrame:
        return self._keep(
            identity.match_phone_name(
                self.stg_lending_customers, self.stg_insurance_policy_holders, self.match_national_id
            )
        )

    @cached_property
    def resolved_customers(self) -> DataFrame:
        """Customer 360 as a plan, for a single reader."""
        return identity.resolve_customers(
            self.stg_lending_customers,
            self.stg_insurance_policy_holders,
            self.match_national_id,
            self.match_phone_name,
        )

    @cached_property
    def customer_360(self) -> DataFrame:
        return self._share(self.resolved_customers, "customer-360")

    @cached_property
    def customer_identity_crosswalk(self) -> DataFrame:
        return identity.crosswalk_of(self.customer_360)

    # dimensions --------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark, self.calendar)

    @cached_property
    def dim_branch(self) -> DataFrame:
        return self._keep(dims.dim_branch(self.stg_lending_branches, self.as_of))

    @cached_property
    def customer_versions(self) -> DataFrame:
        """The customer dimension as a plan, for a single reader."""
        return dims.dim_customer(self.customer_360, self.as_of)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._share(self.customer_versions, "dim-customer")

    # facts -------------------------------------------------------------------
    @cached_property
    def fct_loan_disbursement(self) -> DataFrame:
        return facts.fct_loan_disbursement(
            self.stg_lending_loans, self.dim_branch, self.dim_customer, self.calendar, self.as_of
        )

    @cached_property
    def fct_repayment(self) -> DataFrame:
        return facts.fct_repayment(
            self.stg_lending_repayments,
            self.stg_lending_loans,
            self.dim_branch,
            self.dim_customer,
            self.calendar,
            self.as_of,
        )

    @cached_property
    def fct_policy(self) -> DataFrame:
        return facts.fct_policy(self.stg_insurance_policies, self.dim_customer, self.calendar, self.as_of)

    @cached_property
    def fct_claim(self) -> DataFrame:
        return facts.fct_claim(
            self.stg_insurance_claims,
            self.stg_insurance_policies,
            self.dim_customer,
            self.calendar,
            self.as_of,
        )

    @cached_property
    def int_daily_loan_cashflow(self) -> DataFrame:
        return facts.int_daily_loan_cashflow(self.stg_lending_repayments, self.stg_lending_loans)

    @cached_property
    def int_policy_claim_summary(self) -> DataFrame:
        return facts.int_policy_claim_summary(self.stg_insurance_policies, self.stg_insurance_claims)

    # mart --------------------------------------------------------------------
    @cached_property
    def monthly_disbursements(self) -> DataFrame:
        """Reads the fact where other models need it or the customer dimension too; alone,
        it takes the few columns of customer versions that it joins, and stores none."""
        if {"fct_loan_disbursement", "dim_customer"} & vars(self).keys():
            return mart.monthly_disbursements(self.fct_loan_disbursement)
        return mart.monthly_disbursements(
            facts.fct_loan_disbursement(
                self.stg_lending_loans, self.dim_branch, self.customer_versions, self.calendar, self.as_of
            )
        )

    @cached_property
    def monthly_repayments(self) -> DataFrame:
        return mart.monthly_repayments(self.stg_lending_repayments, self.stg_lending_loans)

    @cached_property
    def monthly_active_policies(self) -> DataFrame:
        return mart.monthly_active_policies(
            self.stg_insurance_policies, self.customer_360, self.calendar, self.attribution
        )

    @cached_property
    def monthly_claims(self) -> DataFrame:
        return mart.monthly_claims(
            self.stg_insurance_claims, self.stg_insurance_policies, self.customer_360, self.attribution
        )

    @cached_property
    def monthly_cross_sell(self) -> DataFrame:
        return mart.monthly_cross_sell(
            self.stg_lending_loans,
            self.stg_insurance_policies,
            self.customer_360,
            self.calendar,
            self.attribution,
        )

    @cached_property
    def mart_branch_monthly_performance(self) -> DataFrame:
        return mart.mart_branch_monthly_performance(
            self.monthly_disbursements,
            self.monthly_repayments,
            self.monthly_active_policies,
            self.monthly_claims,
            self.monthly_cross_sell,
            self.as_of,
        )

    def store_marts(self, root: str) -> dict[str, DataFrame]:
        """Store dimensions, facts and the mart under ``root``, each once."""
        found: dict[str, DataFrame] = {}
        for group in STORED_MODELS:
            plans = {n: self.customer_versions if n == "dim_customer" else getattr(self, n) for n in group}
            stored_now = store_tables(self.spark, plans, root)
            self.take(stored_now)
            found.update(stored_now)
        return found
