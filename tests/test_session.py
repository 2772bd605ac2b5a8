"""Settings that jobs rely on."""

from __future__ import annotations

from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.session import BROADCAST_BYTES, BROADCAST_LIMIT, use_utc


def test_only_small_tables_are_broadcast(spark):
    try:
        spark.conf.unset(BROADCAST_LIMIT)
        assert use_utc(spark).conf.get(BROADCAST_LIMIT) == BROADCAST_BYTES
        spark.conf.set(BROADCAST_LIMIT, "5000000b")
        assert use_utc(spark).conf.get(BROADCAST_LIMIT) == "5000000b"
    finally:
        spark.conf.unset(BROADCAST_LIMIT)


def test_tables_of_people_are_stored_not_cached(spark, data_dir):
    w = Warehouse(use_utc(spark), f"{data_dir}/sf0.001", store_shared=True)
    for people in (w.stg_lending_customers, w.stg_insurance_policy_holders, w.customer_360, w.dim_customer):
        assert not people.is_cached and people.inputFiles()
