"""Generic operators on small inputs built here, including odd rows, and
against brute-force statements of their rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import normalize_name, parse_as_of, surrogate_key, timestamp_text
from ledgerloom.operators import asof_join, drill_across, expand_to_months, lowest_id_pairs, scd2_from_snapshots
from ledgerloom.operators.rows import latest_per_key
from ledgerloom.plans.warehouse import Warehouse

UTC = dt.timezone.utc


def t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


# identity pairing -------------------------------------------------------------


def test_two_by_two_candidates_make_one_pair(spark):
    left = spark.createDataFrame([(1, "X", 1), (2, "X", 1), (3, None, 1), (4, "Y", 2)], "lid long, k string, snap int")
    right = spark.createDataFrame([(11, "X", 1), (12, "X", 1), (13, None, 1), (14, "Y", 1)], "rid long, k string, snap int")
    pairs = lowest_id_pairs(left, right, "lid", "rid", ["k"], ["snap"]).collect()
    assert [(r["lid"], r["rid"]) for r in pairs] == [(1, 11)]


def test_empty_string_is_a_key(spark):
    left = spark.createDataFrame([(5, "", 1)], "lid long, k string, snap int")
    right = spark.createDataFrame([(7, "", 1)], "rid long, k string, snap int")
    assert lowest_id_pairs(left, right, "lid", "rid", ["k"], ["snap"]).count() == 1


def test_pairing_matches_candidate_ranking(spark):
    rng = random.Random(7)
    left = [(i, rng.choice("abcd"), rng.choice([1, 2])) for i in range(60)]
    right = [(100 + i, rng.choice("abce"), rng.choice([1, 2])) for i in range(60)]
    expected = set()
    for snap in (1, 2):
        for k in "abcde":
            ls = [i for i, kk, s in left if kk == k and s == snap]
            rs = [i for i, kk, s in right if kk == k and s == snap]
            if ls and rs:
                expected.add((min(ls), min(rs)))
    got = lowest_id_pairs(
        spark.createDataFrame(left, "lid long, k string, snap int"),
        spark.createDataFrame(right, "rid long, k string, snap int"),
        "lid", "rid", ["k"], ["snap"],
    ).collect()
    assert {(r["lid"], r["rid"]) for r in got} == expected


# type-2 dimensions ---------------------------------------------------------------


def test_scd2_a_a_b_a_is_three_versions(spark):
    rows = [(1, "A", t(1)), (1, "A", t(2)), (1, "B", t(3)), (1, "A", t(4)), (2, "Q", t(1))]
    dim = scd2_from_snapshots(spark.createDataFrame(rows, "k long, v string, loaded_at timestamp"), "k", ["v"])
    got = sorted((r["k"], r["v"], r["valid_from_ts"], r["valid_to_ts"], r["version_number"], r["is_current"]) for r in dim.collect())
    assert got == [
        (1, "A", t(1), t(3), 1, False),
        (1, "A", t(4), None, 3, True),
        (1, "B", t(3), t(4), 2, False),
        (2, "Q", t(1), None, 1, True),
    ]


def test_scd2_null_to_empty_is_no_change(spark):
    rows = [(1, None, t(1)), (1, "", t(2))]
    dim = scd2_from_snapshots(spark.createDataFrame(rows, "k long, v string, loaded_at timestamp"), "k", ["v"])
    assert dim.count() == 1


def test_surrogate_key_text(spark):
    row = spark.range(1).select(
        surrogate_key(F.lit(1), timestamp_text(F.lit(dt.datetime(2024, 1, 1)))).alias("a"),
        timestamp_text(F.lit("2024-01-02 03:04:05.12").cast("timestamp")).alias("b"),
        surrogate_key(F.lit(None).cast("string"), F.lit("x")).alias("c"),
    ).first()
    assert row["a"] == "1add38f10d92ddac67bd3a452e5a5b4b"
    assert row["b"] == "2024-01-02 03:04:05.12+00"
    import hashlib

    assert row["c"] == hashlib.md5(b"|x").hexdigest()


# as-of lookups -------------------------------------------------------------------


def test_asof_edges(spark):
    dim = spark.createDataFrame([(1, t(2), "v1"), (1, t(5), "v2")], "k long, start timestamp, val string")
    facts = spark.createDataFrame(
        [(10, 1, t(1)), (11, 1, t(2)), (12, 1, t(4, 23)), (13, 1, t(5)), (14, 2, t(9)), (15, None, t(9))],
        "id long, k long, ts timestamp",
    )
    inner = {r["id"]: r["val"] for r in asof_join(facts, dim, "k", "k", F.col("ts"), "start", ["val"]).collect()}
    assert inner == {11: "v1", 12: "v1", 13: "v2"}
    left = asof_join(facts, dim, "k", "k", F.col("ts"), "start", ["val"], how="left")
    assert left.count() == facts.count()


def test_asof_matches_brute_force(spark):
    rng = random.Random(3)
    dim = [(rng.randint(1, 5), t(rng.randint(1, 28)), f"d{i}") for i in range(40)]
    dim = list({(k, s): (k, s, v) for k, s, v in dim}.values())
    facts = [(i, rng.randint(0, 6), t(rng.randint(1, 28), rng.randint(0, 23))) for i in range(300)]
    expected = {}
    for fid, k, ts in facts:
        cands = [(s, v) for kk, s, v in dim if kk == k and s <= ts]
        if cands:
            expected[fid] = max(cands)[1]
    got = asof_join(
        spark.createDataFrame(facts, "id long, k long, ts timestamp"),
        spark.createDataFrame(dim, "k long, start timestamp, val string"),
        "k", "k", F.col("ts"), "start", ["val"],
    ).collect()
    assert {r["id"]: r["val"] for r in got} == expected


# intervals -----------------------------------------------------------------------


def test_month_expansion_matches_day_join(spark):
    rng = random.Random(5)
    cal_start, cal_end = dt.date(2023, 3, 10), dt.date(2024, 8, 20)
    rows = []
    for i in range(200):
        s = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 700))
        rows.append((i, s, s + dt.timedelta(days=rng.randint(-40, 300))))
    expected = set()
    for i, s, e in rows:
        d = s
        while d <= e:
            if cal_start <= d <= cal_end:
                expected.add((i, d.replace(day=1)))
            d += dt.timedelta(days=1)
    got = expand_to_months(
        spark.createDataFrame(rows, "id long, s date, e date"), "s", "e", cal_start, cal_end
    ).collect()
    assert {(r["id"], r["month_start_date"]) for r in got} == expected


# drill-across and newest rows ----------------------------------------------------


def test_drill_across_zero_fills(spark):
    a = spark.createDataFrame([(1, 5)], "k long, x long")
    b = spark.createDataFrame([(2, 7)], "k long, y long")
    got = sorted(tuple(r) for r in drill_across([a, b], ["k"], {"x": 0, "y": 0}).collect())
    assert got == [(1, 5, 0), (2, 0, 7)]


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, "a", t(1)), (1, "b", t(3)), (2, "c", t(2))], "k long, v string, ts timestamp")
    assert sorted((r["k"], r["v"]) for r in latest_per_key(df, ["k"], "ts").collect()) == [(1, "b"), (2, "c")]


# scalar functions ----------------------------------------------------------------


def test_normalize_name(spark):
    # made-up names, including a tab, a newline and a no-break space
    names = ["  mai\tvo ", "Mai  Vo", "an\nle", "an le", "\u0111\u1ed7  v\u0103n", "an\u00a0le"]
    df = spark.createDataFrame([(n,) for n in names], "full_name string")
    once = df.select(normalize_name("full_name").alias("n"))
    twice = once.select(normalize_name("n").alias("n"))
    got = [r["n"] for r in once.collect()]
    assert got == ["MAI VO", "MAI VO", "AN LE", "AN LE", "\u0110\u1ed6 V\u0102N", "AN\u00a0LE"]
    assert [r["n"] for r in twice.collect()] == got


def test_parse_as_of():
    assert parse_as_of("2024-06-30") == dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=UTC)
    assert parse_as_of("2024-06-30T10:00:00") == dt.datetime(2024, 6, 30, 10, tzinfo=UTC)
    assert parse_as_of("2024-06-30T10:00:00+07:00") == dt.datetime(2024, 6, 30, 3, tzinfo=UTC)
    now = dt.datetime(2025, 1, 1, tzinfo=UTC)
    assert parse_as_of("", now=now) == now
    with pytest.raises(ValueError):
        parse_as_of("yesterday")


# skew handling -------------------------------------------------------------------


@pytest.fixture()
def no_broadcast(spark):
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def test_asof_without_broadcast_matches_brute_force(spark, no_broadcast):
    rng = random.Random(9)
    dim = list({(k, t(d)): (k, t(d), f"d{k}-{d}") for k, d in ((rng.randint(1, 4), rng.randint(1, 20)) for _ in range(30))}.values())
    # key 1 is hot: most facts use it; key None never matches
    facts = [(i, 1 if i % 3 else rng.choice([2, 3, 4, None]), t(rng.randint(1, 28), rng.randint(0, 23))) for i in range(400)]
    expected = {}
    for fid, k, ts in facts:
        cands = [(s, v) for kk, s, v in dim if kk == k and s <= ts]
        expected[fid] = max(cands)[1] if cands else None
    got = asof_join(
        spark.createDataFrame(facts, "id long, k long, ts timestamp"),
        spark.createDataFrame(dim, "k long, start timestamp, val string"),
        "k", "k", F.col("ts"), "start", ["val"], how="left",
    ).collect()
    assert len(got) == len(facts)
    assert {r["id"]: r["val"] for r in got} == expected


def test_facts_read_each_landing_table_once_per_use(spark, data_dir, no_broadcast):
    warehouse = Warehouse(spark, f"{data_dir}/sf0.001")
    for fact, table in (("fct_repayment", "lending_repayments"), ("fct_claim", "insurance_claims")):
        plan = getattr(warehouse, fact)._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
        column = {"lending_repayments": "repayment_id#", "insurance_claims": "claim_id#"}[table]
        assert sum(column in leaf for leaf in plan.splitlines() if leaf.startswith("Relation")) == 1


def test_values_that_move_across_a_bar_start_a_version(spark):
    rows = [(1, t(1), "a|b", "c"), (1, t(2), "a", "b|c"), (1, t(3), "a", "b|c")]
    found = scd2_from_snapshots(spark.createDataFrame(rows, "k long, loaded_at timestamp, x string, y string"), "k", ["x", "y"])
    assert found.count() == 2
