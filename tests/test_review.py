"""Candidates for people to review, and the rows behind the mart's figures."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import mart, review
from ledgerloom.plans.drilldown import mart_measure_drilldown
from ledgerloom.plans.warehouse import Warehouse

# People made up for the test.
NAMES = [
    ("NGUYỄN THỊ ĐÀO", "Đao nguyen  thi", 1.0),
    (unicodedata.normalize("NFD", "TRẦN VĂN SƠN"), "SON TRAN VAN", 1.0),
    ("LE LE ANH", "LE ANH TU", 2 / 3),
    ("", " ", 0.0),
    (None, "A", 0.0),
]


def test_name_similarity(spark):
    rows = spark.createDataFrame([(k, a, b and b.upper()) for k, (a, b, _) in enumerate(NAMES)], "k int, a string, b string")
    found = {r.k: r.s for r in rows.select("k", review.name_similarity("a", "b").alias("s")).collect()}
    assert [found[k] for k in range(len(NAMES))] == pytest.approx([x[2] for x in NAMES])


def test_candidates_share_a_phone_however_written(spark, monkeypatch):
    monkeypatch.setattr(review, "PAIRS_PER_PART", 4)  # the shared phone is dealt to several parts
    people = [("unmatched_lending", k, None, "n1" if k else None, " +84 90 1", "A B", t) for k in range(7) for t in ("2024-01-01", "2024-02-01")]
    people += [("unmatched_insurance", None, k, "n2", "0901", "B", "2024-01-01") for k in range(5)]
    people += [("unmatched_insurance", None, 0, "n1", "0901", "B A", "2024-02-01"), ("national_id", 50, 60, "n", "0901", "A", "2024-01-01")]
    people += [("unmatched_lending", 90, None, None, " ", "A", "2024-01-01"), ("unmatched_insurance", None, 91, None, "", "A", "2024-01-01")]
    names = ("match_method", "lending_customer_id", "insurance_policy_holder_id", "national_id", "phone_number", "normalized_full_name", "loaded_at")
    crosswalk = spark.createDataFrame(people, ", ".join(f"{x} {'long' if x.endswith('_id') and x != 'national_id' else 'string'}" for x in names))
    found = {tuple(r[:2]): tuple(r[2:]) for r in review.identity_review_candidates(crosswalk).collect()}
    assert found.keys() == {(a, b) for a in range(7) for b in range(5)}
    assert found[3, 0] == ("2024-02-01", "0901", 1.0, False)
    assert found[3, 1] == ("2024-01-01", "0901", 0.5, True)
    assert found[0, 1] == ("2024-01-01", "0901", 0.5, False)


@pytest.mark.parametrize("attribution", mart.ATTRIBUTIONS)
def test_contributions_add_up_to_the_mart(spark, data_dir, attribution):
    w = Warehouse(spark, f"{data_dir}/sf0.001", attribution=attribution)
    measures = [c for c in mart.MART_COLUMNS if c not in ("branch_month_sk", *mart.KEYS, "loaded_at")]
    rows = mart_measure_drilldown(w).persist()
    assert rows.groupBy("measure", *mart.KEYS, "source_id").count().where("count > 1").isEmpty()
    figures = {tuple(r[:3]): r[3] for r in rows.groupBy("measure", *mart.KEYS).agg(F.sum("contribution")).collect()}
    reported = {(m, r.branch_id, r.month_start_date): r[m] for r in w.mart_branch_monthly_performance.collect() for m in measures}
    assert figures.keys() <= reported.keys()
    assert all(figures.get(k, 0) == value for k, value in reported.items())
