"""People tied together over snapshots."""

from __future__ import annotations

from ledgerloom.plans import persons


def test_only_ids_that_share_a_master_are_searched(spark, monkeypatch):
    # Made-up ids: customer 1 and holder 7 share master c; holder 7 and customer 2 share b.
    rows = [("d", 1, None), ("c", 1, 7), ("b", 2, 7), ("a", 3, None), ("e", None, 3), (None, None, None)]
    crosswalk = spark.createDataFrame(rows, "master_customer_id string, lending_customer_id long, insurance_policy_holder_id long")
    searched = []

    def search(links, components=persons.components):
        searched.extend(x for row in links.collect() for x in row)
        return components(links)

    monkeypatch.setattr(persons, "components", search)
    found = {(r.source_system, r.source_id): r.person_id for r in persons.resolve_persons(crosswalk).collect()}
    assert found == {
        ("lending_core", 1): "b", ("lending_core", 2): "b", ("insurance_core", 7): "b",
        ("lending_core", 3): "a", ("insurance_core", 3): "e",
    }
    assert set(searched) == {"lending_core:1", "lending_core:2", "insurance_core:7"}
