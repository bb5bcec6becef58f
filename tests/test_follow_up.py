"""Reports over the sales ledger: hand-worked payments, and bundles against counting every set."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from edustar.plans import follow_up

SALES = "transaction_id long, user_id long, date timestamp_ntz, price_pkr double, product_category string, payment_status string"


def test_unpaid_sales_find_the_next_completed_one(spark):
    def at(day: int, hour: int = 0, micros: int = 0) -> dt.datetime:
        return dt.datetime(2024, 3, day, hour, 0, 0, micros)

    rows = [
        (1, 7, at(1, 9), 5.0, "Notes", "Failed"),
        (2, 7, at(1, 9), 5.0, "Notes", "Completed"),  # not later than 1
        (4, 7, at(1, 9, 1), 5.0, "Notes", "completed"),
        (3, 7, at(1, 9, 1), 5.0, "Notes", "Completed"),  # equally early: the smaller id counts
        (5, 7, at(1, 12), 5.0, "Notes", "PENDING"),
        (6, 7, at(4), 9.0, "Notes", "Completed"),
        (7, 7, at(3), 9.0, "notes", "Completed"),  # another category
        (8, 7, at(5), 9.0, "Notes", "Failed"),
        (9, 8, at(6), 9.0, "Notes", "Completed"),  # another learner
        (10, 8, at(1), 9.0, "Notes", "Refunded"),
    ]
    found = {r.transaction_id: (r.settled_by, r.settled_date) for r in follow_up.unpaid_sales(spark.createDataFrame(rows, SALES)).collect()}
    assert found == {1: (3, at(1, 9, 1)), 5: (6, at(4)), 8: (None, None)}


@pytest.mark.parametrize("buyers", [0, 1, 140])
def test_bundles_equal_counting_every_set(spark, buyers):
    names = ["Course", "Notes", "Unknown", "course", "Éveil"]
    day = dt.datetime(2024, 1, 1)
    baskets = {u: {n for i, n in enumerate(names) if u % (i + 2) == 0 or u < 7} for u in range(buyers)}
    rows = [(u, u, day, 1.0, n, "Completed") for u, basket in baskets.items() for n in basket for _ in range(2)]
    known = [b for b in ({n for n in basket if n != "Unknown"} for basket in baskets.values()) if b]
    expected = {}
    for size in range(2, 5):
        for group in combinations(sorted(n for n in names if n != "Unknown"), size):
            having = sum(set(group) <= b for b in known)
            if having and having * 20 >= len(known):
                independent = 1.0
                for name in group:
                    independent *= sum(name in b for b in known) / len(known)
                expected[group] = (having, having / len(known), having / len(known) / independent)
    found = {tuple(r.categories): (r.buyers, r.share, r.lift) for r in follow_up.bundles(spark.createDataFrame(rows, SALES)).collect()}
    assert found.keys() == expected.keys()
    for group, figures in expected.items():
        assert found[group] == pytest.approx(figures)
