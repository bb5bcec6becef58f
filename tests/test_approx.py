"""Sketch estimates of distinct users and transactions stay within 2% of the exact counts."""

from __future__ import annotations

import pytest

from edustar import jobs


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_estimates_within_two_percent(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    users = jobs.approx_transacting_users(spark, folder).first()["users"]
    exact_users = jobs.user_dimension(spark, folder).count()
    assert abs(users - exact_users) <= 0.02 * exact_users
    txns = jobs.approx_distinct_transactions(spark, folder).first()["transactions"]
    exact_txns = jobs.fact_table(spark, folder).select("transaction_id").distinct().count()
    assert abs(txns - exact_txns) <= 0.02 * exact_txns
