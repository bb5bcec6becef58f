"""Laws of the star schema, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest
from edustar.plans import quality, star
from edustar.sources.sheets import read_profile_rows, read_revenue_rows
from helpers import same_multiset, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    return read_revenue_rows(spark, folder), read_profile_rows(spark, folder)


def _build(revenue, profiles, hot_key_rows=None):
    master = star.master_table(revenue, profiles, hot_key_rows=hot_key_rows)
    return {
        "fact": star.fact_table(master),
        "users": star.user_dimension(master),
        "products": star.product_dimension(master),
    }


def test_results_do_not_depend_on_partitioning(tables):
    revenue, profiles = tables
    one = _build(revenue.coalesce(1), profiles.coalesce(1))
    many = _build(revenue.repartition(7), profiles.repartition(5), hot_key_rows=50)
    for name in one:
        assert same_multiset(spark_rows(one[name]), spark_rows(many[name])), name


def test_dimensions_from_first_sales_equal_the_full_build(tables):
    revenue, profiles = tables
    master = star.master_table(revenue, profiles)
    assert same_multiset(
        spark_rows(star.user_dimension_from_rows(revenue, profiles, with_position=True)),
        spark_rows(star.user_dimension(master, with_position=True)),
    )
    assert same_multiset(
        spark_rows(star.product_dimension_from_rows(revenue, profiles, with_position=True)),
        spark_rows(star.product_dimension(master, with_position=True)),
    )


def test_key_reports_from_rows_equal_the_master_versions(tables):
    revenue, profiles = tables
    master = star.master_table(revenue, profiles)
    assert same_multiset(
        spark_rows(quality.category_model_conflicts_from_rows(revenue, profiles)),
        spark_rows(quality.category_model_conflicts(master)),
    )
    assert same_multiset(
        spark_rows(quality.unmatched_sale_users_from_rows(revenue, profiles)),
        spark_rows(quality.unmatched_sale_users(master)),
    )
    assert same_multiset(
        spark_rows(quality.first_row_unknown_losses_from_rows(revenue, profiles)),
        spark_rows(quality.first_row_unknown_losses(master)),
    )
