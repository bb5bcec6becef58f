"""Physical plans: filters reach the scan, no Python in the star schema, no global windows."""

from __future__ import annotations

import contextlib
import io

from edustar import jobs
from edustar.plans import star


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_master_plan_stays_in_the_jvm_and_pushes_filters(spark, sf001):
    plan = _plan(jobs.master_table(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any(all(f"IsNotNull({c})" in line for c in ("transaction_id", "user_id", "sale_date")) for line in pushed)


def test_dimensions_aggregate_partially_without_global_windows(spark, sf001):
    master = jobs.master_table(spark, sf001)
    for dim in (star.user_dimension(master), star.product_dimension(master)):
        plan = _plan(dim)
        assert "Window" not in plan
        assert "partial_min" in plan


def test_hot_keys_are_salted_when_present(spark, sf001):
    revenue, profiles = jobs._tables(spark, sf001)
    salted = star.master_table(revenue, profiles, hot_key_rows=1000)
    plain = star.master_table(revenue, profiles, hot_key_rows=None)
    assert "Generate" in _plan(salted) and "Generate" not in _plan(plain)
    assert salted.count() == plain.count()
    assert sorted(salted.groupBy("user_id").count().collect()) == sorted(plain.groupBy("user_id").count().collect())
