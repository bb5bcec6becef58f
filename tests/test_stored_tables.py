"""Tables that outlive a run: published versions, the sales ledger and profile versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from edustar import jobs
from edustar.plans import learners, ledger, publish
from edustar.sources.sheets import PROFILE_SCHEMA, read_revenue_rows
from helpers import same_multiset, spark_rows


def test_publishing_replaces_all_tables_at_once(spark, sf0001, tmp_path):
    first = jobs.star_schema_publish(spark, sf0001, str(tmp_path)).collect()
    again = jobs.star_schema_publish(spark, sf0001, str(tmp_path)).collect()
    assert [(r.table_name, r.rows, r.columns) for r in first] == [(r.table_name, r.rows, r.columns) for r in again]
    for row in again:
        published = publish.read_published(spark, str(tmp_path), row.table_name)
        expected = getattr(jobs, "master_table" if row.table_name == "master" else {"fact": "fact_table"}.get(row.table_name, row.table_name))(spark, sf0001)
        assert published.columns == expected.columns == row.columns
        assert same_multiset(spark_rows(published), spark_rows(expected))


def test_a_failed_run_leaves_the_published_version_alone(spark, tmp_path):
    folder = str(tmp_path)

    def write(rows: int, fail: bool = False):
        def run(path: str) -> list[str]:
            spark.range(rows).write.parquet(f"{path}/numbers")
            if fail:
                raise RuntimeError("made up for this test")
            return ["numbers"]

        return run

    publish.publish_tables(spark, folder, write(3))
    with pytest.raises(RuntimeError):
        publish.publish_tables(spark, folder, write(5, fail=True))
    assert publish.read_published(spark, folder, "numbers").count() == 3
    assert len(os.listdir(f"{folder}/versions")) == 1
    assert publish.publish_tables(spark, folder, write(4)).first().rows == 4
    with pytest.raises(FileNotFoundError):
        publish.read_published(spark, folder, "letters")


def test_files_in_any_order_and_repeated_give_one_ledger(spark, odd, tmp_path):
    rows = read_revenue_rows(spark, odd).cache()
    whole = spark_rows(ledger.update_ledger(rows, f"{tmp_path}/whole"))
    names = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    groups = [names[n::3] for n in (2, 0, 1, 2)]
    for group in groups:
        found = ledger.update_ledger(rows.where(F.col("source_file").isin(group)), f"{tmp_path}/parts", parts=4)
    assert same_multiset(spark_rows(found), whole)
    fact_ids = {r[0] for r in jobs.fact_table(spark, odd).select("transaction_id").distinct().collect()}
    assert {r[0] for r in whole} == fact_ids and len(whole) == len(fact_ids)


def test_a_part_of_the_ledger_is_written_by_several_tasks(spark, sf0001, tmp_path):
    path = f"{tmp_path}/sales"
    rows = read_revenue_rows(spark, sf0001)
    for _ in range(2):
        ledger.update_ledger(rows, path)
        assert [name for name in os.listdir(path) if name.startswith("part=")] == ["part=0"]
        assert len([name for name in os.listdir(f"{path}/part=0") if name.endswith(".parquet")]) > 1


def test_returning_to_old_values_is_a_new_version(spark):
    def row(at: int, user: float | None, region: str | None):
        return ("a.xlsx", at, user, "13-15", None, region, "Board", "Maths", "x", 1.0)

    rows = [row(1, 1.0, "North"), row(2, 1.0, "South"), row(3, 1.0, "South"), row(4, 1.0, "North"), row(4, 1.0, "North")]
    rows += [row(5, 2.0, None), row(6, 2.0, None), row(7, None, "North"), row(8, float("nan"), "North")]
    found = learners.profile_history(spark.createDataFrame(rows, PROFILE_SCHEMA))
    got = sorted((r.user_id, r.version, r.sheet_row, r.region, r.is_current) for r in found.collect())
    assert got == [(1.0, 1, 1, "North", False), (1.0, 2, 2, "South", False), (1.0, 3, 4, "North", True), (2.0, 1, 5, None, True)]
