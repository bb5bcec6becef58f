"""Streams of sheet files: how files are divided into batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from edustar.sources.sheets import REVENUE_SCHEMA
from edustar.streaming.dropped_stream import run_dropped_stream

FILES = 6
_DAY = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Six small files of made-up sales; the second sale of each lacks a date."""
    folder = tmp_path_factory.mktemp("landing")
    for i in range(FILES):
        sales = [(f"s{i}", row, float(row), float(i), None if row else _DAY, 10.0 * i, "Course", "Once", "Completed") for row in range(2)]
        spark.createDataFrame(sales, REVENUE_SCHEMA).coalesce(1).write.parquet(f"{folder}/sales/{i}")
    return str(folder)


def _batches(checkpoint: str) -> int:
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def test_small_files_are_quarantined_in_one_batch(spark, landing, tmp_path):
    run_dropped_stream(spark, f"{landing}/sales", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert _batches(f"{tmp_path}/checkpoint") == 1
    assert spark.read.parquet(f"{tmp_path}/out").count() == FILES


def test_a_number_of_files_can_bound_a_batch(spark, landing, tmp_path):
    run_dropped_stream(spark, f"{landing}/sales", f"{tmp_path}/out", f"{tmp_path}/checkpoint", files_per_trigger=3)
    assert _batches(f"{tmp_path}/checkpoint") == 2
    assert spark.read.parquet(f"{tmp_path}/out").count() == FILES
