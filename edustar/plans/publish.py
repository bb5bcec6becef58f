"""Publishing a set of tables in a folder, so that readers always see one whole version.

Each version is written to a folder of its own. A single row appended to the
folder's ``published`` table then makes it the current one: Spark moves that
row's file into place in one step, so readers see the old version or the new
one, never a mixture. A run that fails before removes what it has written and
changes nothing. Earlier versions stay until their owner removes them, since
somebody may still be reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustar.session import remove_own

VERSIONS = "number long, version string, tables array<string>"


def _current(spark: SparkSession, folder: str):
    try:
        published = spark.read.schema(VERSIONS).parquet(f"{folder}/published")
    except AnalysisException:  # nothing is published there yet
        return None
    return published.orderBy(F.desc("number"), F.desc("version")).first()


def publish_tables(spark: SparkSession, folder: str, write: Callable[[str], list[str]]) -> DataFrame:
    """Make the tables that ``write`` puts under the path it is given the current version of ``folder``.

    ``write`` returns the tables' names. Returns one row for each table:
    ``table_name``, ``path``, ``rows`` and ``columns``, as read back.
    """
    folder, version = folder.rstrip("/"), uuid.uuid4().hex
    path = f"{folder}/versions/{version}"
    try:
        names = write(path)
        before = _current(spark, folder)
        row = (before["number"] + 1 if before else 0, version, names)
        spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(f"{folder}/published")
    except BaseException:
        remove_own(spark, path)  # made in this run, and nobody knows of it
        raise
    found = []
    for name in names:
        table = read_published(spark, folder, name)
        found.append((name, f"{path}/{name}", table.count(), table.columns))
    return spark.createDataFrame(found, "table_name string, path string, rows long, columns array<string>")


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the current version of a published folder."""
    current = _current(spark, folder.rstrip("/"))
    if current is None or name not in current["tables"]:
        raise FileNotFoundError(f"{name} isn't published in {folder}")
    return spark.read.parquet(f"{folder.rstrip('/')}/versions/{current['version']}/{name}")
