"""Spark session settings and the shared folder for written tables.

Written outputs (star-schema tables, quarantines, stream state) go under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so lineage can be cut there and tasks lost mid-job can be
recomputed. A local session without that setting gets a fresh folder of its
own; a cluster session without it is refused.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that matter for this workload at any scale: adaptive execution
# re-plans joins and coalesces small shuffle partitions, the skew-join rule
# splits the partition of a hot user key, and timestamps stay zone-free.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "edustar",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with this library's settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, giving a local session one if unset."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for "
            "checkpoints and written tables"
        )
    folder = tempfile.mkdtemp(prefix="edustar-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's written tables."""
    base = ensure_checkpoint_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut a DataFrame's lineage by writing it as a table in the shared checkpoint folder.

    Used where a result is read several times (the split counts rows, then
    emits them; the forest and the scoring read the split), so the plan above
    it runs once and a lost executor recomputes from the table, not the join.
    Parquet keeps later reads columnar, so each reader reads only its columns.
    """
    base = ensure_checkpoint_dir(df.sparkSession)
    path = f"{base}/materialized-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder of written tables; only for folders that the caller made in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def short_lived(df):
    """Like ``materialize``, but the written table is removed at the end of the ``with`` block."""
    path = output_dir(df.sparkSession, "short-lived")
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.parquet(path)
    finally:
        remove_own(df.sparkSession, path)


def write_table(df, path: str, partition_by: list[str] | None = None):
    """Write a DataFrame as parquet (replacing what was there) and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
