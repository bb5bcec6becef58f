"""Reading the input table and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edustar.session import output_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name close to ``wanted`` that the DataFrame doesn't use yet, in any case."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back.

    Whatever reads it starts from the files, so work isn't repeated for each
    reader and a lost executor costs no more than its own tasks.
    """
    path = output_dir(df.sparkSession, "corpus")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
