"""Intermediate tables under the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the corpus tables, stored as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    The written table ends the lineage, so a lost executor only means that
    files are read again, and it gives the planner the table's true size.
    """
    path = fresh_dir(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many '_' behind it as make it differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
