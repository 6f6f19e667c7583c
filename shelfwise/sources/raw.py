"""Access to the raw tables of a landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.schemas import BUSINESS, raw_schema

ENTITIES = tuple(BUSINESS)


def raw_table_path(root: str, entity: str) -> str:
    """Location of the raw table of ``entity`` under ``root``."""
    return f"{root.rstrip('/')}/raw_{entity}.parquet"


def read_raw(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Read one raw table, selecting its declared columns by name.

    Selecting by name lets Parquet prune every other column at the scan.
    """
    schema = raw_schema(entity)
    df = spark.read.parquet(raw_table_path(root, entity))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def existing_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All raw tables under ``root``; one that does not exist yet is empty."""
    tables = {}
    for entity in ENTITIES:
        try:
            tables[entity] = read_raw(spark, root, entity)
        except AnalysisException:
            tables[entity] = spark.createDataFrame([], raw_schema(entity))
    return tables
