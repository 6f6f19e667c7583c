"""Dimensions of the star schema: the calendar and the current master data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import surrogate_key
from shelfwise.operators.history import current_versions
from shelfwise.plans.history import PRODUCT, STORE, SUPPLIER, WAREHOUSE, MasterEntity

CALENDAR_FIRST_DAY = dt.date(2020, 1, 1)
# The spine stops before this day, so the calendar ends on 2030-12-30.
CALENDAR_STOP = dt.date(2030, 12, 31)


def dim_dates(spark: SparkSession, start: dt.date = CALENDAR_FIRST_DAY, stop: dt.date = CALENDAR_STOP) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``stop``.

    ``day_of_week`` counts from Sunday = 0; Saturday and Sunday are weekend;
    ``week_of_year`` is the ISO week; seasons are Winter (Dec-Feb), Spring,
    Summer and Autumn; day and month names are full English names.
    """
    days = (stop - start).days
    d = F.col("date")
    dow = F.dayofweek(d) - 1
    month = F.month(d)
    return (
        spark.range(days)
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
        .select(
            surrogate_key(d).alias("date_sk"),
            d,
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            month.alias("month"),
            F.dayofmonth(d).alias("day"),
            dow.alias("day_of_week"),
            F.weekofyear(d).alias("week_of_year"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.date_format(d, "MMMM").alias("month_name"),
            dow.isin(0, 6).alias("is_weekend"),
            F.when(month.isin(12, 1, 2), "Winter")
            .when(month.isin(3, 4, 5), "Spring")
            .when(month.isin(6, 7, 8), "Summer")
            .otherwise("Autumn")
            .alias("season"),
        )
    )


def _current_dimension(history: DataFrame, entity: MasterEntity, sk: str) -> DataFrame:
    current = current_versions(history, entity.key)
    return current.select(
        surrogate_key(entity.key).alias(sk), entity.key, *entity.tracked, "valid_from", "valid_to"
    )


def dim_products(history: DataFrame) -> DataFrame:
    """Current product versions keyed by ``product_sk`` = surrogate key of the product id."""
    return _current_dimension(history, PRODUCT, "product_sk")


def dim_stores(history: DataFrame) -> DataFrame:
    """Current store versions keyed by ``store_sk``."""
    return _current_dimension(history, STORE, "store_sk")


def dim_suppliers(history: DataFrame) -> DataFrame:
    """Current supplier versions keyed by ``supplier_sk``."""
    return _current_dimension(history, SUPPLIER, "supplier_sk")


def dim_warehouses(history: DataFrame) -> DataFrame:
    """Current warehouse versions keyed by ``warehouse_sk``."""
    return _current_dimension(history, WAREHOUSE, "warehouse_sk")
