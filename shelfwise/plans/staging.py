"""Staging: type and clean each raw source, one output row per raw row.

Every staged table ends with ``ingestion_timestamp`` (the raw load time),
``loaded_at`` (the run's processing time) and ``source_table``. Staging drops
no rows and shuffles nothing: it is one projection per source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import money, parse_date, timestamp_literal, trim_spaces, whole_number
from shelfwise.functions.columns import DAY_FIRST, ISO_DATE


def _lineage(raw_name: str, loaded_at: dt.datetime) -> list[Column]:
    return [
        F.col("_ingestion_timestamp").alias("ingestion_timestamp"),
        timestamp_literal(loaded_at).alias("loaded_at"),
        F.lit(f"raw.{raw_name}").alias("source_table"),
    ]


def _trimmed(*names: str) -> list[Column]:
    return [trim_spaces(n).alias(n) for n in names]


def stage_suppliers(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Trim id, name, category and country."""
    return raw.select(
        *_trimmed("supplier_id", "supplier_name", "category", "country"),
        *_lineage("suppliers", loaded_at),
    )


def stage_warehouses(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Trim id, city and state."""
    return raw.select(*_trimmed("warehouse_id", "city", "state"), *_lineage("warehouses", loaded_at))


def stage_products(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Trim the text columns; price to ``decimal(12,2)`` rounding half up ('4.185' is 4.19)."""
    return raw.select(
        *_trimmed("product_id", "product_name", "category", "brand", "supplier_id"),
        money("unit_price", "a product price").alias("unit_price"),
        *_lineage("products", loaded_at),
    )


def stage_stores(raw: DataFrame, loaded_at: dt.datetime, date_formats: tuple[str, ...] = (DAY_FIRST,)) -> DataFrame:
    """Trim the text columns (region keeps its case); opening date day-first only by default."""
    return raw.select(
        *_trimmed("store_id", "store_name", "city", "state", "region"),
        parse_date("store_open_date", date_formats).alias("store_open_date"),
        *_lineage("store_locations", loaded_at),
    )


def stage_inventory(
    raw: DataFrame, loaded_at: dt.datetime, date_formats: tuple[str, ...] = (DAY_FIRST, ISO_DATE)
) -> DataFrame:
    """Trim ids; whole-number stock and threshold; snapshot date day-first, else ISO, else NULL."""
    return raw.select(
        *_trimmed("warehouse_id", "product_id"),
        whole_number("quantity_available", "a stock quantity").alias("quantity_available"),
        whole_number("reorder_threshold", "a reorder threshold").alias("reorder_threshold"),
        parse_date("snapshot_date", date_formats).alias("snapshot_date"),
        *_lineage("inventory", loaded_at),
    )


def stage_shipments(raw: DataFrame, loaded_at: dt.datetime, date_formats: tuple[str, ...] = (DAY_FIRST,)) -> DataFrame:
    """Trim ids and carrier; whole-number quantity; three dates, day-first only by default."""
    return raw.select(
        *_trimmed("shipment_id", "warehouse_id", "store_id", "product_id"),
        whole_number("quantity_shipped", "a shipped quantity").alias("quantity_shipped"),
        parse_date("shipment_date", date_formats).alias("shipment_date"),
        parse_date("expected_delivery_date", date_formats).alias("expected_delivery_date"),
        parse_date("actual_delivery_date", date_formats).alias("actual_delivery_date"),
        trim_spaces("carrier").alias("carrier"),
        *_lineage("shipments", loaded_at),
    )


def stage_sales(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Trim ids; money and discount to ``decimal(12,2)`` half up; timestamp kept."""
    return raw.select(
        *_trimmed("transaction_id", "store_id", "product_id"),
        whole_number("quantity_sold", "a sold quantity").alias("quantity_sold"),
        money("unit_price", "a sale price").alias("unit_price"),
        money("discount_pct", "a discount").alias("discount_pct"),
        money("sale_amount", "a sale amount").alias("sale_amount"),
        F.col("transaction_timestamp").cast("timestamp_ntz").alias("transaction_timestamp"),
        *_lineage("store_sales", loaded_at),
    )


STAGERS = {
    "suppliers": stage_suppliers,
    "warehouses": stage_warehouses,
    "products": stage_products,
    "store_locations": stage_stores,
    "inventory": stage_inventory,
    "shipments": stage_shipments,
    "store_sales": stage_sales,
}
