"""Deduplication of staged tables: the newest load of each key wins.

Loads repeat master data in full and feeds resend corrected rows, so every
staged table holds repeated keys. Each model keeps the row with the greatest
``ingestion_timestamp``; ties go to the row greatest in the remaining columns,
left to right, NULL lowest, so the result never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import hash_text
from shelfwise.operators.dedup import latest_per_key

LOAD_TIME = "ingestion_timestamp"


def dedup_suppliers(staged: DataFrame) -> DataFrame:
    return latest_per_key(staged, ["supplier_id"], LOAD_TIME)


def dedup_warehouses(staged: DataFrame) -> DataFrame:
    return latest_per_key(staged, ["warehouse_id"], LOAD_TIME)


def dedup_products(staged: DataFrame) -> DataFrame:
    return latest_per_key(staged, ["product_id"], LOAD_TIME)


def dedup_stores(staged: DataFrame) -> DataFrame:
    """Newest row per store, led by ``store_sk`` = MD5 of the store id (NULL stays NULL)."""
    winners = latest_per_key(staged, ["store_id"], LOAD_TIME)
    return winners.select(hash_text("store_id").alias("store_sk"), *staged.columns)


def dedup_inventory(staged: DataFrame) -> DataFrame:
    """Newest count per warehouse, product and parsed snapshot date; a recount replaces a count."""
    return latest_per_key(staged, ["warehouse_id", "product_id", "snapshot_date"], LOAD_TIME)


def dedup_shipments(staged: DataFrame) -> DataFrame:
    """Newest log per shipment; a later log with the delivery date replaces the undelivered one."""
    return latest_per_key(staged, ["shipment_id"], LOAD_TIME)


def dedup_sales(staged: DataFrame) -> DataFrame:
    """Newest line per transaction; a correction in a later daily table replaces the original."""
    return latest_per_key(staged, ["transaction_id"], LOAD_TIME)


def store_warehouse_map(shipments: DataFrame) -> DataFrame:
    """Each store's warehouse: that of its latest shipment, ties to the greatest shipment id.

    An unparsed (NULL) shipment date ranks below every date. A NULL store id
    is one row of its own.
    """
    winners = latest_per_key(shipments, ["store_id"], "shipment_date", tie_break=["shipment_id", "warehouse_id"])
    return winners.select("store_id", "warehouse_id", F.col("shipment_date").alias("last_shipment_date"))
