"""Declared schemas of the seven raw sources.

Text sources (CSV, JSON, sheet exports) are read with these all-string
schemas, never inferred: inference costs an extra pass over the data and
would guess types that staging must decide explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


AUDIT_FIELDS = [
    T.StructField("_ingestion_timestamp", T.TimestampNTZType(), True),
    T.StructField("_source_system", T.StringType(), True),
    T.StructField("_source_object", T.StringType(), True),
]

SUPPLIERS = _strings("supplier_id", "supplier_name", "category", "country")
WAREHOUSES = _strings("warehouse_id", "city", "state")
PRODUCTS = _strings("product_id", "product_name", "category", "brand", "supplier_id", "unit_price")
STORE_LOCATIONS = _strings("store_id", "store_name", "city", "state", "region", "store_open_date")
INVENTORY = _strings("warehouse_id", "product_id", "quantity_available", "reorder_threshold", "snapshot_date")
SHIPMENTS = _strings(
    "shipment_id",
    "warehouse_id",
    "store_id",
    "product_id",
    "quantity_shipped",
    "shipment_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "carrier",
)
STORE_SALES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("store_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("quantity_sold", T.LongType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("discount_pct", T.DoubleType(), True),
        T.StructField("sale_amount", T.DoubleType(), True),
        T.StructField("transaction_timestamp", T.TimestampNTZType(), True),
    ]
)

# Business schema of each raw source, by entity name.
BUSINESS = {
    "suppliers": SUPPLIERS,
    "warehouses": WAREHOUSES,
    "products": PRODUCTS,
    "store_locations": STORE_LOCATIONS,
    "inventory": INVENTORY,
    "shipments": SHIPMENTS,
    "store_sales": STORE_SALES,
}


def raw_schema(entity: str) -> T.StructType:
    """Business columns of ``entity`` followed by the three audit columns."""
    return T.StructType(list(BUSINESS[entity].fields) + AUDIT_FIELDS)
