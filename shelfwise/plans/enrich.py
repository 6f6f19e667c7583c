"""Enrichment: each deduplicated fact joined to the master data valid at its time.

Every lookup is a point-in-time join on the trimmed id (versions match when
``valid_from <= t < valid_to``). Unmatched facts keep NULL attributes, and no
fact is dropped or repeated. The calendar key is computed from the calendar's
own rule (the surrogate key of the date inside the calendar's range), which
equals a lookup in ``dim_dates`` without a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import date_key, day_difference, flag
from shelfwise.operators.asof import point_in_time_join as _pit

SALES_COLUMNS = [
    "date_sk", "sales_date", "transaction_id", "store_id", "store_name", "region", "store_city",
    "store_state", "product_id", "product_name", "product_category", "brand", "quantity_sold",
    "unit_price", "discount_pct", "sale_amount", "net_sale_amount", "transaction_timestamp",
]

STOCK_COLUMNS = [
    "date_sk", "snapshot_date", "warehouse_id", "warehouse_city", "warehouse_state", "product_id",
    "product_name", "product_category", "brand", "unit_price", "quantity_available",
    "reorder_threshold", "is_stockout", "is_below_reorder_threshold", "inventory_value",
]

SHIPMENT_COLUMNS = [
    "date_sk", "shipment_id", "shipment_date", "expected_delivery_date", "actual_delivery_date",
    "warehouse_id", "warehouse_city", "warehouse_state", "store_id", "store_name", "region",
    "product_id", "product_name", "product_category", "brand", "supplier_id", "supplier_name",
    "supplier_country", "supplier_category", "quantity_shipped", "carrier", "delivery_delay_days",
    "is_on_time", "actual_lead_time_days",
]

DELIVERY_COLUMNS = [
    "date_sk", "date", "shipment_id", "warehouse_id", "store_id", "product_id", "carrier",
    "shipment_date", "expected_delivery_date", "actual_delivery_date", "delivery_delay_days",
    "is_on_time", "actual_lead_time_days", "supplier_id", "supplier_name", "supplier_country",
    "supplier_category",
]


# Setting: salt buckets for lookups whose history is too large to broadcast
# (0, the default, leaves hot keys to adaptive execution's skew-join splitting).
SALT_CONF = "spark.shelfwise.asofSaltBuckets"


def _lookup(broadcast: Mapping[str, bool] | None, bounds: str):
    """A point-in-time join whose broadcast choice for each history comes from ``broadcast``.

    ``broadcast`` maps a lookup key ('product_id', 'store_id', ...) to a
    decision made from a measured size bound; a missing key measures the
    history itself. A lookup that shuffles is salted when the session sets
    ``spark.shelfwise.asofSaltBuckets``. A history of None leaves the lookup
    out: its columns are NULL.
    """
    decided = dict(broadcast or {})

    def join(facts, history, key, at, attributes):
        if history is None:
            return facts.withColumns({name: F.lit(None).cast("string") for name in attributes})
        salts = int(facts.sparkSession.conf.get(SALT_CONF, "0")) or None
        return _pit(
            facts, history, key, at, attributes, bounds=bounds, broadcast=decided.get(key), salt_buckets=salts
        )

    return join


def net_amount(amount: str = "sale_amount", discount: str = "discount_pct"):
    """``amount * (1 - discount)``, a NULL discount counting as none: ``decimal(26,4)``."""
    return F.col(amount) * (F.lit(1) - F.coalesce(F.col(discount), F.lit(0).cast("decimal(12,2)")))


def sales_enriched(
    sales: DataFrame, products: DataFrame, stores: DataFrame, bounds: str = "half_open",
    broadcast: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Each sale with the store and product versions valid at its timestamp and its net amount."""
    at = "transaction_timestamp"
    join = _lookup(broadcast, bounds)
    facts = join(
        sales, stores, "store_id", at,
        {"store_name": "store_name", "region": "region", "store_city": "city", "store_state": "state"},
    )
    facts = join(
        facts, products, "product_id", at,
        {"product_name": "product_name", "product_category": "category", "brand": "brand"},
    )
    sales_date = F.to_date(F.col(at))
    return facts.select(
        date_key(sales_date).alias("date_sk"),
        sales_date.alias("sales_date"),
        *SALES_COLUMNS[2:16],
        net_amount().alias("net_sale_amount"),
        at,
    )


def inventory_stock_status(
    inventory: DataFrame, products: DataFrame, warehouses: DataFrame, bounds: str = "half_open",
    broadcast: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Each count flagged as stockout / below threshold and valued at the price valid that day.

    Stockout means exactly zero on hand (negative stock is not a stockout);
    NULL operands give 0 flags and a NULL value.
    """
    at = "snapshot_date"
    join = _lookup(broadcast, bounds)
    facts = join(inventory, warehouses, "warehouse_id", at, {"warehouse_city": "city", "warehouse_state": "state"})
    facts = join(
        facts, products, "product_id", at,
        {"product_name": "product_name", "product_category": "category", "brand": "brand", "unit_price": "unit_price"},
    )
    qty = F.col("quantity_available")
    return facts.select(
        date_key(at).alias("date_sk"),
        *STOCK_COLUMNS[1:12],
        flag(qty == 0).alias("is_stockout"),
        flag(qty < F.col("reorder_threshold")).alias("is_below_reorder_threshold"),
        (qty * F.col("unit_price")).alias("inventory_value"),
    )


def _delivery_measures():
    actual, expected, shipped = F.col("actual_delivery_date"), F.col("expected_delivery_date"), F.col("shipment_date")
    return {
        "delivery_delay_days": day_difference(actual, expected),
        "is_on_time": flag(actual <= expected),
        "actual_lead_time_days": day_difference(actual, shipped),
    }


def _with_supplier(facts: DataFrame, products: DataFrame, suppliers: DataFrame, product_attrs: dict, join) -> DataFrame:
    """Product version at the shipment date, then the supplier version of that product's supplier."""
    at = "shipment_date"
    facts = join(facts, products, "product_id", at, {**product_attrs, "supplier_id": "supplier_id"})
    return join(
        facts, suppliers, "supplier_id", at,
        {"supplier_name": "supplier_name", "supplier_country": "country", "supplier_category": "category"},
    )


def shipments_enriched(
    shipments: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    stores: DataFrame,
    warehouses: DataFrame,
    bounds: str = "half_open",
    broadcast: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Each shipment with warehouse, store, product and supplier as of its shipment date.

    Adds delay (actual - expected days), punctuality (actual on or before
    expected; undelivered is not on time) and lead time (actual - shipped).
    """
    at = "shipment_date"
    join = _lookup(broadcast, bounds)
    facts = join(shipments, warehouses, "warehouse_id", at, {"warehouse_city": "city", "warehouse_state": "state"})
    facts = join(facts, stores, "store_id", at, {"store_name": "store_name", "region": "region"})
    facts = _with_supplier(
        facts, products, suppliers,
        {"product_name": "product_name", "product_category": "category", "brand": "brand"}, join,
    )
    measures = _delivery_measures()
    return facts.select(
        date_key(at).alias("date_sk"),
        *SHIPMENT_COLUMNS[1:21],
        *[m.alias(name) for name, m in measures.items()],
    )


def supplier_deliveries(
    shipments: DataFrame, products: DataFrame, suppliers: DataFrame, bounds: str = "half_open",
    broadcast: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Each shipment with its supplier as of the shipment date and the same delivery measures."""
    facts = _with_supplier(shipments, products, suppliers, {}, _lookup(broadcast, bounds))
    measures = _delivery_measures()
    return facts.select(
        date_key("shipment_date").alias("date_sk"),
        F.col("shipment_date").alias("date"),
        "shipment_id", "warehouse_id", "store_id", "product_id", "carrier",
        "shipment_date", "expected_delivery_date", "actual_delivery_date",
        *[m.alias(name) for name, m in measures.items()],
        "supplier_id", "supplier_name", "supplier_country", "supplier_category",
    )
