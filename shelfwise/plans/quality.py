"""The declared data checks of the star schema and the freshness limits of the sources.

65 rules: 31 not-null, 12 unique and 22 relationships, over staged,
deduplicated, enriched, dimension and fact results. Staging relationships are
warnings; every other rule is an error. All rules on one table share one scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.quality import (
    FreshnessLimit,
    duplicate_failures,
    key_counts,
    not_null_failures,
    rule_failures,
    source_freshness,
)
from shelfwise.plans.history import PRODUCT
from shelfwise.plans.model import SupplyChain
from shelfwise.session import temporary_dir

NOT_NULL = {
    "stg_store_locations": ["store_id"],
    "stg_shipments": ["shipment_id", "warehouse_id", "product_id"],
    "stg_store_sales": ["transaction_id", "store_id", "product_id"],
    "stg_suppliers": ["supplier_id", "supplier_name"],
    "stg_warehouses": ["warehouse_id"],
    "stg_products": ["product_id", "product_name"],
    "stg_inventory": ["warehouse_id", "product_id"],
    "int_dedup_products": ["product_id"],
    "int_dedup_suppliers": ["supplier_id"],
    "int_dedup_warehouses": ["warehouse_id"],
    "int_dedup_stores": ["store_id"],
    "int_dedup_store_sales": ["transaction_id"],
    "int_dedup_shipments": ["shipment_id"],
    "int_dedup_inventory": ["snapshot_date"],
    "dim_dates": ["date_sk", "date"],
    "dim_products": ["product_sk", "product_id"],
    "dim_stores": ["store_sk", "store_id"],
    "dim_suppliers": ["supplier_sk", "supplier_id"],
    "dim_warehouses": ["warehouse_sk", "warehouse_id"],
}

UNIQUE = [
    ("int_dedup_products", "product_id"),
    ("int_dedup_suppliers", "supplier_id"),
    ("int_dedup_warehouses", "warehouse_id"),
    ("int_dedup_stores", "store_id"),
    ("int_dedup_store_sales", "transaction_id"),
    ("int_dedup_shipments", "shipment_id"),
    ("dim_dates", "date_sk"),
    ("dim_dates", "date"),
    ("dim_products", "product_sk"),
    ("dim_stores", "store_sk"),
    ("dim_suppliers", "supplier_sk"),
    ("dim_warehouses", "warehouse_sk"),
]

# (child table, column, parent table); the parent column has the same name.
RELATIONSHIPS = [
    ("stg_shipments", "warehouse_id", "stg_warehouses"),
    ("stg_shipments", "product_id", "stg_products"),
    ("stg_store_sales", "store_id", "stg_store_locations"),
    ("stg_store_sales", "product_id", "stg_products"),
    ("stg_products", "supplier_id", "stg_suppliers"),
    ("stg_inventory", "warehouse_id", "stg_warehouses"),
    ("stg_inventory", "product_id", "stg_products"),
    ("int_inventory_stock_status", "date_sk", "dim_dates"),
    ("int_inventory_stock_status", "product_id", "dim_products"),
    ("int_inventory_stock_status", "warehouse_id", "dim_warehouses"),
    ("int_store_sales_enriched", "date_sk", "dim_dates"),
    ("int_store_sales_enriched", "product_id", "dim_products"),
    ("int_store_sales_enriched", "store_id", "dim_stores"),
    ("int_product_demand_trends", "date_sk", "dim_dates"),
    ("int_supplier_delivery_performance", "date_sk", "dim_dates"),
    ("int_supplier_delivery_performance", "supplier_id", "dim_suppliers"),
    ("fct_product_stockouts", "date_sk", "dim_dates"),
    ("fct_product_stockouts", "warehouse_id", "dim_warehouses"),
    ("fct_product_stockouts", "product_id", "dim_products"),
    ("fct_supplier_performance", "supplier_id", "dim_suppliers"),
    ("fct_regional_sales_demand", "date_sk", "dim_dates"),
    ("fct_warehouse_efficiency", "warehouse_id", "dim_warehouses"),
]

# Age limits of each raw source's newest load: (warn after, error after).
FRESHNESS = {
    "suppliers": FreshnessLimit(dt.timedelta(days=7), dt.timedelta(days=14)),
    "warehouses": FreshnessLimit(dt.timedelta(days=7), dt.timedelta(days=14)),
    "products": FreshnessLimit(dt.timedelta(days=7), dt.timedelta(days=14)),
    "store_locations": FreshnessLimit(dt.timedelta(days=7), dt.timedelta(days=14)),
    "store_sales": FreshnessLimit(dt.timedelta(hours=2), dt.timedelta(hours=4)),
    "inventory": FreshnessLimit(dt.timedelta(hours=12), dt.timedelta(hours=24)),
    "shipments": FreshnessLimit(dt.timedelta(hours=24), dt.timedelta(hours=48)),
}

_STAGED = {
    "stg_suppliers": "suppliers",
    "stg_warehouses": "warehouses",
    "stg_products": "products",
    "stg_store_locations": "store_locations",
    "stg_inventory": "inventory",
    "stg_shipments": "shipments",
    "stg_store_sales": "store_sales",
}

_MODELS = {
    "int_dedup_products": "dedup_products",
    "int_dedup_suppliers": "dedup_suppliers",
    "int_dedup_warehouses": "dedup_warehouses",
    "int_dedup_stores": "dedup_stores",
    "int_dedup_store_sales": "dedup_sales",
    "int_dedup_shipments": "dedup_shipments",
    "int_dedup_inventory": "dedup_inventory",
    "int_product_demand_trends": "demand_trends",
}

# Enriched results with the lookups that their rules need: the other looked-up columns are not checked.
_ENRICHED = {
    "int_inventory_stock_status": ("inventory_stock_status",),
    "int_store_sales_enriched": ("sales_enriched",),
    "int_supplier_delivery_performance": ("supplier_deliveries", PRODUCT),
}

# Enriched results that no rule needs a lookup for: they are the deduplicated rows with more columns.
_SAME_ROWS = {
    "int_dedup_store_sales": "int_store_sales_enriched",
    "int_dedup_inventory": "int_inventory_stock_status",
}


def table(model: SupplyChain, name: str) -> DataFrame:
    """The result a rule names: ``stg_*`` staged, ``int_*`` intermediate, ``dim_*``/``fct_*`` marts."""
    if name in _STAGED:
        return model.staged(_STAGED[name])
    if name in _ENRICHED:
        return model.with_lookups(*_ENRICHED[name])
    return getattr(model, _MODELS.get(name, name))


def staged_not_null(model: SupplyChain) -> DataFrame:
    """Failures of the 14 not-null rules on staged tables: ``model, column_name, failures``."""
    parts = [not_null_failures(table(model, t), t, cols) for t, cols in NOT_NULL.items() if t.startswith("stg_")]
    return reduce(DataFrame.unionByName, parts)


def declared_unique(model: SupplyChain) -> DataFrame:
    """Failures of the 12 unique rules: ``model, column_name, failures``."""
    return reduce(DataFrame.unionByName, [duplicate_failures(table(model, t), t, c) for t, c in UNIQUE])


def checked_columns(not_null: dict, unique: list, relationships: list) -> dict[str, dict[str, bool]]:
    """The columns that rules read in each table, and whether a rule depends on their values."""
    columns: dict[str, dict[str, bool]] = {}
    for t, names in not_null.items():
        columns.setdefault(t, {}).update({c: False for c in names})
    for t, c in unique + [(t, c) for t, c, _ in relationships] + [(p, c) for _, c, p in relationships]:
        columns.setdefault(t, {})[c] = True
    return columns


def checked_keys(model: SupplyChain, not_null: dict, unique: list, relationships: list) -> DataFrame:
    """Counts of every key that the given rules depend on, from one scan per table.

    Deduplicated facts are counted in the scan of their enriched rows. Only
    relationships compare keys between tables. The ids of all other columns,
    most of them as many as there are facts, are summed up here.
    """
    tables = checked_columns(not_null, unique, relationships)
    compared = {(t, c) for child, c, parent in relationships for t in (child, parent)}
    scans: dict[str, dict[tuple[str, str], bool]] = {}
    for t, columns in tables.items():
        # With closed bounds all lookups are joined, and may repeat rows.
        source = _SAME_ROWS.get(t) if model.bounds == "half_open" else None
        scans.setdefault(source if source in tables else t, {}).update({(t, c): by_value for c, by_value in columns.items()})
    counts = [key_counts(table(model, t), columns, compared) for t, columns in scans.items()]
    return reduce(DataFrame.unionByName, counts).groupBy("model", "column_name", "key").agg(
        F.sum("rows").alias("rows"), F.sum("repeated").alias("repeated")
    )


def _failures(model: SupplyChain, not_null: dict, unique: list, relationships: list) -> dict[tuple, int]:
    """Failures by ``(check, table, column, parent)``; rules without any are missing.

    The counted keys are stored until all rules are answered from them; only
    a number per rule reaches the driver.
    """
    counts = checked_keys(model, not_null, unique, relationships)
    parents = model.spark.createDataFrame(relationships, "model string, column_name string, parent string")
    with temporary_dir(model.spark, "checks") as folder:
        counts.write.parquet(folder)
        found = rule_failures(model.spark.read.schema(counts.schema).parquet(folder), parents).collect()
    return {tuple(r)[:4]: r["failures"] for r in found}


def staged_relationships(model: SupplyChain) -> DataFrame:
    """Failures of the 7 staging relationships: ``model, column_name, parent, failures``."""
    rules = [r for r in RELATIONSHIPS if r[0].startswith("stg_")]
    found = _failures(model, {}, [], rules)
    rows = [(*r, found.get(("relationships", *r), 0)) for r in rules]
    return model.spark.createDataFrame(rows, "model string, column_name string, parent string, failures long")


def raw_freshness(model: SupplyChain, now: dt.datetime) -> DataFrame:
    """Grade each raw source by the age of its newest load at ``now``."""
    sources = {name: model.raw(name) for name in FRESHNESS}
    return source_freshness(model.spark, sources, FRESHNESS, now)


def quality_report(model: SupplyChain) -> DataFrame:
    """Every declared rule: ``table_name, column_name, check, severity, failures, status``."""
    found = _failures(model, NOT_NULL, UNIQUE, RELATIONSHIPS)
    rules = [(t, c, "not_null", None) for t, columns in NOT_NULL.items() for c in columns]
    rules += [(t, c, "unique", None) for t, c in UNIQUE] + [(t, c, "relationships", p) for t, c, p in RELATIONSHIPS]
    rows = []
    for t, column, check, parent in rules:
        severity = "warn" if check == "relationships" and t.startswith("stg_") else "error"
        failures = found.get((check, t, column, parent), 0)
        rows.append((t, column, check, severity, failures, severity if failures else "pass"))
    return model.spark.createDataFrame(
        rows, "table_name string, column_name string, check string, severity string, failures long, status string"
    )
