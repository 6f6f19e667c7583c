"""Entry points: each job reads the raw tables under ``tables_dir`` and returns a DataFrame.

Raw tables are Parquet datasets named ``raw_<entity>.parquet`` (suppliers,
warehouses, products, store_locations, inventory, shipments, store_sales).
Jobs return lazy frames; nothing is collected. ``run_time`` is the
processing clock stamped on staged rows and used as "now" by freshness
checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions import date_key, surrogate_key, trim_spaces
from shelfwise.operators.asof import point_in_time_join
from shelfwise.operators.dedup import latest_per_key
from shelfwise.operators.history import current_versions as current_versions_of
from shelfwise.plans import quality
from shelfwise.plans.forecast import demand_forecast as forecast_demand, forecast_error
from shelfwise.plans.history import PRODUCT, STORE, SUPPLIER, WAREHOUSE, HistoryStore, MasterEntity, snapshot_versions
from shelfwise.plans.publish import apply_all
from shelfwise.plans.model import SupplyChain
from shelfwise.plans.publish import build_star_schema, publish_marts as publish, quality_gated_publish as gated
from shelfwise.session import DEFAULT_RUN_TIME, fresh_dir, temporary_dir
from shelfwise.sources.raw import read_raw


def _model(spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> SupplyChain:
    return SupplyChain(spark, tables_dir, run_time)


# staging
def stage_suppliers(spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return _model(spark, tables_dir, run_time).staged("suppliers")


def stage_warehouses(spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return _model(spark, tables_dir, run_time).staged("warehouses")


def stage_products(spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return _model(spark, tables_dir, run_time).staged("products")


def stage_stores(spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return _model(spark, tables_dir, run_time).staged("store_locations")


def stage_inventory(spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return _model(spark, tables_dir, run_time).staged("inventory")


def stage_shipments(spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return _model(spark, tables_dir, run_time).staged("shipments")


def stage_sales(spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return _model(spark, tables_dir, run_time).staged("store_sales")


# deduplication
def dedup_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dedup_suppliers


def dedup_warehouses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dedup_warehouses


def dedup_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dedup_products


def dedup_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dedup_stores


def dedup_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dedup_inventory


def dedup_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dedup_shipments


def dedup_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dedup_sales


def store_warehouse_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).store_warehouse_map


def latest_inventory_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic newest-row-per-key operator on raw inventory text, untrimmed and unparsed."""
    raw = read_raw(spark, tables_dir, "inventory")
    return latest_per_key(raw, ["warehouse_id", "product_id", "snapshot_date"], "_ingestion_timestamp")


def product_supplier_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys of (product id, supplier id) pairs, one per raw product row."""
    raw = read_raw(spark, tables_dir, "products")
    trimmed = raw.select(trim_spaces("product_id").alias("product_id"), trim_spaces("supplier_id").alias("supplier_id"))
    return trimmed.withColumn("sk", surrogate_key("product_id", "supplier_id"))


# history and dimensions
def _stored_history(spark: SparkSession, tables_dir: str, entity: MasterEntity, store_root: str | None) -> DataFrame:
    """Extend the history stored under ``store_root`` (a new store if not given) by the loads it lacks."""
    model = _model(spark, tables_dir)
    store = HistoryStore(spark, store_root or fresh_dir(spark, "history"))
    return store.apply(model.staged(model.SOURCES[entity.name]), entity)


def products_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    return _stored_history(spark, tables_dir, PRODUCT, store_root)


def stores_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    return _stored_history(spark, tables_dir, STORE, store_root)


def suppliers_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    return _stored_history(spark, tables_dir, SUPPLIER, store_root)


def warehouses_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    return _stored_history(spark, tables_dir, WAREHOUSE, store_root)


def current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open version of each product in the replayed product history."""
    return current_versions_of(_model(spark, tables_dir).products_history, PRODUCT.key)


def snapshot_run(spark: SparkSession, tables_dir: str, store_root: str | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Bring the four stored master histories up to date, applying each new load once in order.

    Histories persist under ``store_root`` (a fresh folder under the shared
    folder when not given); a rerun applies nothing new.
    """
    model = _model(spark, tables_dir)
    store = HistoryStore(spark, store_root or fresh_dir(spark, "history"))
    return snapshot_versions(apply_all(store, model, until=until))


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_dates


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_products


def dim_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_stores


def dim_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_suppliers


def dim_warehouses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_warehouses


# joins
def sales_store_as_of(spark: SparkSession, tables_dir: str, bounds: str = "half_open") -> DataFrame:
    """Each deduplicated sale with the region of the store version valid at its timestamp."""
    model = _model(spark, tables_dir)
    joined = point_in_time_join(
        model.dedup_sales, model.stores_history, "store_id", "transaction_timestamp",
        {"region": "region"}, bounds=bounds, valid_from_as="valid_from",
        broadcast=model.broadcast_decisions(STORE)["store_id"],
    )
    return joined.select("transaction_id", "store_id", "transaction_timestamp", "region", "valid_from")


def shipment_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated shipment with the calendar key of its shipment date."""
    shipments = _model(spark, tables_dir).dedup_shipments
    return shipments.select("shipment_id", "shipment_date", date_key("shipment_date").alias("date_sk"))


def sales_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).sales_enriched


def inventory_stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).inventory_stock_status


def shipments_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).shipments_enriched


def supplier_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).supplier_deliveries


# facts
def daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).daily_demand


def demand_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).demand_trends


def fct_product_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).fct_product_stockouts


def fct_supplier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).fct_supplier_performance


def fct_regional_sales_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).fct_regional_sales_demand


def fct_warehouse_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).fct_warehouse_efficiency


def fct_warehouse_efficiency_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).fct_warehouse_efficiency_fan_out


# reports
def top_stockout_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).top_stockout_products


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).supplier_scorecard


def stockout_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stockout_episodes


def supplier_lead_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).supplier_lead_time_trend


def carrier_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).carrier_reliability


def supplier_delay_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).supplier_delay_percentiles_approx


def slow_mover_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).slow_mover_ratio


# planning
def demand_forecast_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).demand_forecast_dataset


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).demand_forecast


def demand_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the forecasts of the last four weeks are off, beside a plain four-week mean."""
    model = _model(spark, tables_dir)
    series = model.demand_forecast_dataset.checkpoint()
    return forecast_error(forecast_demand(series), series)


def replenishment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).replenishment_plan


def stock_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stock_transfers


# flows
def warehouse_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).warehouse_backlog


def store_stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).store_stock_ledger


def stockout_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stockout_drivers


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).sales_restatements


# quality
def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.staged_not_null(_model(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.declared_unique(_model(spark, tables_dir))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.staged_relationships(_model(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return quality.raw_freshness(_model(spark, tables_dir), now)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 65 declared checks; frames that several of them read are stored until the report is done."""
    model = _model(spark, tables_dir)
    with temporary_dir(spark, "quality") as work:
        model.materialize(work)
        return quality.quality_report(model)


# publishing
def publish_marts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the nine marts under ``root`` (fresh under the shared folder when not given); only they remain."""
    root = root or fresh_dir(spark, "marts")
    model = _model(spark, tables_dir)
    with temporary_dir(spark, "work") as work:
        model.materialize(work, levels=SupplyChain.MART_LEVELS)
        return publish(model.marts(), root)


def quality_gated_publish(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run every declared check and publish the marts only when no error-level check fails."""
    root = root or fresh_dir(spark, "marts")
    model = _model(spark, tables_dir)
    with temporary_dir(spark, "work") as work:
        model.materialize(work, levels=SupplyChain.GATED_LEVELS)
        return gated(model, root)


def star_schema_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stage, deduplicate, snapshot history, enrich, aggregate and store the nine marts."""
    return build_star_schema(spark, tables_dir, root or fresh_dir(spark, "star"))
