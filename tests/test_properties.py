"""Properties that must hold on any input: order independence, no lost or repeated facts."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.plans.model import SupplyChain
from shelfwise.sources.raw import ENTITIES, read_raw


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(params=["small", "odd"])
def model(spark, request):
    return SupplyChain(spark, request.getfixturevalue(request.param))


@pytest.fixture(params=["small", "odd"])
def shuffled_model(spark, request):
    """The same raw rows in another order and partitioning."""
    tables_dir = request.getfixturevalue(request.param)
    raw = {e: read_raw(spark, tables_dir, e).repartition(7, F.rand(seed=11)) for e in ENTITIES}
    return SupplyChain(spark, tables_dir, raw=raw), SupplyChain(spark, tables_dir)


@pytest.mark.parametrize("name", ["dedup_sales", "dedup_inventory", "dedup_shipments", "dedup_stores", "products_history"])
def test_results_ignore_row_order(shuffled_model, name):
    shuffled, plain = shuffled_model
    assert _rows(getattr(shuffled, name)) == _rows(getattr(plain, name))


def test_dedup_is_idempotent(model):
    once = model.dedup_sales
    from shelfwise.plans.dedup import dedup_sales

    assert _rows(dedup_sales(once)) == _rows(once)


@pytest.mark.parametrize(
    "enriched,facts,key",
    [
        ("sales_enriched", "dedup_sales", "transaction_id"),
        ("inventory_stock_status", "dedup_inventory", None),
        ("shipments_enriched", "dedup_shipments", "shipment_id"),
        ("supplier_deliveries", "dedup_shipments", "shipment_id"),
    ],
)
def test_enrichment_keeps_each_fact_once(model, enriched, facts, key):
    assert getattr(model, enriched).count() == getattr(model, facts).count()
    if key:
        assert _rows(getattr(model, enriched).select(key)) == _rows(getattr(model, facts).select(key))


def test_units_add_up_through_the_demand_chain(model):
    total = lambda df, c: df.agg(F.sum(c)).first()[0]
    sold = total(model.sales_enriched, "quantity_sold")
    assert total(model.daily_demand, "daily_units_sold") == sold
    assert total(model.fct_regional_sales_demand, "daily_units_sold") == sold


@pytest.mark.parametrize("history,key", [("products_history", "product_id"), ("stores_history", "store_id"),
                                         ("suppliers_history", "supplier_id"), ("warehouses_history", "warehouse_id")])
def test_versions_never_overlap(model, history, key):
    h = getattr(model, history)
    by_start = Window.partitionBy(key).orderBy("valid_from")
    checked = h.withColumn("next_from", F.lead("valid_from").over(by_start))
    assert checked.where(F.col("next_from").isNotNull() & (F.col("valid_to") != F.col("next_from"))).count() == 0
    assert checked.where(F.col("next_from").isNull() & F.col("valid_to").isNotNull()).count() == 0
    assert checked.where(F.col("valid_to") <= F.col("valid_from")).count() == 0
    assert h.groupBy(key).agg(F.count_if(F.col("valid_to").isNull()).alias("open")).where("open > 1").count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, small):
    from shelfwise import jobs

    def snapshot():
        return (
            _rows(jobs.source_freshness(spark, small)),
            _rows(jobs.stage_warehouses(spark, small)),
            _rows(jobs.products_history(spark, small)),
            _rows(jobs.sales_store_as_of(spark, small)),
        )

    before = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        during = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert during == before
