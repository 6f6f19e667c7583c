"""Physical plans stay on the JVM and never pair rows without a key.

No Cartesian product or nested-loop join (every join has an equality key),
no Python UDF evaluation, and the fact scans read only the columns they use.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shelfwise import jobs
from shelfwise.plans import quality
from shelfwise.plans.model import SupplyChain

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

PLANNED = [
    jobs.dedup_sales, jobs.store_warehouse_map, jobs.products_history, jobs.dim_products,
    jobs.sales_enriched, jobs.inventory_stock_status, jobs.shipments_enriched, jobs.supplier_deliveries,
    jobs.daily_demand, jobs.demand_trends, jobs.fct_product_stockouts, jobs.fct_supplier_performance,
    jobs.fct_regional_sales_demand, jobs.fct_warehouse_efficiency, jobs.fct_warehouse_efficiency_fan_out,
    jobs.top_stockout_products, jobs.supplier_scorecard, jobs.carrier_reliability,
    jobs.supplier_delay_percentiles_approx, jobs.slow_mover_ratio, jobs.supplier_lead_time_trend,
    jobs.demand_forecast_dataset, jobs.replenishment_plan, jobs.stock_transfers, jobs.warehouse_backlog,
    jobs.store_stock_ledger, jobs.stockout_drivers, jobs.sales_restatements,
    jobs.check_not_null, jobs.check_unique, jobs.check_relationships,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_no_pairing_without_a_key_and_no_python(spark, small, job):
    plan = plan_text(job(spark, small))
    for word in FORBIDDEN:
        assert word not in plan


def test_sales_scan_reads_only_used_columns(spark, small):
    plan = plan_text(jobs.daily_demand(spark, small))
    sales_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "transaction_id" in line]
    assert sales_scans
    for line in sales_scans:
        assert "_source_system" not in line and "_source_object" not in line


def test_master_data_is_broadcast_to_the_facts(spark, small):
    plan = plan_text(jobs.shipments_enriched(spark, small))
    assert plan.count("BroadcastHashJoin") >= 4


def test_large_history_lookups_shuffle_and_can_be_salted(spark, small):
    from shelfwise.plans.model import SupplyChain

    plain = SupplyChain(spark, small).sales_enriched
    spark.conf.set("spark.shelfwise.broadcastLimitBytes", "0")
    spark.conf.set("spark.shelfwise.asofSaltBuckets", "4")
    try:
        salted = SupplyChain(spark, small).sales_enriched
        plan = plan_text(salted)
        rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
        assert "__pit_salt" in plan
        assert rows(salted) == rows(plain)
    finally:
        spark.conf.unset("spark.shelfwise.broadcastLimitBytes")
        spark.conf.unset("spark.shelfwise.asofSaltBuckets")


@pytest.mark.parametrize(
    ("job", "lookups"),
    [
        ("carrier_reliability", 0), ("top_stockout_products", 0), ("stockout_episodes", 0),
        ("supplier_scorecard", 1), ("supplier_lead_time_trend", 1), ("fct_supplier_performance", 2),
    ],
)
def test_only_needed_lookups_are_joined(spark, small, job, lookups):
    plan = getattr(jobs, job)(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("Join (?:Inner|LeftOuter)", plan)) == lookups


def test_checks_scan_each_table_once(spark, small):
    rules = [r for r in quality.RELATIONSHIPS if r[0].startswith("stg_")]
    staged = {t: c for t, c in quality.NOT_NULL.items() if t.startswith("stg_")}
    plan = plan_text(quality.checked_keys(SupplyChain(spark, small), staged, [], rules))
    scans = re.findall(r"Location: .*/(raw_\w+)\.parquet", plan)
    assert sorted(scans) == sorted(set(scans)) and len(scans) == 7


def test_marts_read_each_fact_table_once(spark, small, scratch):
    model = SupplyChain(spark, small)
    model.materialize(scratch, levels=SupplyChain.MART_LEVELS)
    for name in ("fct_product_stockouts", "fct_supplier_performance", "fct_regional_sales_demand", "fct_warehouse_efficiency"):
        plan = plan_text(getattr(model, name))
        for source in ("raw_shipments", "raw_inventory", "raw_store_sales"):
            assert source not in plan


def test_rows_of_a_key_are_sorted_by_its_hash_first(spark, small):
    plan = plan_text(jobs.dedup_sales(spark, small))
    assert "xxhash64(transaction_id" in plan
    assert "WindowGroupLimit" in plan


def test_checks_keep_only_keys_that_relationships_compare(spark):
    sales = spark.createDataFrame(
        [("x1", "P1"), ("x1", "P9"), ("x2", ""), ("x3", None), (None, "P9"), (None, "P9")], "transaction_id string, product_id string"
    )
    products = spark.createDataFrame([("P1",), ("P1",), (None,)], "product_id string")
    model = SupplyChain(spark, None)
    model.use("dedup_sales", sales)
    model.use("dim_products", products)
    unique = [("dedup_sales", "transaction_id"), ("dim_products", "product_id")]
    rules = {"dedup_sales": ["transaction_id"]}, unique, [("dedup_sales", "product_id", "dim_products")]
    kept = {(r["model"], r["column_name"], r["key"], r["rows"], r["repeated"]) for r in quality.checked_keys(model, *rules).collect()}
    assert kept == {
        ("dedup_sales", "transaction_id", "", 4, 1), ("dedup_sales", "transaction_id", None, 2, 0),
        ("dedup_sales", "product_id", "P1", 1, 0), ("dedup_sales", "product_id", "P9", 3, 1),
        ("dedup_sales", "product_id", "", 1, 0), ("dedup_sales", "product_id", None, 1, 0),
        ("dim_products", "product_id", "P1", 2, 1), ("dim_products", "product_id", None, 1, 0),
    }
    found = quality._failures(model, *rules)
    assert found["not_null", "dedup_sales", "transaction_id", None] == 2
    assert found["unique", "dedup_sales", "transaction_id", None] == found["unique", "dim_products", "product_id", None] == 1
    assert found["relationships", "dedup_sales", "product_id", "dim_products"] == 4


@pytest.mark.parametrize(("bounds", "scans"), [("half_open", 1), ("closed", 2)])
def test_deduplicated_facts_are_checked_with_their_enriched_rows(spark, small, scratch, bounds, scans):
    model = SupplyChain(spark, small, bounds=bounds)
    model.materialize(scratch, levels=(("dedup_sales",),))
    unique = [("int_dedup_store_sales", "transaction_id")]
    rules = [("int_store_sales_enriched", "store_id", "dim_stores")]
    counts = quality.checked_keys(model, {"int_dedup_store_sales": ["transaction_id"]}, unique, rules)
    assert len(re.findall(r"Location: .*/dedup_sales\]", plan_text(counts))) == scans
    rows = {m: n for m, n in counts.groupBy("model").sum("rows").collect()}
    assert rows["int_dedup_store_sales"] == rows["int_store_sales_enriched"] == model.dedup_sales.count()
