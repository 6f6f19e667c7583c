"""Small hand-built inputs with expected values worked out from the definitions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import date_key, surrogate_key, whole_number, parse_date
from shelfwise.functions.columns import DAY_FIRST, ISO_DATE
from shelfwise.operators.asof import point_in_time_join
from shelfwise.operators.dedup import latest_per_key
from shelfwise.operators.history import current_versions, replay_loads, scd2_merge
from shelfwise.plans import dimensions, enrich, facts

T1 = dt.datetime(2024, 1, 1, 2, 0)
T2 = dt.datetime(2024, 2, 1, 2, 0)


def test_whole_numbers_round_half_away_and_reject_text(spark):
    df = spark.createDataFrame([("12.0",), ("2.5",), ("-2.5",), (None,)], "q string")
    got = [r[0] for r in df.select(whole_number("q")).collect()]
    assert got == [12, 3, -3, None]
    bad = spark.createDataFrame([("abc",)], "q string")
    with pytest.raises(Exception):
        bad.select(whole_number("q")).collect()


def test_dates_day_first_and_iso(spark):
    df = spark.createDataFrame([("5/3/2024",), ("2024-03-05",), ("31/02/2024",), (" 05/03/2024 ",)], "d string")
    inventory = [r[0] for r in df.select(parse_date("d", (DAY_FIRST, ISO_DATE))).collect()]
    shipments = [r[0] for r in df.select(parse_date("d")).collect()]
    march5 = dt.date(2024, 3, 5)
    assert inventory == [march5, march5, None, march5]
    assert shipments == [march5, None, None, march5]


def test_surrogate_and_date_keys(spark):
    df = spark.createDataFrame([("P1", None, dt.date(2024, 1, 7), dt.date(2019, 12, 31))], "p string, s string, d date, old date")
    row = df.select(
        surrogate_key("p"), surrogate_key("p", "s"), date_key("d"), date_key("old")
    ).first()
    assert row[0] == "5f2b9323c39ee3c861a7b382d205c3d3"
    assert row[1] == "adbfffdbf4dc2233f319719c4defc1a5"
    assert row[2] == "ac51ffdefda746fcf8adfe3323a14c5c"
    assert row[3] is None


def test_latest_per_key_tie_break_and_nulls(spark):
    rows = [("k", T1, "z"), ("k", T2, "a"), ("k", T2, "b"), ("k", None, "c")]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v string")
    assert tuple(latest_per_key(df, ["k"], "t").first()) == ("k", T2, "b")
    assert tuple(latest_per_key(df, ["k"], "t", nulls_first=True).first()) == ("k", None, "c")
    null_keys = spark.createDataFrame([(None, T1, "x"), (None, T2, "y")], "k string, t timestamp_ntz, v string")
    assert [tuple(r) for r in latest_per_key(null_keys, ["k"], "t").collect()] == [(None, T2, "y")]


SCHEMA = "id string, v int, ingestion_timestamp timestamp_ntz"


def _history_case(spark):
    rows = [("A", 10, T1), ("B", None, T1), ("C", 5, T1), ("E", 2, T1), ("A", 12, T2), ("B", 7, T2), ("D", 1, T2), ("E", 2, T2)]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    """Rows as tuples in a stable order that tolerates NULLs."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replay_loads_versions(spark):
    history = replay_loads(_history_case(spark), "id", ["v"], "ingestion_timestamp")
    got = _rows(history)
    assert got == sorted([
        ("A", 10, T1, T2), ("A", 12, T2, None), ("B", None, T1, T2), ("B", 7, T2, None),
        ("C", 5, T1, None), ("D", 1, T2, None), ("E", 2, T1, None),
    ], key=repr)


def test_replay_resumes_without_repeating(spark):
    staged = _history_case(spark)
    first = replay_loads(staged, "id", ["v"], "ingestion_timestamp", until=T1)
    resumed = replay_loads(staged, "id", ["v"], "ingestion_timestamp", history=first, after=T1)
    whole = replay_loads(staged, "id", ["v"], "ingestion_timestamp")
    assert _rows(resumed) == _rows(whole)
    again = replay_loads(staged, "id", ["v"], "ingestion_timestamp", history=whole, after=T2)
    assert _rows(again) == _rows(whole)


def test_scd2_merge_is_idempotent_and_refuses_going_back(spark):
    staged = _history_case(spark)
    first = replay_loads(staged, "id", ["v"], "ingestion_timestamp", until=T1)
    current = spark.createDataFrame([("A", 12), ("B", 7), ("D", 1), ("E", 2)], "id string, v int")
    merged = scd2_merge(first, current, "id", ["v"], T2)
    whole = replay_loads(staged, "id", ["v"], "ingestion_timestamp")
    assert _rows(merged) == _rows(whole)
    again = scd2_merge(merged, current, "id", ["v"], T2)
    assert _rows(again) == _rows(merged)
    changed = spark.createDataFrame([("A", 99)], "id string, v int")
    with pytest.raises(ValueError):
        scd2_merge(merged, changed, "id", ["v"], T1)


def test_current_versions(spark):
    history = replay_loads(_history_case(spark), "id", ["v"], "ingestion_timestamp")
    got = sorted((r["id"], r["v"]) for r in current_versions(history, "id").collect())
    assert got == [("A", 12), ("B", 7), ("C", 5), ("D", 1), ("E", 2)]


def test_point_in_time_join_bounds(spark):
    history = replay_loads(_history_case(spark), "id", ["v"], "ingestion_timestamp").where("id = 'A'")
    facts_df = spark.createDataFrame(
        [("f0", "A", dt.datetime(2023, 12, 31)), ("f1", "A", T1), ("f2", "A", T2)], "f string, id string, t timestamp_ntz"
    )
    half = point_in_time_join(facts_df, history, "id", "t", {"v": "v"})
    assert sorted(((r["f"], r["v"]) for r in half.collect()), key=repr) == [("f0", None), ("f1", 10), ("f2", 12)]
    closed = point_in_time_join(facts_df, history, "id", "t", {"v": "v"}, bounds="closed")
    assert sorted((r["f"], r["v"]) for r in closed.collect() if r["f"] == "f2") == [("f2", 10), ("f2", 12)]
    expected = sorted(((r["f"], r["v"]) for r in half.collect()), key=repr)
    for forced, salts in ((True, None), (False, None), (False, 4)):
        joined = point_in_time_join(facts_df, history, "id", "t", {"v": "v"}, broadcast=forced, salt_buckets=salts)
        assert joined.columns == ["f", "id", "t", "v"]
        assert sorted(((r["f"], r["v"]) for r in joined.collect()), key=repr) == expected


def test_walking_in_time_order_equals_the_join(spark):
    rng = random.Random(3)
    at = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    history = []
    for key in ("A", "B", "C", None):
        starts = sorted(rng.sample(range(0, 60), 20))
        ends = [start if rng.random() < 0.1 else end - (rng.random() < 0.3) for start, end in zip(starts, starts[1:])] + [None]
        history += [(key, at(a), None if b is None else at(b), None if rng.random() < 0.2 else a) for a, b in zip(starts, ends)]
    versions = spark.createDataFrame(history, "id string, valid_from timestamp_ntz, valid_to timestamp_ntz, v int")
    given = [(rng.choice(("A", "A", "B", "D", None)), rng.choice((None, *map(at, range(-3, 66))))) for _ in range(800)]
    facts_df = spark.createDataFrame(given, "id string, t timestamp_ntz")
    rows = lambda **how: sorted(
        (tuple(r) for r in point_in_time_join(facts_df, versions, "id", "t", {"v": "v"}, valid_from_as="since", **how).select("id", "t", "v", "since").collect()),
        key=repr,
    )
    assert rows(broadcast=False, salt_buckets=3) == rows(broadcast=False, salt_buckets=1) == rows(broadcast=True)


def test_net_amount(spark):
    df = spark.createDataFrame(
        [(Decimal("100.00"), Decimal("0.10")), (Decimal("100.00"), None), (Decimal("100.00"), Decimal("0.13"))],
        "sale_amount decimal(12,2), discount_pct decimal(12,2)",
    )
    got = [r[0] for r in df.select(enrich.net_amount()).collect()]
    assert got == [Decimal("90.0000"), Decimal("100.0000"), Decimal("87.0000")]


def test_stock_flags_and_value(spark):
    stock = spark.createDataFrame(
        [(q, 10) for q in (0, 9, 10, -1, None)], "quantity_available long, reorder_threshold long"
    ).withColumns(
        {
            "warehouse_id": F.lit("W"), "product_id": F.lit("P"),
            "snapshot_date": F.lit(dt.date(2024, 3, 1)),
        }
    )
    products = spark.createDataFrame(
        [("P", "n", "c", "b", "S", Decimal("2.50"), T1, None)],
        "product_id string, product_name string, category string, brand string, supplier_id string, "
        "unit_price decimal(12,2), valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    warehouses = spark.createDataFrame([("W", "c", "s", T1, None)], "warehouse_id string, city string, state string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    rows = enrich.inventory_stock_status(stock, products, warehouses).orderBy(F.col("quantity_available").asc_nulls_last()).collect()
    by_qty = {r["quantity_available"]: r for r in rows}
    assert [by_qty[q]["is_stockout"] for q in (0, 9, 10, -1, None)] == [1, 0, 0, 0, 0]
    assert [by_qty[q]["is_below_reorder_threshold"] for q in (0, 9, 10, -1, None)] == [1, 1, 0, 1, 0]
    assert [by_qty[q]["inventory_value"] for q in (0, 9, 10, -1, None)] == [
        Decimal("0.00"), Decimal("22.50"), Decimal("25.00"), Decimal("-2.50"), None
    ]


def test_supplier_punctuality_measures(spark):
    rows = [(d, 1 if d is not None and d <= 0 else 0) for d in (-1, 0, 2, 5, None)]
    df = spark.createDataFrame(rows, "delivery_delay_days int, is_on_time int")
    r = df.agg(*facts.delivery_measures()).first()
    assert (r["total_shipments"], r["on_time_shipments"], r["delayed_shipments"]) == (5, 2, 3)
    assert r["on_time_delivery_rate"] == Decimal("0.4000")
    assert r["avg_delivery_delay_days"] == Decimal("1.50")
    assert r["p50_delay_days"] == pytest.approx(1.0)
    assert r["p90_delay_days"] == pytest.approx(4.1)


def test_rolling_demand_window(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 4, 5, 9, 10, 11, 15)]
    rows = [("k", days[i], "P", "n", "c", "b", "S", "R", (i + 1) * 10, Decimal(0)) for i in range(8)]
    daily = spark.createDataFrame(
        rows,
        "date_sk string, sales_date date, product_id string, product_name string, product_category string, "
        "brand string, store_id string, region string, daily_units_sold long, daily_net_sales decimal(36,4)",
    )
    out = facts.demand_trends(daily).orderBy("sales_date").collect()
    assert (out[0]["rolling_7d_units_avg"], out[0]["rolling_7d_units_stddev"], out[0]["demand_volatility_index"]) == (10.0, None, None)
    assert out[2]["rolling_7d_units_avg"] == pytest.approx(20.0)
    assert out[2]["rolling_7d_units_stddev"] == pytest.approx(10.0)
    assert out[2]["demand_volatility_index"] == pytest.approx(0.5)
    assert out[7]["rolling_7d_units_avg"] == pytest.approx(50.0)
    assert out[7]["rolling_7d_units_stddev"] == pytest.approx(21.602469, abs=1e-6)
    assert out[7]["demand_volatility_index"] == pytest.approx(0.432049, abs=1e-6)


def test_weighted_volatility(spark):
    rows = [("k", dt.date(2024, 1, 1), "R", "P", "n", "c", "b", 30, Decimal(0), 1.0, 0.5),
            ("k", dt.date(2024, 1, 1), "R", "P", "n", "c", "b", 10, Decimal(0), 1.0, None)]
    trends = spark.createDataFrame(
        rows,
        "date_sk string, sales_date date, region string, product_id string, product_name string, "
        "product_category string, brand string, daily_units_sold long, daily_net_sales decimal(36,4), "
        "rolling_7d_units_avg double, demand_volatility_index double",
    )
    r = facts.fct_regional_sales_demand(trends).first()
    assert r["daily_units_sold"] == 40
    assert r["weighted_demand_volatility_index"] == Decimal("0.3750")


def test_warehouse_efficiency_and_fan_out(spark):
    warehouses = spark.createDataFrame([("W", "c", "s")], "warehouse_id string, city string, state string")
    history = spark.createDataFrame([("W", "c", "s", T1, None)], "warehouse_id string, city string, state string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    stock = spark.createDataFrame([("W", Decimal("100.00"), 1), ("W", Decimal("300.00"), 3)], "warehouse_id string, inventory_value decimal(33,2), quantity_available long")
    store_map = spark.createDataFrame([("S", "W")], "store_id string, warehouse_id string")
    sales = spark.createDataFrame(
        [("S", Decimal("10.0000"), 1), ("S", Decimal("20.0000"), 1), ("S", Decimal("30.0000"), 1)],
        "store_id string, net_sale_amount decimal(26,4), quantity_sold long",
    )
    r = facts.fct_warehouse_efficiency(warehouses, stock, store_map, sales).first()
    assert (r["avg_inventory_value"], r["total_net_sales"], r["inventory_turnover_ratio"]) == (200.0, Decimal("60.0000"), 0.3)
    f = facts.fct_warehouse_efficiency_fan_out(history, stock, store_map, sales).first()
    assert (f["avg_inventory_value"], f["total_net_sales"], f["inventory_turnover_ratio"]) == (200.0, Decimal("120.0000"), 0.6)


def test_calendar(spark):
    cal = dimensions.dim_dates(spark)
    assert cal.count() == 4017
    assert cal.agg(F.max("date")).first()[0] == dt.date(2030, 12, 30)
    d = cal.where("date = date'2024-01-07'").first()
    assert (d["date_sk"], d["day_of_week"], d["day_name"], d["is_weekend"], d["season"]) == (
        "ac51ffdefda746fcf8adfe3323a14c5c", 0, "Sunday", True, "Winter"
    )
    assert cal.where("date = date'2021-01-01'").first()["week_of_year"] == 53


def test_slow_mover_ratio_by_days_of_cover(spark):
    from shelfwise.plans.reports import slow_mover_ratio

    day1, day2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    # Warehouse W serves the North store S. Stock per day: P1 100, P2 10, P3 50.
    stock = spark.createDataFrame(
        [("W", p, d, q) for p, q in (("P1", 100), ("P2", 10), ("P3", 50)) for d in (day1, day2)],
        "warehouse_id string, product_id string, snapshot_date date, quantity_available long",
    )
    store_map = spark.createDataFrame([("S", "W")], "store_id string, warehouse_id string")
    stores = spark.createDataFrame([("S", "North")], "store_id string, region string")
    # Over two sales days: P1 sells 2 a day (cover 50: slow), P2 sells 5 a day (cover 2: high demand),
    # P3 sells nothing (slow).
    sales = spark.createDataFrame(
        [("North", "P1", day1, 2), ("North", "P1", day2, 2), ("North", "P2", day1, 5), ("North", "P2", day2, 5)],
        "region string, product_id string, sales_date date, quantity_sold long",
    )
    r = slow_mover_ratio(stock, store_map, stores, sales).first()
    assert (r["region"], r["stocked_products"], r["slow_moving_products"], r["high_demand_products"]) == ("North", 3, 2, 1)
    assert r["slow_to_high_demand_ratio"] == 2.0
