"""Planning and flow results on small hand-built inputs, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfwise.plans import flows, forecast, planning

DAY = dt.date(2024, 3, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n - 1)


def rows(df, *order) -> list[tuple]:
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def shipments(spark, *given):
    schema = (
        "shipment_id string, warehouse_id string, store_id string, product_id string, quantity_shipped long,"
        " shipment_date date, expected_delivery_date date, actual_delivery_date date"
    )
    return spark.createDataFrame([(f"S{i}", *g) for i, g in enumerate(given)], schema)


def test_backlog_counts_open_and_overdue_days(spark):
    given = shipments(
        spark,
        ("W", "T", "P", 5, day(1), day(3), day(5)),
        # One-unit shipments that leave each day make days 2 to 6 appear; they arrive the day they left.
        *[("W", "T", "P", 1, day(n), day(n), day(n)) for n in range(2, 7)],
        # Recorded as delivered before it left; and one that never arrived and has no expected date.
        ("V", "T", "P", None, day(4), day(2), day(3)),
        ("V", "T", "P", 2, day(4), None, None),
        (None, "T", "P", 2, day(4), None, None),
    )
    got = {(r.warehouse_id, r.date.day): tuple(r)[2:] for r in flows.warehouse_backlog(given).collect()}
    assert [got["W", d][3] for d in range(1, 7)] == [1, 1, 1, 1, 0, 0]
    assert [got["W", d][4] for d in range(1, 7)] == [0, 0, 0, 1, 0, 0]
    assert got["W", 1][:3] == (1, 5, 0) and got["W", 5][:3] == (1, 1, 2)
    assert got["V", 3] == (0, 0, 1, 0, 0) and got["V", 4] == (2, 2, 0, 1, 0)
    assert len(got) == 8


def test_ledger_ends_at_received_minus_sold(spark):
    received = shipments(spark, ("W", "T", "P", 10, day(1), day(2), day(2)), ("W", "T", "P", 9, day(1), day(2), None))
    sold = spark.createDataFrame(
        [("T", "P", 4, dt.datetime(2024, 3, 1, 9)), ("T", "P", -1, dt.datetime(2024, 3, 3, 9)), ("T", "P", None, dt.datetime(2024, 3, 3, 10)),
         (None, "P", 4, dt.datetime(2024, 3, 3, 9))],
        "store_id string, product_id string, quantity_sold long, transaction_timestamp timestamp_ntz",
    )
    got = rows(flows.store_stock_ledger(received, sold), "date")
    assert got == [("T", "P", day(1), 0, 4, -4), ("T", "P", day(2), 10, 0, 6), ("T", "P", day(3), 0, -1, 7)]


def test_restatements_use_the_loads_of_the_next_day(spark):
    at = dt.datetime(2024, 3, 1, 12)
    night = [dt.datetime(2024, 3, n, 2) for n in range(1, 8)]
    given = spark.createDataFrame(
        [("A", 1, at, night[1]), ("A", 2, at, night[3]),  # corrected after the first report
         ("B", 5, at, night[2]),  # late
         ("C", 7, at, night[1]), ("C", 7, at, night[1]),  # repeated line
         ("D", 3, at, night[1]), ("D", 3, at + dt.timedelta(days=1), night[4])],  # moved to the next day later
        "transaction_id string, quantity_sold long, transaction_timestamp timestamp_ntz, ingestion_timestamp timestamp_ntz",
    ).withColumns({"sale_amount": F.lit("10.00").cast("decimal(12,2)"), "discount_pct": F.lit("0.10").cast("decimal(12,2)")})
    got = [tuple(map(int, r[1:5])) + (float(r[5]), float(r[6])) for r in flows.sales_restatements(given).orderBy("sales_date").collect()]
    assert got == [(3, 3, 11, 14, 27.0, 27.0), (0, 1, 0, 3, 0.0, 9.0)]


INVENTORY = "warehouse_id string, product_id string, snapshot_date date, quantity_available long, reorder_threshold long"


def test_transfers_serve_the_greatest_need_first(spark):
    given = [("A", "P", day(2), 40, 10), ("B", "P", day(2), 20, 10), ("C", "P", day(2), -5, 20), ("D", "P", day(2), 0, 20),
             ("A", "P", day(1), 0, 99), ("E", "P", day(3), None, 5), ("E", "P", day(2), 5, 5), ("A", "Q", day(1), 9, 1)]
    got = rows(planning.stock_transfers(spark.createDataFrame(given, INVENTORY)), "from_warehouse_id", "to_warehouse_id")
    assert got == [("P", "A", "C", 25), ("P", "A", "D", 5), ("P", "B", "D", 10)]


def test_transfers_move_all_that_can_move(spark):
    rng = random.Random(5)
    stock = {(f"W{w}", f"P{p}"): rng.randint(-9, 9) for w in range(9) for p in range(30)}
    given = [(w, p, day(1), s, 0) for (w, p), s in stock.items()]
    moved = rows(planning.stock_transfers(spark.createDataFrame(given, INVENTORY)))
    for p in {p for _, p in stock}:
        spare = sum(s for (_, q), s in stock.items() if q == p and s > 0)
        missing = -sum(s for (_, q), s in stock.items() if q == p and s < 0)
        assert sum(n for q, _, _, n in moved if q == p) == min(spare, missing)
    for (w, p), s in stock.items():
        assert sum(n for q, a, b, n in moved if q == p and w in (a, b)) <= abs(s)


def test_orders_refill_and_cover_the_lead_time(spark):
    stock = spark.createDataFrame([("W", "P", day(28), 12, 20), ("W", "Q", day(28), 90, 20)], INVENTORY)
    sent = shipments(spark, ("W", "T", "P", 50, day(1), None, None), ("W", "T", "P", 99, day(0), None, None))
    products = spark.createDataFrame([("P", "S"), ("Q", None)], "product_id string, supplier_id string")
    lead = spark.createDataFrame([("S", 4.2)], "supplier_id string, avg_actual_lead_time_days double")
    got = rows(planning.replenishment_plan(stock, sent, products, lead), "product_id")
    assert got == [("W", "P", day(28), 12, 50, "S", 5, 17), ("W", "Q", day(28), 90, 0, None, None, 0)]


def test_demand_series_has_no_gaps(spark):
    sales = spark.createDataFrame(
        [("North", "P", day(1), 3, "k"), ("North", "P", day(10), -1, "k"), ("north", "P", day(12), None, "k"), ("North", "P", day(20), 9, None)],
        "region string, product_id string, sales_date date, quantity_sold long, date_sk string",
    )
    stock = spark.createDataFrame([("P", day(2), "W", 1), ("P", day(2), "V", 1), ("P", day(3), "V", 0)],
                                  "product_id string, snapshot_date date, warehouse_id string, is_stockout int")
    got = rows(planning.demand_forecast_dataset(sales, stock), "region", "date")
    north = [r for r in got if r[0] == "North"]
    assert [r[2] for r in north] == [day(n) for n in range(1, 13)]
    assert sum(r[3] for r in north) == 2
    assert [r[4] for r in north] == [None] * 7 + [3, 0, 0, -1, -1]
    assert [r[6] for r in north][:3] == [0, 2, 0]
    assert [r for r in got if r[0] == "north"] == [("north", "P", day(12), 0, None, None, 0)]


def _series(spark, days: int, sold):
    given = [(region, p, day(n), sold(p, n)) for region in "NS" for p in range(20) for n in range(1, days + 1)]
    return spark.createDataFrame(given, "region string, product_id int, date date, units_sold long")


def test_forecast_learns_weekdays_and_ignores_the_days_it_is_tested_on(spark):
    series = _series(spark, 140, lambda p, n: (p + 1) * (4 if n % 7 == 0 else 1))
    got = forecast.demand_forecast(series).cache()
    assert {r[0]: r[1] for r in got.groupBy("split").count().collect()} == {"test": 40 * 28, "future": 40 * 28}
    error = forecast.forecast_error(got, series).first()
    assert error["test_days"] == 40 * 28 and error["forecast_error"] < 0.2 * error["plain_mean_error"]
    changed = series.withColumn("units_sold", F.when(F.col("date") > day(112), F.lit(1000)).otherwise(F.col("units_sold")))
    test = ["region", "product_id", "date"]
    before = rows(got.where("split = 'test'"), *test)
    assert rows(forecast.demand_forecast(changed).where("split = 'test'"), *test) == before


def test_forecast_of_young_or_empty_series(spark):
    young = _series(spark, 20, lambda p, n: 1)
    assert forecast.demand_forecast(young).count() == 0
    assert forecast.demand_forecast(young.limit(0)).columns == ["region", "product_id", "date", "split", "forecast_units"]
    unsold = forecast.demand_forecast(_series(spark, 60, lambda p, n: 0)).agg(F.max("forecast_units")).first()[0]
    assert unsold == 0
