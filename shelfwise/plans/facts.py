"""Fact tables: demand, stockouts, supplier performance and warehouse efficiency.

Every fact is a grouped aggregate that Spark plans as partial (map-side) plus
final aggregation, so a hot group costs one partial row per map task.
Joins happen only after aggregation, between small per-key summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import ratio
from shelfwise.operators.dedup import hashed_first

DEMAND_KEYS = ["date_sk", "sales_date", "product_id", "product_name", "product_category", "brand", "store_id", "region"]


def daily_demand(sales: DataFrame) -> DataFrame:
    """Units and net sales per day, product and store (NULL is a group value)."""
    return sales.groupBy(*DEMAND_KEYS).agg(
        F.sum("quantity_sold").alias("daily_units_sold"),
        F.sum("net_sale_amount").alias("daily_net_sales"),
    )


def demand_trends(daily: DataFrame, window_rows: int = 7) -> DataFrame:
    """Rolling mean, sample standard deviation and volatility index of daily units.

    A series is one product at one store, in date order (then the other
    grouping columns, NULL first). The frame is the row and the six rows
    before it: days without sales are absent, so this is seven rows, not
    seven calendar days. The index is stddev / mean, NULL when either is NULL
    or the mean is 0. A series holds at most a few rows per calendar day, so
    its window partition stays small however much is sold.
    """
    series = Window.partitionBy(*hashed_first("product_id", "store_id")).orderBy(
        F.col("sales_date").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in ("date_sk", "product_name", "product_category", "brand", "region")],
    )
    frame = series.rowsBetween(-(window_rows - 1), 0)
    mean = F.avg("daily_units_sold").over(frame)
    stddev = F.stddev_samp("daily_units_sold").over(frame)
    out = daily.select(
        *daily.columns,
        mean.alias("rolling_7d_units_avg"),
        stddev.alias("rolling_7d_units_stddev"),
    )
    avg_col, std_col = F.col("rolling_7d_units_avg"), F.col("rolling_7d_units_stddev")
    return out.withColumn(
        "demand_volatility_index",
        F.when(avg_col != 0, std_col / avg_col),
    )


def fct_regional_sales_demand(trends: DataFrame) -> DataFrame:
    """Store demand rolled up to day, region and product with a unit-weighted volatility.

    ``weighted_demand_volatility_index = sum(index * units) / sum(units)``;
    rows with a NULL index add their units to the divisor only.
    """
    units, index = F.col("daily_units_sold"), F.col("demand_volatility_index")
    weighted = F.try_divide(F.sum(index * units), F.sum(units).cast("double"))
    return trends.groupBy(
        "date_sk", F.col("sales_date").alias("date"), "region", "product_id", "product_name", "product_category", "brand"
    ).agg(
        F.sum(units).alias("daily_units_sold"),
        F.sum("daily_net_sales").alias("daily_net_sales"),
        F.avg("rolling_7d_units_avg").alias("avg_rolling_7d_units_sold"),
        weighted.cast("decimal(10,4)").alias("weighted_demand_volatility_index"),
    )


def fct_product_stockouts(stock: DataFrame) -> DataFrame:
    """Stockout and below-threshold counts and rates per day, warehouse and product."""
    total = F.count(F.lit(1))
    stockouts = F.sum("is_stockout").cast("long")
    below = F.sum("is_below_reorder_threshold").cast("long")
    return stock.groupBy(
        "date_sk", F.col("snapshot_date").alias("date"), "warehouse_id", "warehouse_city", "warehouse_state",
        "product_id", "product_name", "product_category", "brand",
    ).agg(
        total.alias("total_days"),
        stockouts.alias("stockout_days"),
        ratio(stockouts, total).alias("stockout_rate"),
        below.alias("days_below_reorder_threshold"),
        ratio(below, total).alias("below_order_rate"),
        F.sum("inventory_value").alias("total_inventory_value"),
    )


def delivery_measures() -> list[Column]:
    """Punctuality measures over enriched shipments, shared by the supplier and carrier views.

    Undelivered shipments count as delayed but stay out of the mean and the
    percentiles; early deliveries are negative delays. Percentiles are exact
    and interpolate linearly between ranks; their state is a count per
    distinct delay, which stays small.
    """
    delay = F.col("delivery_delay_days")
    total = F.count(F.lit(1))
    on_time = F.sum("is_on_time").cast("long")
    pct = F.percentile(delay, F.array(F.lit(0.5), F.lit(0.9)))
    return [
        total.alias("total_shipments"),
        on_time.alias("on_time_shipments"),
        (total - on_time).alias("delayed_shipments"),
        ratio(on_time, total).alias("on_time_delivery_rate"),
        ratio(F.sum(delay), F.count(delay), 10, 2).alias("avg_delivery_delay_days"),
        pct.getItem(0).alias("p50_delay_days"),
        pct.getItem(1).alias("p90_delay_days"),
    ]


def fct_supplier_performance(shipments: DataFrame) -> DataFrame:
    """Daily supplier punctuality per shipment day and supplier."""
    return shipments.groupBy(
        "date_sk", F.col("shipment_date").alias("date"), "supplier_id", "supplier_name", "supplier_country", "supplier_category"
    ).agg(*delivery_measures())


def _inventory_by_warehouse(stock: DataFrame) -> DataFrame:
    return stock.where(F.col("warehouse_id").isNotNull()).groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("inventory_rows"),
        # Exact decimal sum over the count: avg() on a decimal would round to 6 places first.
        (F.sum("inventory_value").cast("double") / F.count("inventory_value")).alias("avg_inventory_value"),
        F.avg("quantity_available").cast("double").alias("avg_inventory_units"),
    )


def _sales_by_warehouse(store_map: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales summed per store first, then moved to each store's mapped warehouse."""
    per_store = sales.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.sum("net_sale_amount").alias("net"), F.sum("quantity_sold").alias("units")
    )
    mapped = per_store.join(store_map.where(F.col("warehouse_id").isNotNull()), "store_id")
    return mapped.groupBy("warehouse_id").agg(
        F.sum("net").alias("total_net_sales"), F.sum("units").alias("total_units_sold")
    )


def _turnover(net: Column, avg_value: Column) -> Column:
    return F.when(avg_value != 0, net.cast("double") / avg_value)


def fct_warehouse_efficiency(
    warehouses: DataFrame, stock: DataFrame, store_map: DataFrame, sales: DataFrame
) -> DataFrame:
    """Per current warehouse: mean stock value and units, sales served and turnover.

    Means are over product-day inventory rows; a store's sales all go to the
    warehouse of its latest shipment; turnover is total net sales / mean
    inventory value. Each inventory row and each sale counts once: inventory
    and sales are summarised per warehouse before the two small joins.
    """
    inventory = _inventory_by_warehouse(stock)
    served = _sales_by_warehouse(store_map, sales)
    out = (
        warehouses.select("warehouse_id", "city", "state")
        .join(inventory, "warehouse_id", "left")
        .join(served, "warehouse_id", "left")
    )
    return out.select(
        "warehouse_id", "city", "state", "avg_inventory_value", "avg_inventory_units",
        F.col("total_net_sales").cast("decimal(38,4)").alias("total_net_sales"),
        F.col("total_units_sold").cast("long").alias("total_units_sold"),
        _turnover(F.col("total_net_sales"), F.col("avg_inventory_value")).alias("inventory_turnover_ratio"),
    )


def fct_warehouse_efficiency_fan_out(
    warehouse_history: DataFrame, stock: DataFrame, store_map: DataFrame, sales: DataFrame
) -> DataFrame:
    """Warehouse efficiency with the numbers of a join of every version to every row.

    Joining each of a location's V history versions to its I inventory rows
    and to every sale of its stores multiplies sales totals by
    ``V * max(I, 1)`` and leaves the means unchanged. This computes that
    result, one row per (warehouse, city, state) in the history, from
    per-warehouse summaries instead of materialising the cross product.
    """
    locations = warehouse_history.groupBy("warehouse_id", "city", "state").agg(F.count(F.lit(1)).alias("versions"))
    inventory = _inventory_by_warehouse(stock)
    served = _sales_by_warehouse(store_map, sales)
    out = locations.join(inventory, "warehouse_id", "left").join(served, "warehouse_id", "left")
    factor = (F.col("versions") * F.greatest(F.coalesce(F.col("inventory_rows"), F.lit(0)), F.lit(1))).cast("long")
    net = (F.col("total_net_sales") * factor.cast("decimal(20,0)")).cast("decimal(38,4)")
    return out.select(
        "warehouse_id", "city", "state", "avg_inventory_value", "avg_inventory_units",
        net.alias("total_net_sales"),
        (F.col("total_units_sold").cast("decimal(20,0)") * factor.cast("decimal(18,0)")).cast("long").alias("total_units_sold"),
        _turnover(net, F.col("avg_inventory_value")).alias("inventory_turnover_ratio"),
    )
