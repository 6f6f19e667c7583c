"""Operational reports over the enriched facts.

Each report aggregates first, so any ordering or ranking runs over one row
per product, supplier, carrier or region rather than over facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import day_difference, ratio
from shelfwise.plans.facts import delivery_measures


def top_stockout_products(stock: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most stockout days, with their overall stockout rate.

    Ordered by stockout days descending, then product id; ``rank`` numbers
    them 1 to k. Spark plans the order-and-limit as a per-partition top-k
    followed by one merge of at most k rows per partition.
    """
    per_product = stock.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("is_stockout").cast("long").alias("stockout_days"),
        F.count(F.lit(1)).alias("total_days"),
    )
    top = per_product.orderBy(F.col("stockout_days").desc(), F.col("product_id").asc()).limit(k)
    # The limit leaves at most k rows, so numbering them in one window is bounded by k.
    numbered = Window.orderBy(F.col("stockout_days").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(numbered).cast("int").alias("rank"),
        "product_id",
        "stockout_days",
        "total_days",
        ratio("stockout_days", "total_days").alias("stockout_rate"),
    )


def stockout_episodes(stock: DataFrame) -> DataFrame:
    """Runs of consecutive days a product was out of stock in a warehouse.

    Over stockout rows with a known warehouse, product and date: a run is a
    maximal set of consecutive calendar days, so a day without a stockout
    count ends it. Output ``warehouse_id, product_id, episode_start,
    episode_end, stockout_days``. Days minus their position in the run is
    constant within a run (gaps and islands), so one window per warehouse
    and product, holding at most one row per day, finds every run.
    """
    out = stock.where(
        (F.col("is_stockout") == 1)
        & F.col("warehouse_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("snapshot_date").isNotNull()
    ).select("warehouse_id", "product_id", "snapshot_date")
    by_day = Window.partitionBy("warehouse_id", "product_id").orderBy("snapshot_date")
    island = F.date_sub(F.col("snapshot_date"), F.row_number().over(by_day).cast("int"))
    return (
        out.withColumn("__island", island)
        .groupBy("warehouse_id", "product_id", "__island")
        .agg(
            F.min("snapshot_date").alias("episode_start"),
            F.max("snapshot_date").alias("episode_end"),
            F.count(F.lit(1)).alias("stockout_days"),
        )
        .drop("__island")
    )


def supplier_scorecard(deliveries: DataFrame) -> DataFrame:
    """Suppliers ranked by how far mean actual lead time exceeds mean promised lead time.

    Only delivered shipments with a known supplier and all three dates count.
    ``rank`` is 1 + the number of suppliers with a strictly smaller gap, so
    equal gaps share a rank.
    """
    delivered = deliveries.where(
        F.col("supplier_id").isNotNull()
        & F.col("shipment_date").isNotNull()
        & F.col("expected_delivery_date").isNotNull()
        & F.col("actual_delivery_date").isNotNull()
    )
    per_supplier = delivered.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("delivered_shipments"),
        F.avg(day_difference("actual_delivery_date", "shipment_date")).alias("avg_actual_lead_time_days"),
        F.avg(day_difference("expected_delivery_date", "shipment_date")).alias("avg_promised_lead_time_days"),
    ).withColumn("lead_time_gap_days", F.col("avg_actual_lead_time_days") - F.col("avg_promised_lead_time_days"))
    # One row per supplier: the ranking window spans the supplier master, not the shipments.
    by_gap = Window.orderBy("lead_time_gap_days")
    return per_supplier.withColumn("rank", F.rank().over(by_gap).cast("int"))


def supplier_lead_time_trend(deliveries: DataFrame) -> DataFrame:
    """Weekly lead-time gap per supplier: is a supplier drifting later than it promises?

    Delivered shipments with a known supplier and all three dates, grouped by
    supplier and the Monday of the shipment's week: count, mean actual and
    promised lead time in days, and their difference.
    """
    delivered = deliveries.where(
        F.col("supplier_id").isNotNull()
        & F.col("shipment_date").isNotNull()
        & F.col("expected_delivery_date").isNotNull()
        & F.col("actual_delivery_date").isNotNull()
    )
    actual = F.avg(day_difference("actual_delivery_date", "shipment_date"))
    promised = F.avg(day_difference("expected_delivery_date", "shipment_date"))
    return delivered.groupBy(
        "supplier_id", F.date_trunc("week", F.col("shipment_date")).cast("date").alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("delivered_shipments"),
        actual.alias("avg_actual_lead_time_days"),
        promised.alias("avg_promised_lead_time_days"),
        (actual - promised).alias("lead_time_gap_days"),
    )


def carrier_reliability(shipments: DataFrame) -> DataFrame:
    """Punctuality per carrier (trimmed text, case kept) over the whole period."""
    return shipments.groupBy(F.trim(F.col("carrier")).alias("carrier")).agg(*delivery_measures())


def supplier_delay_percentiles_approx(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile delay per supplier for very large volumes.

    ``percentile_approx`` keeps a bounded quantile summary per supplier and
    merges summaries across tasks, so memory does not grow with shipments.
    Each returned delay occurs for that supplier and its rank is within
    ``n / accuracy`` of the exact rank (0.01 % at the default), well inside a
    1 % bound. ``delivered_shipments`` is exact.
    """
    delivered = deliveries.where(F.col("delivery_delay_days").isNotNull())
    pct = F.percentile_approx("delivery_delay_days", [0.5, 0.9], accuracy)
    return delivered.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("delivered_shipments"),
        pct.getItem(0).cast("int").alias("p50_delay_days"),
        pct.getItem(1).cast("int").alias("p90_delay_days"),
    )


def slow_mover_ratio(
    stock: DataFrame,
    store_map: DataFrame,
    stores: DataFrame,
    sales: DataFrame,
    slow_days: float = 30.0,
    fast_days: float = 7.0,
) -> DataFrame:
    """Per region, slow-moving products over high-demand products, by days of stock cover.

    Warehouses serving a region are those that the store-warehouse map
    assigns to the region's current stores. For each region and product:
    mean daily stock is the sum over those warehouses of the product's mean
    stock per counted day; mean daily units is the region's units sold of the
    product divided by the region's distinct sales days; days of cover is the
    first over the second. A product stocked in the region is slow when its
    cover exceeds ``slow_days`` or it sold nothing, and high-demand when its
    cover is below ``fast_days``. The ratio is NULL without high-demand products.
    """
    region_of_store = stores.select("store_id", "region").where(F.col("region").isNotNull())
    serving = (
        store_map.where(F.col("warehouse_id").isNotNull())
        .join(region_of_store, "store_id")
        .select("region", "warehouse_id")
        .distinct()
    )
    stock_level = (
        stock.where(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("warehouse_id", "product_id")
        .agg(F.try_divide(F.sum("quantity_available"), F.countDistinct("snapshot_date").cast("double")).alias("daily_stock"))
    )
    regional_stock = (
        stock_level.join(serving, "warehouse_id")
        .groupBy("region", "product_id")
        .agg(F.sum("daily_stock").alias("mean_daily_stock"))
    )
    regional_sales = sales.where(F.col("region").isNotNull() & F.col("product_id").isNotNull())
    sales_days = regional_sales.groupBy("region").agg(F.countDistinct("sales_date").alias("sales_days"))
    units = (
        regional_sales.groupBy("region", "product_id")
        .agg(F.sum("quantity_sold").alias("units_sold"))
        .join(sales_days, "region")
        .select("region", "product_id", (F.col("units_sold") / F.col("sales_days")).alias("mean_daily_units"))
    )
    cover = regional_stock.join(units, ["region", "product_id"], "left").withColumn(
        "days_of_cover",
        F.when(F.col("mean_daily_units") > 0, F.col("mean_daily_stock") / F.col("mean_daily_units")),
    )
    slow = F.col("days_of_cover").isNull() | (F.col("days_of_cover") > slow_days)
    fast = F.col("days_of_cover") < fast_days
    counts = cover.groupBy("region").agg(
        F.count(F.lit(1)).alias("stocked_products"),
        F.count_if(slow).alias("slow_moving_products"),
        F.count_if(fast).alias("high_demand_products"),
    )
    return counts.withColumn(
        "slow_to_high_demand_ratio",
        F.try_divide(F.col("slow_moving_products").cast("double"), F.col("high_demand_products").cast("double")),
    )
