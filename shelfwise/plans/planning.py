"""Demand and inventory planning: demand series, forecasts, orders and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.dedup import latest_per_key

SERIES = ["region", "product_id"]


def demand_forecast_dataset(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """A gap-free daily demand series per region and product, with recent demand and stockouts.

    Each series runs from its first sale to the latest sales date of all,
    days without sales included at 0 units. ``units_prev_7d`` and
    ``units_prev_28d`` sum the days before, NULL where the series is younger.
    ``stockout_warehouses`` counts the warehouses out of the product that day.
    Sales without a region, product or calendar day are left out.

    Sales are summed per day before anything is filled in, and each summed
    row then fills the days up to the next one, so no calendar is joined.
    """
    daily = (
        sales.where(F.col("region").isNotNull() & F.col("product_id").isNotNull() & F.col("date_sk").isNotNull())
        .groupBy(*SERIES, F.col("sales_date").alias("sold_on"))
        .agg(F.coalesce(F.sum("quantity_sold"), F.lit(0)).cast("long").alias("units"))
    )
    last = daily.agg(F.max("sold_on")).scalar()
    next_sale = F.lead("sold_on").over(Window.partitionBy(*SERIES).orderBy("sold_on"))
    until = F.coalesce(F.date_sub(next_sale, 1), last)
    series = daily.withColumn("until", until).select(
        *SERIES, "sold_on", "units", F.explode(F.sequence("sold_on", "until")).alias("date")
    )
    by_day = Window.partitionBy(*SERIES).orderBy("date")
    earlier = F.row_number().over(by_day) - 1

    def before(days: int):
        return F.when(earlier >= days, F.sum("units_sold").over(by_day.rowsBetween(-days, -1)))

    units = F.when(F.col("date") == F.col("sold_on"), F.col("units")).otherwise(F.lit(0).cast("long"))
    series = series.select(*SERIES, "date", units.alias("units_sold")).withColumns(
        {"units_prev_7d": before(7), "units_prev_28d": before(28)}
    )
    stockouts = (
        stock.where((F.col("is_stockout") == 1) & F.col("product_id").isNotNull() & F.col("snapshot_date").isNotNull())
        .groupBy("product_id", F.col("snapshot_date").alias("date"))
        .agg(F.count_distinct("warehouse_id").alias("stockout_warehouses"))
    )
    return series.join(stockouts, ["product_id", "date"], "left").select(
        *SERIES, "date", "units_sold", "units_prev_7d", "units_prev_28d",
        F.coalesce("stockout_warehouses", F.lit(0)).cast("long").alias("stockout_warehouses"),
    )


def latest_stock(inventory: DataFrame) -> DataFrame:
    """The newest complete count of each warehouse and product."""
    columns = ["warehouse_id", "product_id", "snapshot_date", "quantity_available", "reorder_threshold"]
    return latest_per_key(inventory.select(*columns).dropna(), ["warehouse_id", "product_id"], "snapshot_date")


def replenishment_plan(inventory: DataFrame, shipments: DataFrame, products: DataFrame, scorecard: DataFrame) -> DataFrame:
    """How many units of each product every warehouse should order now.

    The order refills the stock to its threshold and covers what the
    warehouse ships while the supplier delivers: its outflow of the 28 days up
    to the newest count, scaled to the supplier's mean actual lead time in
    whole days, rounded up. An unknown or negative lead time adds nothing.
    """
    stock = latest_stock(inventory)
    newest = stock.agg(F.max("snapshot_date")).scalar()
    day = F.col("shipment_date")
    outflow = (
        shipments.where((day <= newest) & (day > F.date_sub(newest, 28)))
        .groupBy("warehouse_id", "product_id")
        .agg(F.sum("quantity_shipped").alias("shipped"))
    )
    lead_times = scorecard.select("supplier_id", F.ceil("avg_actual_lead_time_days").cast("int").alias("lead_time_days"))
    plan = (
        stock.join(outflow, ["warehouse_id", "product_id"], "left")
        .join(products.select("product_id", "supplier_id"), "product_id", "left")
        .join(lead_times, "supplier_id", "left")
        .withColumn("shipped_28d", F.coalesce("shipped", F.lit(0)).cast("long"))
    )
    lead = F.greatest(F.coalesce("lead_time_days", F.lit(0)), F.lit(0))
    needed = F.col("reorder_threshold") - F.col("quantity_available") + F.ceil(F.col("shipped_28d") * lead / 28)
    return plan.select(
        "warehouse_id", "product_id", "snapshot_date", F.col("quantity_available").alias("on_hand_units"),
        "shipped_28d", "supplier_id", "lead_time_days", F.greatest(needed, F.lit(0)).cast("long").alias("order_units"),
    )


def stock_transfers(inventory: DataFrame) -> DataFrame:
    """Which warehouse should send how many units of a product to which other one.

    Units above a warehouse's threshold are spare, units short of it missing.
    The warehouse with most spare units gives first, the one missing most
    receives first, ties by id; each is served in full before the next.

    Lay a product's givers end to end on one line and its receivers on
    another: where two overlap, that many units move. The ends of both,
    sorted together, cut the lines into pieces that each belong to one giver
    and one receiver, so a single window per product, with one row per
    warehouse, finds all transfers without pairing warehouses.
    """
    stock = latest_stock(inventory).withColumn("surplus", F.col("quantity_available") - F.col("reorder_threshold"))
    size = F.abs("surplus")
    in_turn = Window.partitionBy("product_id", F.col("surplus") > 0).orderBy(size.desc(), "warehouse_id")
    ends = stock.where("surplus <> 0").select(
        "product_id",
        F.when(F.col("surplus") > 0, F.col("warehouse_id")).alias("giver"),
        F.when(F.col("surplus") < 0, F.col("warehouse_id")).alias("receiver"),
        F.sum(size).over(in_turn.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
    )
    line = Window.partitionBy("product_id").orderBy("end", F.col("giver").isNull())
    ahead = line.rowsBetween(0, Window.unboundedFollowing)
    pieces = ends.select(
        "product_id",
        F.first("giver", ignorenulls=True).over(ahead).alias("from_warehouse_id"),
        F.first("receiver", ignorenulls=True).over(ahead).alias("to_warehouse_id"),
        (F.col("end") - F.coalesce(F.lag("end").over(line), F.lit(0))).cast("long").alias("transfer_units"),
    )
    moved = F.col("from_warehouse_id").isNotNull() & F.col("to_warehouse_id").isNotNull() & (F.col("transfer_units") > 0)
    return pieces.where(moved)
