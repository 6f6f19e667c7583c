"""Goods in motion: store ledgers, warehouse backlogs, causes of stockouts and restated sales.

Each result follows something over time. Facts are first summed per key and
day, then a window ordered by day carries the sums forward, so a window
partition holds at most one row per calendar day however many facts a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.asof import point_in_time_join
from shelfwise.operators.dedup import latest_per_key
from shelfwise.plans.dedup import LOAD_TIME
from shelfwise.plans.enrich import net_amount


def _known(*columns: str) -> Column:
    condition = F.lit(True)
    for name in columns:
        condition = condition & F.col(name).isNotNull()
    return condition


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def store_stock_ledger(shipments: DataFrame, sales: DataFrame) -> DataFrame:
    """Units received and sold per store, product and day, with the running balance.

    A shipment is received on its delivery date; undelivered ones are left
    out, as are rows without a store, product or date. Opening stock is
    unknown and counts as 0, so a balance can be negative.
    """
    received = shipments.select(
        "store_id", "product_id", F.col("actual_delivery_date").alias("date"),
        F.col("quantity_shipped").alias("received"), F.lit(None).cast("long").alias("sold"),
    )
    sold = sales.select(
        "store_id", "product_id", F.to_date("transaction_timestamp").alias("date"),
        F.lit(None).cast("long").alias("received"), F.col("quantity_sold").alias("sold"),
    )
    daily = (
        received.unionByName(sold)
        .where(_known("store_id", "product_id", "date"))
        .groupBy("store_id", "product_id", "date")
        .agg(_total("received").alias("units_received"), _total("sold").alias("units_sold"))
    )
    so_far = Window.partitionBy("store_id", "product_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance_units", F.sum(F.col("units_received") - F.col("units_sold")).over(so_far))


def warehouse_backlog(shipments: DataFrame) -> DataFrame:
    """Shipments sent and delivered per warehouse and day, and how many are open or overdue.

    A shipment is open from its shipment date until the day before its
    delivery, and overdue on those open days that lie after its expected
    date. One delivered on or before the day it left is never open; one
    without an expected date is never overdue. Rows exist for days on which a
    shipment of the warehouse left or arrived.

    Each shipment adds +1 on the day a state begins and -1 on the day it
    ends; running sums of these changes give the counts, without pairing
    shipments with the days they span.
    """
    left, due, arrived = F.col("shipment_date"), F.col("expected_delivery_date"), F.col("actual_delivery_date")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    opens = arrived.isNull() | (arrived > left)
    late_from = F.greatest(left, F.date_add(due, 1))
    is_late = due.isNotNull() & (arrived.isNull() | (arrived > late_from))

    def change(day, dispatched=zero, units=zero, delivered=zero, open_=zero, overdue=zero):
        return F.struct(
            day.alias("date"), dispatched.alias("dispatched"), units.alias("units"), delivered.alias("delivered"),
            open_.alias("open"), overdue.alias("overdue"),
        )

    changes = F.array(
        change(left, dispatched=one, units=F.coalesce("quantity_shipped", zero), open_=F.when(opens, one).otherwise(zero)),
        change(F.when(is_late, late_from), overdue=one),
        change(
            arrived, delivered=one,
            open_=F.when(opens, -one).otherwise(zero), overdue=F.when(is_late, -one).otherwise(zero),
        ),
    )
    daily = (
        shipments.where(_known("warehouse_id", "shipment_date"))
        .select("warehouse_id", F.inline(changes))
        .where(F.col("date").isNotNull())
        .groupBy("warehouse_id", "date")
        .agg(
            F.sum("dispatched").alias("dispatched_shipments"),
            F.sum("units").alias("dispatched_units"),
            F.sum("delivered").alias("delivered_shipments"),
            F.sum("open").alias("opened"),
            F.sum("overdue").alias("fell_due"),
        )
    )
    so_far = Window.partitionBy("warehouse_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumns(
        {"open_shipments": F.sum("opened").over(so_far), "overdue_shipments": F.sum("fell_due").over(so_far)}
    )
    return running.where((F.col("dispatched_shipments") > 0) | (F.col("delivered_shipments") > 0)).drop("opened", "fell_due")


def stockout_drivers(
    stock: DataFrame,
    sales: DataFrame,
    shipments: DataFrame,
    store_map: DataFrame,
    products: DataFrame,
    deliveries: DataFrame,
    broadcast: bool | None = None,
) -> DataFrame:
    """Each stockout beside the demand, outflow and late supply of the days before it.

    ``units_sold_7d`` are sales of the product in the stores the warehouse
    serves, ``units_shipped_7d`` what the warehouse shipped of it, both over
    the seven days before the stockout. ``supplier_due_28d`` and
    ``supplier_late_28d`` count the deliveries that the product's supplier
    owed in the 28 days before, of any product, and those not on time.

    Sales, shipments and stockouts share one timeline per warehouse and
    product, over which a window of days sums backwards; no fact is joined
    to the dates of another.
    """
    day = F.col("snapshot_date")
    nothing = F.lit(None).cast("long")
    out = stock.where((F.col("is_stockout") == 1) & _known("warehouse_id", "product_id", "snapshot_date")).select(
        "warehouse_id", "product_id", "snapshot_date",
        nothing.alias("sold"), nothing.alias("shipped"), F.lit(1).alias("is_stockout"),
    )
    per_store = (
        sales.where(_known("store_id", "product_id", "transaction_timestamp"))
        .groupBy("store_id", "product_id", F.to_date("transaction_timestamp").alias("snapshot_date"))
        .agg(F.sum("quantity_sold").alias("sold"))
    )
    serving = store_map.where(_known("store_id", "warehouse_id")).select("store_id", "warehouse_id")
    sold = per_store.join(serving, "store_id").select(
        "warehouse_id", "product_id", "snapshot_date", "sold", nothing.alias("shipped"), F.lit(0).alias("is_stockout")
    )
    shipped = shipments.where(_known("warehouse_id", "product_id", "shipment_date")).select(
        "warehouse_id", "product_id", F.col("shipment_date").alias("snapshot_date"),
        nothing.alias("sold"), F.col("quantity_shipped").alias("shipped"), F.lit(0).alias("is_stockout"),
    )
    timeline = (
        out.unionByName(sold).unionByName(shipped)
        .groupBy("warehouse_id", "product_id", "snapshot_date")
        .agg(F.sum("sold").alias("sold"), F.sum("shipped").alias("shipped"), F.max("is_stockout").alias("is_stockout"))
    )
    week_before = Window.partitionBy("warehouse_id", "product_id").orderBy(F.unix_date(day)).rangeBetween(-7, -1)
    stockouts = timeline.select(
        "warehouse_id", "product_id", "snapshot_date", "is_stockout",
        F.coalesce(F.sum("sold").over(week_before), F.lit(0)).cast("long").alias("units_sold_7d"),
        F.coalesce(F.sum("shipped").over(week_before), F.lit(0)).cast("long").alias("units_shipped_7d"),
    ).where("is_stockout = 1")
    stockouts = point_in_time_join(
        stockouts, products, "product_id", "snapshot_date", {"supplier_id": "supplier_id"}, broadcast=broadcast
    )
    # One row per supplier and due day counts toward each of the 28 days after it.
    owed = (
        deliveries.where(_known("supplier_id", "expected_delivery_date"))
        .groupBy("supplier_id", "expected_delivery_date")
        .agg(F.count(F.lit(1)).alias("due"), F.count_if(F.col("is_on_time") == 0).alias("late"))
        .select(
            "supplier_id", "due", "late",
            F.explode(F.sequence(F.date_add("expected_delivery_date", 1), F.date_add("expected_delivery_date", 28))).alias("snapshot_date"),
        )
        .groupBy("supplier_id", "snapshot_date")
        .agg(F.sum("due").alias("due"), F.sum("late").alias("late"))
    )
    return stockouts.join(owed, ["supplier_id", "snapshot_date"], "left").select(
        "warehouse_id", "product_id", "snapshot_date", "units_sold_7d", "units_shipped_7d", "supplier_id",
        F.coalesce("due", F.lit(0)).cast("long").alias("supplier_due_28d"),
        F.coalesce("late", F.lit(0)).cast("long").alias("supplier_late_28d"),
    )


def sales_restatements(staged_sales: DataFrame) -> DataFrame:
    """Each day's sales as first reported, beside what they are now.

    A day's first report holds the lines loaded by the end of the next day,
    each transaction at its newest load until then. Rows whose transaction
    has no time are left out.

    A report sees whole loads, so of each transaction and load only the
    winning line can ever count. Each such line is valid until the next load
    of its transaction; it belongs to the first report if that period covers
    the report's cut-off, and to the current sales if no load follows. One
    pass thus serves the reports of all days.
    """
    # Of one load the greatest remaining columns win, as in the deduplicated sales.
    lines = latest_per_key(staged_sales, ["transaction_id", LOAD_TIME], [])
    replaced = F.lead(LOAD_TIME).over(Window.partitionBy("transaction_id").orderBy(LOAD_TIME))
    cut_off = F.date_add("sales_date", 2).cast("timestamp_ntz")
    lines = lines.select(
        F.to_date("transaction_timestamp").alias("sales_date"), LOAD_TIME, replaced.alias("replaced"),
        "quantity_sold", net_amount().alias("net"),
    )
    lines = lines.where("sales_date is not null").withColumns({
        "is_first": (F.col(LOAD_TIME) < cut_off) & (F.col("replaced").isNull() | (F.col("replaced") >= cut_off)),
        "is_current": F.col("replaced").isNull(),
    })

    def units(marker: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(marker), F.col("quantity_sold"))), F.lit(0)).cast("long")

    def amount(marker: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(marker), F.col("net"))), F.lit(0)).cast("decimal(38,4)")

    return lines.where("is_first or is_current").groupBy("sales_date").agg(
        F.count_if("is_first").alias("first_transactions"),
        F.count_if("is_current").alias("current_transactions"),
        units("is_first").alias("first_units"),
        units("is_current").alias("current_units"),
        amount("is_first").alias("first_net_sales"),
        amount("is_current").alias("current_net_sales"),
    )
