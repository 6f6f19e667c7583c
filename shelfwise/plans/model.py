"""The supply-chain model: every staged, intermediate and mart frame from the raw tables.

``SupplyChain`` composes the lineage lazily; reading a property builds only
the frames it depends on, and Catalyst plans the chain as one query:

    raw master data -> staging -> dedup -> history -> dimensions
    raw sales       -> staging -> dedup -> sales_enriched -> daily_demand -> demand_trends -> regional demand
    raw inventory   -> staging -> dedup -> inventory_stock_status -> stockouts
    raw shipments   -> staging -> dedup -> shipments_enriched -> supplier performance
    stock status + store map + enriched sales -> warehouse efficiency
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.sizing import broadcast_limit, byte_totals
from shelfwise.plans import dedup, dimensions, enrich, facts, flows, forecast, planning, reports
from shelfwise.plans.history import PRODUCT, STORE, SUPPLIER, WAREHOUSE, MasterEntity, build_history
from shelfwise.plans.staging import STAGERS
from shelfwise.session import DEFAULT_RUN_TIME
from shelfwise.sources.raw import read_raw


class SupplyChain:
    """All models over the raw tables of one landing zone.

    ``histories`` may hold stored histories (for example from a
    :class:`~shelfwise.plans.history.HistoryStore`); missing ones are rebuilt
    by replaying every load. ``raw`` may replace raw tables with frames.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_root: str | None,
        run_time: dt.datetime = DEFAULT_RUN_TIME,
        bounds: str = "half_open",
        histories: dict[MasterEntity, DataFrame] | None = None,
        raw: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.raw_root = raw_root
        self.run_time = run_time
        self.bounds = bounds
        self._histories = dict(histories or {})
        self._given = set(self._histories)
        self._raw = dict(raw or {})
        self._broadcast: dict[str, bool] = {}
        self._stored: set[str] = set()

    def use(self, name: str, df: DataFrame) -> None:
        """Replace a derived frame, for example with a stored copy, for every model built after."""
        self.__dict__[name] = df
        self._stored.add(name)

    # raw and staged
    def raw(self, entity: str) -> DataFrame:
        if entity not in self._raw:
            if self.raw_root is None:
                raise ValueError(f"no raw table for {entity}")
            self._raw[entity] = read_raw(self.spark, self.raw_root, entity)
        return self._raw[entity]

    def staged(self, entity: str) -> DataFrame:
        return STAGERS[entity](self.raw(entity), self.run_time)

    # deduplicated
    @cached_property
    def dedup_suppliers(self) -> DataFrame:
        return dedup.dedup_suppliers(self.staged("suppliers"))

    @cached_property
    def dedup_warehouses(self) -> DataFrame:
        return dedup.dedup_warehouses(self.staged("warehouses"))

    @cached_property
    def dedup_products(self) -> DataFrame:
        return dedup.dedup_products(self.staged("products"))

    @cached_property
    def dedup_stores(self) -> DataFrame:
        return dedup.dedup_stores(self.staged("store_locations"))

    @cached_property
    def dedup_inventory(self) -> DataFrame:
        return dedup.dedup_inventory(self.staged("inventory"))

    @cached_property
    def dedup_shipments(self) -> DataFrame:
        return dedup.dedup_shipments(self.staged("shipments"))

    @cached_property
    def dedup_sales(self) -> DataFrame:
        return dedup.dedup_sales(self.staged("store_sales"))

    @cached_property
    def store_warehouse_map(self) -> DataFrame:
        return dedup.store_warehouse_map(self.dedup_shipments)

    # history
    SOURCES = {"product": "products", "store": "store_locations", "supplier": "suppliers", "warehouse": "warehouses"}

    def history(self, entity: MasterEntity) -> DataFrame:
        if entity not in self._histories:
            self._histories[entity] = build_history(self.staged(self.SOURCES[entity.name]), entity)
        return self._histories[entity]

    def broadcast_decisions(self, *entities: MasterEntity) -> dict[str, bool]:
        """Whether each entity's history may be broadcast, keyed by its lookup column.

        A replayed history has at most one version per raw row and each
        version's text is a trimmed part of that row, so the raw master table
        projected on the tracked columns bounds the history's size; measuring
        it is one scan with no shuffle. A stored history is measured itself.
        """
        bounds = {}
        for entity in entities:
            if entity.key in self._broadcast:
                continue
            if entity in self._given:
                bounds[entity.key] = self.history(entity)
            else:
                raw = self.raw(self.SOURCES[entity.name])
                # A typed value or a validity time may be wider than its text: allow 16 bytes each on top.
                widths = [F.lit(None).cast("decimal(38,0)").alias(f"__width_{i}") for i in range(len(entity.tracked) + 2)]
                bounds[entity.key] = raw.select(entity.key, *entity.tracked, *widths)
        limit = broadcast_limit(self.spark)
        for key, size in byte_totals(bounds).items():
            self._broadcast[key] = size <= limit
        return {e.key: self._broadcast[e.key] for e in entities}

    @property
    def products_history(self) -> DataFrame:
        return self.history(PRODUCT)

    @property
    def stores_history(self) -> DataFrame:
        return self.history(STORE)

    @property
    def suppliers_history(self) -> DataFrame:
        return self.history(SUPPLIER)

    @property
    def warehouses_history(self) -> DataFrame:
        return self.history(WAREHOUSE)

    # dimensions
    @cached_property
    def dim_dates(self) -> DataFrame:
        return dimensions.dim_dates(self.spark)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.products_history)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return dimensions.dim_stores(self.stores_history)

    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return dimensions.dim_suppliers(self.suppliers_history)

    @cached_property
    def dim_warehouses(self) -> DataFrame:
        return dimensions.dim_warehouses(self.warehouses_history)

    # enriched
    def with_lookups(self, name: str, *entities: MasterEntity) -> DataFrame:
        """The enriched frame ``name`` with the lookups of ``entities`` alone; other looked-up columns are NULL.

        A lookup with half-open bounds neither drops nor repeats a fact, so a
        result that reads none of its columns does not need it. With closed
        bounds, or once the whole frame is stored, the whole frame is returned.
        """
        if self.bounds != "half_open" or name in self.__dict__:
            return getattr(self, name)
        product, store, supplier, warehouse = (
            self.history(e) if e in entities else None for e in (PRODUCT, STORE, SUPPLIER, WAREHOUSE)
        )
        sizes = self.broadcast_decisions(*entities) if entities else {}
        if name == "sales_enriched":
            return enrich.sales_enriched(self.dedup_sales, product, store, self.bounds, sizes)
        if name == "inventory_stock_status":
            return enrich.inventory_stock_status(self.dedup_inventory, product, warehouse, self.bounds, sizes)
        if name == "supplier_deliveries":
            return enrich.supplier_deliveries(self.dedup_shipments, product, supplier, self.bounds, sizes)
        return enrich.shipments_enriched(self.dedup_shipments, product, supplier, store, warehouse, self.bounds, sizes)

    @cached_property
    def sales_enriched(self) -> DataFrame:
        return enrich.sales_enriched(
            self.dedup_sales, self.products_history, self.stores_history, self.bounds,
            self.broadcast_decisions(PRODUCT, STORE),
        )

    @cached_property
    def inventory_stock_status(self) -> DataFrame:
        return enrich.inventory_stock_status(
            self.dedup_inventory, self.products_history, self.warehouses_history, self.bounds,
            self.broadcast_decisions(PRODUCT, WAREHOUSE),
        )

    @cached_property
    def shipments_enriched(self) -> DataFrame:
        return enrich.shipments_enriched(
            self.dedup_shipments, self.products_history, self.suppliers_history,
            self.stores_history, self.warehouses_history, self.bounds,
            self.broadcast_decisions(PRODUCT, SUPPLIER, STORE, WAREHOUSE),
        )

    @cached_property
    def supplier_deliveries(self) -> DataFrame:
        return enrich.supplier_deliveries(
            self.dedup_shipments, self.products_history, self.suppliers_history, self.bounds,
            self.broadcast_decisions(PRODUCT, SUPPLIER),
        )

    # facts
    @cached_property
    def daily_demand(self) -> DataFrame:
        return facts.daily_demand(self.sales_enriched)

    @cached_property
    def demand_trends(self) -> DataFrame:
        return facts.demand_trends(self.daily_demand)

    @cached_property
    def fct_product_stockouts(self) -> DataFrame:
        return facts.fct_product_stockouts(self.inventory_stock_status)

    @cached_property
    def fct_supplier_performance(self) -> DataFrame:
        return facts.fct_supplier_performance(self.with_lookups("shipments_enriched", PRODUCT, SUPPLIER))

    @cached_property
    def fct_regional_sales_demand(self) -> DataFrame:
        return facts.fct_regional_sales_demand(self.demand_trends)

    def _store_sales(self) -> DataFrame:
        """Rows that add up to each store's units and net sales: daily demand if it is stored, else the sales."""
        if "daily_demand" not in self._stored:
            return self.with_lookups("sales_enriched")
        return self.daily_demand.select(
            "store_id", F.col("daily_units_sold").alias("quantity_sold"), F.col("daily_net_sales").alias("net_sale_amount")
        )

    @cached_property
    def fct_warehouse_efficiency(self) -> DataFrame:
        return facts.fct_warehouse_efficiency(
            self.dim_warehouses, self.with_lookups("inventory_stock_status", PRODUCT), self.store_warehouse_map,
            self._store_sales(),
        )

    @cached_property
    def fct_warehouse_efficiency_fan_out(self) -> DataFrame:
        return facts.fct_warehouse_efficiency_fan_out(
            self.warehouses_history, self.with_lookups("inventory_stock_status", PRODUCT), self.store_warehouse_map,
            self.with_lookups("sales_enriched"),
        )

    # reports
    @cached_property
    def top_stockout_products(self) -> DataFrame:
        return reports.top_stockout_products(self.with_lookups("inventory_stock_status"))

    @cached_property
    def supplier_scorecard(self) -> DataFrame:
        return reports.supplier_scorecard(self.with_lookups("supplier_deliveries", PRODUCT))

    @cached_property
    def stockout_episodes(self) -> DataFrame:
        return reports.stockout_episodes(self.with_lookups("inventory_stock_status"))

    @cached_property
    def supplier_lead_time_trend(self) -> DataFrame:
        return reports.supplier_lead_time_trend(self.with_lookups("supplier_deliveries", PRODUCT))

    @cached_property
    def carrier_reliability(self) -> DataFrame:
        return reports.carrier_reliability(self.with_lookups("shipments_enriched"))

    @cached_property
    def supplier_delay_percentiles_approx(self) -> DataFrame:
        return reports.supplier_delay_percentiles_approx(self.with_lookups("supplier_deliveries", PRODUCT))

    @cached_property
    def slow_mover_ratio(self) -> DataFrame:
        return reports.slow_mover_ratio(
            self.with_lookups("inventory_stock_status"), self.store_warehouse_map, self.dim_stores,
            self.with_lookups("sales_enriched", STORE),
        )

    # planning
    @cached_property
    def demand_forecast_dataset(self) -> DataFrame:
        return planning.demand_forecast_dataset(
            self.with_lookups("sales_enriched", STORE), self.with_lookups("inventory_stock_status")
        )

    @cached_property
    def demand_forecast(self) -> DataFrame:
        return forecast.demand_forecast(self.demand_forecast_dataset)

    @cached_property
    def replenishment_plan(self) -> DataFrame:
        return planning.replenishment_plan(
            self.dedup_inventory, self.dedup_shipments, self.dim_products, self.supplier_scorecard
        )

    @cached_property
    def stock_transfers(self) -> DataFrame:
        return planning.stock_transfers(self.dedup_inventory)

    # flows
    @cached_property
    def warehouse_backlog(self) -> DataFrame:
        return flows.warehouse_backlog(self.dedup_shipments)

    @cached_property
    def store_stock_ledger(self) -> DataFrame:
        return flows.store_stock_ledger(self.dedup_shipments, self.dedup_sales)

    @cached_property
    def stockout_drivers(self) -> DataFrame:
        return flows.stockout_drivers(
            self.with_lookups("inventory_stock_status"), self.dedup_sales, self.dedup_shipments, self.store_warehouse_map,
            self.products_history, self.with_lookups("supplier_deliveries", PRODUCT),
            broadcast=self.broadcast_decisions(PRODUCT)["product_id"],
        )

    @cached_property
    def sales_restatements(self) -> DataFrame:
        return flows.sales_restatements(self.staged("store_sales"))

    # Frames the marts read more than once: daily demand holds all that trends
    # and warehouse efficiency need of the sales, and is much smaller. Supplier
    # performance and the map of stores to warehouses read the same shipments.
    MART_LEVELS = (("daily_demand", "inventory_stock_status", "dedup_shipments"),)
    # Frames that several declared checks are derived from, in dependency order.
    CHECK_LEVELS = (("dedup_sales", "dedup_inventory", "dedup_shipments"), ("daily_demand",))
    # Facts that are first checked and then published, from the same files.
    GATED_LEVELS = CHECK_LEVELS + (
        ("fct_product_stockouts", "fct_supplier_performance", "fct_regional_sales_demand", "fct_warehouse_efficiency"),
    )

    def materialize(self, root: str, levels=None, parallelism: int = 8, histories: bool = True) -> None:
        """Store the histories and shared frames under ``root`` and read them back.

        Every later frame then reads the stored files: a shared frame is
        computed once rather than once per action, and a lost executor
        re-reads files instead of recomputing the lineage behind them. The
        writes of one level are independent and run as concurrent Spark jobs.
        """
        root = root.rstrip("/")

        def store(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{root}/{name}")
            return self.spark.read.parquet(f"{root}/{name}")

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            if histories:
                entities = (PRODUCT, STORE, SUPPLIER, WAREHOUSE)
                stored = pool.map(lambda e: store(f"{e.name}_history", self.history(e)), entities)
                self._histories.update(zip(entities, stored))
            for level in levels or self.CHECK_LEVELS:
                frames = {name: getattr(self, name) for name in level}
                for name, df in zip(frames, pool.map(lambda n: store(n, frames[n]), frames)):
                    self.use(name, df)

    MARTS = (
        "dim_dates", "dim_products", "dim_stores", "dim_suppliers", "dim_warehouses",
        "fct_product_stockouts", "fct_supplier_performance", "fct_regional_sales_demand",
        "fct_warehouse_efficiency",
    )

    def marts(self) -> dict[str, DataFrame]:
        """The nine published tables of the star schema, by name."""
        return {name: getattr(self, name) for name in self.MARTS}
