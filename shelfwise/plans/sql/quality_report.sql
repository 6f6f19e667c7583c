-- uses: calendar, dedup_inventory, dedup_products, dedup_sales, dedup_shipments, dedup_stores, dedup_suppliers, dedup_warehouses, demand_trends, dim_products, dim_stores, dim_suppliers, dim_warehouses, fct_product_stockouts, fct_regional_sales_demand, fct_supplier_performance, fct_warehouse_efficiency, inventory_stock_status, sales_enriched, stg_inventory, stg_products, stg_shipments, stg_store_locations, stg_store_sales, stg_suppliers, stg_warehouses, supplier_deliveries
WITH r AS (
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_store_locations' AS model, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE "store_id" IS NULL) AS BIGINT) AS failures FROM stg_store_locations)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_shipments' AS model, 'shipment_id' AS column_name, CAST(count(*) FILTER (WHERE "shipment_id" IS NULL) AS BIGINT) AS failures FROM stg_shipments)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_shipments' AS model, 'warehouse_id' AS column_name, CAST(count(*) FILTER (WHERE "warehouse_id" IS NULL) AS BIGINT) AS failures FROM stg_shipments)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_shipments' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS failures FROM stg_shipments)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_store_sales' AS model, 'transaction_id' AS column_name, CAST(count(*) FILTER (WHERE "transaction_id" IS NULL) AS BIGINT) AS failures FROM stg_store_sales)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_store_sales' AS model, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE "store_id" IS NULL) AS BIGINT) AS failures FROM stg_store_sales)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_store_sales' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS failures FROM stg_store_sales)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_suppliers' AS model, 'supplier_id' AS column_name, CAST(count(*) FILTER (WHERE "supplier_id" IS NULL) AS BIGINT) AS failures FROM stg_suppliers)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_suppliers' AS model, 'supplier_name' AS column_name, CAST(count(*) FILTER (WHERE "supplier_name" IS NULL) AS BIGINT) AS failures FROM stg_suppliers)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_warehouses' AS model, 'warehouse_id' AS column_name, CAST(count(*) FILTER (WHERE "warehouse_id" IS NULL) AS BIGINT) AS failures FROM stg_warehouses)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_products' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS failures FROM stg_products)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_products' AS model, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE "product_name" IS NULL) AS BIGINT) AS failures FROM stg_products)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_inventory' AS model, 'warehouse_id' AS column_name, CAST(count(*) FILTER (WHERE "warehouse_id" IS NULL) AS BIGINT) AS failures FROM stg_inventory)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'stg_inventory' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS failures FROM stg_inventory)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_products' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS failures FROM dedup_products)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_suppliers' AS model, 'supplier_id' AS column_name, CAST(count(*) FILTER (WHERE "supplier_id" IS NULL) AS BIGINT) AS failures FROM dedup_suppliers)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_warehouses' AS model, 'warehouse_id' AS column_name, CAST(count(*) FILTER (WHERE "warehouse_id" IS NULL) AS BIGINT) AS failures FROM dedup_warehouses)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_stores' AS model, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE "store_id" IS NULL) AS BIGINT) AS failures FROM dedup_stores)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_store_sales' AS model, 'transaction_id' AS column_name, CAST(count(*) FILTER (WHERE "transaction_id" IS NULL) AS BIGINT) AS failures FROM dedup_sales)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_shipments' AS model, 'shipment_id' AS column_name, CAST(count(*) FILTER (WHERE "shipment_id" IS NULL) AS BIGINT) AS failures FROM dedup_shipments)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_inventory' AS model, 'snapshot_date' AS column_name, CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS failures FROM dedup_inventory)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'dim_dates' AS model, 'date_sk' AS column_name, CAST(count(*) FILTER (WHERE "date_sk" IS NULL) AS BIGINT) AS failures FROM calendar)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'dim_dates' AS model, 'date' AS column_name, CAST(count(*) FILTER (WHERE "date" IS NULL) AS BIGINT) AS failures FROM calendar)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'dim_products' AS model, 'product_sk' AS column_name, CAST(count(*) FILTER (WHERE "product_sk" IS NULL) AS BIGINT) AS failures FROM dim_products)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'dim_products' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS failures FROM dim_products)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'dim_stores' AS model, 'store_sk' AS column_name, CAST(count(*) FILTER (WHERE "store_sk" IS NULL) AS BIGINT) AS failures FROM dim_stores)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'dim_stores' AS model, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE "store_id" IS NULL) AS BIGINT) AS failures FROM dim_stores)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'dim_suppliers' AS model, 'supplier_sk' AS column_name, CAST(count(*) FILTER (WHERE "supplier_sk" IS NULL) AS BIGINT) AS failures FROM dim_suppliers)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'dim_suppliers' AS model, 'supplier_id' AS column_name, CAST(count(*) FILTER (WHERE "supplier_id" IS NULL) AS BIGINT) AS failures FROM dim_suppliers)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'dim_warehouses' AS model, 'warehouse_sk' AS column_name, CAST(count(*) FILTER (WHERE "warehouse_sk" IS NULL) AS BIGINT) AS failures FROM dim_warehouses)
UNION ALL
SELECT *, 'not_null' AS "check", 'error' AS severity FROM (SELECT 'dim_warehouses' AS model, 'warehouse_id' AS column_name, CAST(count(*) FILTER (WHERE "warehouse_id" IS NULL) AS BIGINT) AS failures FROM dim_warehouses)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_products' AS model, 'product_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "product_id" FROM dedup_products WHERE "product_id" IS NOT NULL GROUP BY "product_id" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_suppliers' AS model, 'supplier_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "supplier_id" FROM dedup_suppliers WHERE "supplier_id" IS NOT NULL GROUP BY "supplier_id" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_warehouses' AS model, 'warehouse_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "warehouse_id" FROM dedup_warehouses WHERE "warehouse_id" IS NOT NULL GROUP BY "warehouse_id" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_stores' AS model, 'store_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "store_id" FROM dedup_stores WHERE "store_id" IS NOT NULL GROUP BY "store_id" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_store_sales' AS model, 'transaction_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "transaction_id" FROM dedup_sales WHERE "transaction_id" IS NOT NULL GROUP BY "transaction_id" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'int_dedup_shipments' AS model, 'shipment_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "shipment_id" FROM dedup_shipments WHERE "shipment_id" IS NOT NULL GROUP BY "shipment_id" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'dim_dates' AS model, 'date_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT "date_sk" FROM calendar WHERE "date_sk" IS NOT NULL GROUP BY "date_sk" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'dim_dates' AS model, 'date' AS column_name, CAST((SELECT count(*) FROM (SELECT "date" FROM calendar WHERE "date" IS NOT NULL GROUP BY "date" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'dim_products' AS model, 'product_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT "product_sk" FROM dim_products WHERE "product_sk" IS NOT NULL GROUP BY "product_sk" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'dim_stores' AS model, 'store_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT "store_sk" FROM dim_stores WHERE "store_sk" IS NOT NULL GROUP BY "store_sk" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'dim_suppliers' AS model, 'supplier_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT "supplier_sk" FROM dim_suppliers WHERE "supplier_sk" IS NOT NULL GROUP BY "supplier_sk" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'unique' AS "check", 'error' AS severity FROM (SELECT 'dim_warehouses' AS model, 'warehouse_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT "warehouse_sk" FROM dim_warehouses WHERE "warehouse_sk" IS NOT NULL GROUP BY "warehouse_sk" HAVING count(*) > 1)) AS BIGINT) AS failures)
UNION ALL
SELECT *, 'relationships' AS "check", 'warn' AS severity FROM (SELECT 'stg_shipments' AS model, 'warehouse_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM stg_shipments ch WHERE ch."warehouse_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_warehouses pa WHERE pa."warehouse_id" = ch."warehouse_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'warn' AS severity FROM (SELECT 'stg_shipments' AS model, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM stg_shipments ch WHERE ch."product_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products pa WHERE pa."product_id" = ch."product_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'warn' AS severity FROM (SELECT 'stg_store_sales' AS model, 'store_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM stg_store_sales ch WHERE ch."store_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_store_locations pa WHERE pa."store_id" = ch."store_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'warn' AS severity FROM (SELECT 'stg_store_sales' AS model, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM stg_store_sales ch WHERE ch."product_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products pa WHERE pa."product_id" = ch."product_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'warn' AS severity FROM (SELECT 'stg_products' AS model, 'supplier_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM stg_products ch WHERE ch."supplier_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_suppliers pa WHERE pa."supplier_id" = ch."supplier_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'warn' AS severity FROM (SELECT 'stg_inventory' AS model, 'warehouse_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM stg_inventory ch WHERE ch."warehouse_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_warehouses pa WHERE pa."warehouse_id" = ch."warehouse_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'warn' AS severity FROM (SELECT 'stg_inventory' AS model, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM stg_inventory ch WHERE ch."product_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products pa WHERE pa."product_id" = ch."product_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'int_inventory_stock_status' AS model, 'date_sk' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM inventory_stock_status ch WHERE ch."date_sk" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar pa WHERE pa."date_sk" = ch."date_sk"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'int_inventory_stock_status' AS model, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM inventory_stock_status ch WHERE ch."product_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products pa WHERE pa."product_id" = ch."product_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'int_inventory_stock_status' AS model, 'warehouse_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM inventory_stock_status ch WHERE ch."warehouse_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_warehouses pa WHERE pa."warehouse_id" = ch."warehouse_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'int_store_sales_enriched' AS model, 'date_sk' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM sales_enriched ch WHERE ch."date_sk" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar pa WHERE pa."date_sk" = ch."date_sk"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'int_store_sales_enriched' AS model, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM sales_enriched ch WHERE ch."product_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products pa WHERE pa."product_id" = ch."product_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'int_store_sales_enriched' AS model, 'store_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM sales_enriched ch WHERE ch."store_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_stores pa WHERE pa."store_id" = ch."store_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'int_product_demand_trends' AS model, 'date_sk' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM demand_trends ch WHERE ch."date_sk" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar pa WHERE pa."date_sk" = ch."date_sk"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'int_supplier_delivery_performance' AS model, 'date_sk' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM supplier_deliveries ch WHERE ch."date_sk" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar pa WHERE pa."date_sk" = ch."date_sk"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'int_supplier_delivery_performance' AS model, 'supplier_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM supplier_deliveries ch WHERE ch."supplier_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_suppliers pa WHERE pa."supplier_id" = ch."supplier_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'fct_product_stockouts' AS model, 'date_sk' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM fct_product_stockouts ch WHERE ch."date_sk" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar pa WHERE pa."date_sk" = ch."date_sk"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'fct_product_stockouts' AS model, 'warehouse_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM fct_product_stockouts ch WHERE ch."warehouse_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_warehouses pa WHERE pa."warehouse_id" = ch."warehouse_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'fct_product_stockouts' AS model, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM fct_product_stockouts ch WHERE ch."product_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products pa WHERE pa."product_id" = ch."product_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'fct_supplier_performance' AS model, 'supplier_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM fct_supplier_performance ch WHERE ch."supplier_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_suppliers pa WHERE pa."supplier_id" = ch."supplier_id"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'fct_regional_sales_demand' AS model, 'date_sk' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM fct_regional_sales_demand ch WHERE ch."date_sk" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar pa WHERE pa."date_sk" = ch."date_sk"))
UNION ALL
SELECT *, 'relationships' AS "check", 'error' AS severity FROM (SELECT 'fct_warehouse_efficiency' AS model, 'warehouse_id' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM fct_warehouse_efficiency ch WHERE ch."warehouse_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_warehouses pa WHERE pa."warehouse_id" = ch."warehouse_id"))
)
SELECT model AS table_name, column_name, "check", severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM r
