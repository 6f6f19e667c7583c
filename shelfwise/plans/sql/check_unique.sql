-- uses: calendar, dedup_products, dedup_sales, dedup_shipments, dedup_stores, dedup_suppliers, dedup_warehouses, dim_products, dim_stores, dim_suppliers, dim_warehouses
SELECT 'int_dedup_products' AS model, 'product_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "product_id" FROM dedup_products WHERE "product_id" IS NOT NULL GROUP BY "product_id" HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'int_dedup_suppliers' AS model, 'supplier_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "supplier_id" FROM dedup_suppliers WHERE "supplier_id" IS NOT NULL GROUP BY "supplier_id" HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'int_dedup_warehouses' AS model, 'warehouse_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "warehouse_id" FROM dedup_warehouses WHERE "warehouse_id" IS NOT NULL GROUP BY "warehouse_id" HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'int_dedup_stores' AS model, 'store_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "store_id" FROM dedup_stores WHERE "store_id" IS NOT NULL GROUP BY "store_id" HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'int_dedup_store_sales' AS model, 'transaction_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "transaction_id" FROM dedup_sales WHERE "transaction_id" IS NOT NULL GROUP BY "transaction_id" HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'int_dedup_shipments' AS model, 'shipment_id' AS column_name, CAST((SELECT count(*) FROM (SELECT "shipment_id" FROM dedup_shipments WHERE "shipment_id" IS NOT NULL GROUP BY "shipment_id" HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_dates' AS model, 'date_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT "date_sk" FROM calendar WHERE "date_sk" IS NOT NULL GROUP BY "date_sk" HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_dates' AS model, 'date' AS column_name, CAST((SELECT count(*) FROM (SELECT "date" FROM calendar WHERE "date" IS NOT NULL GROUP BY "date" HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'product_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT "product_sk" FROM dim_products WHERE "product_sk" IS NOT NULL GROUP BY "product_sk" HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_stores' AS model, 'store_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT "store_sk" FROM dim_stores WHERE "store_sk" IS NOT NULL GROUP BY "store_sk" HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_suppliers' AS model, 'supplier_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT "supplier_sk" FROM dim_suppliers WHERE "supplier_sk" IS NOT NULL GROUP BY "supplier_sk" HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_warehouses' AS model, 'warehouse_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT "warehouse_sk" FROM dim_warehouses WHERE "warehouse_sk" IS NOT NULL GROUP BY "warehouse_sk" HAVING count(*) > 1)) AS BIGINT) AS failures
