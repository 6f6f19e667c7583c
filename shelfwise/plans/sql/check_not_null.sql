-- uses: stg_inventory, stg_products, stg_shipments, stg_store_locations, stg_store_sales, stg_suppliers, stg_warehouses
SELECT 'stg_store_locations' AS model, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE "store_id" IS NULL) AS BIGINT) AS failures FROM stg_store_locations
UNION ALL
SELECT 'stg_shipments' AS model, 'shipment_id' AS column_name, CAST(count(*) FILTER (WHERE "shipment_id" IS NULL) AS BIGINT) AS failures FROM stg_shipments
UNION ALL
SELECT 'stg_shipments' AS model, 'warehouse_id' AS column_name, CAST(count(*) FILTER (WHERE "warehouse_id" IS NULL) AS BIGINT) AS failures FROM stg_shipments
UNION ALL
SELECT 'stg_shipments' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS failures FROM stg_shipments
UNION ALL
SELECT 'stg_store_sales' AS model, 'transaction_id' AS column_name, CAST(count(*) FILTER (WHERE "transaction_id" IS NULL) AS BIGINT) AS failures FROM stg_store_sales
UNION ALL
SELECT 'stg_store_sales' AS model, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE "store_id" IS NULL) AS BIGINT) AS failures FROM stg_store_sales
UNION ALL
SELECT 'stg_store_sales' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS failures FROM stg_store_sales
UNION ALL
SELECT 'stg_suppliers' AS model, 'supplier_id' AS column_name, CAST(count(*) FILTER (WHERE "supplier_id" IS NULL) AS BIGINT) AS failures FROM stg_suppliers
UNION ALL
SELECT 'stg_suppliers' AS model, 'supplier_name' AS column_name, CAST(count(*) FILTER (WHERE "supplier_name" IS NULL) AS BIGINT) AS failures FROM stg_suppliers
UNION ALL
SELECT 'stg_warehouses' AS model, 'warehouse_id' AS column_name, CAST(count(*) FILTER (WHERE "warehouse_id" IS NULL) AS BIGINT) AS failures FROM stg_warehouses
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS failures FROM stg_products
UNION ALL
SELECT 'stg_products' AS model, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE "product_name" IS NULL) AS BIGINT) AS failures FROM stg_products
UNION ALL
SELECT 'stg_inventory' AS model, 'warehouse_id' AS column_name, CAST(count(*) FILTER (WHERE "warehouse_id" IS NULL) AS BIGINT) AS failures FROM stg_inventory
UNION ALL
SELECT 'stg_inventory' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE "product_id" IS NULL) AS BIGINT) AS failures FROM stg_inventory
