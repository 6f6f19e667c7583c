-- uses: stg_inventory, stg_products, stg_shipments, stg_store_locations, stg_store_sales, stg_suppliers, stg_warehouses
SELECT 'stg_shipments' AS model, 'warehouse_id' AS column_name, 'stg_warehouses' AS parent, CAST(count(*) AS BIGINT) AS failures FROM stg_shipments ch WHERE ch."warehouse_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_warehouses pa WHERE pa."warehouse_id" = ch."warehouse_id")
UNION ALL
SELECT 'stg_shipments' AS model, 'product_id' AS column_name, 'stg_products' AS parent, CAST(count(*) AS BIGINT) AS failures FROM stg_shipments ch WHERE ch."product_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products pa WHERE pa."product_id" = ch."product_id")
UNION ALL
SELECT 'stg_store_sales' AS model, 'store_id' AS column_name, 'stg_store_locations' AS parent, CAST(count(*) AS BIGINT) AS failures FROM stg_store_sales ch WHERE ch."store_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_store_locations pa WHERE pa."store_id" = ch."store_id")
UNION ALL
SELECT 'stg_store_sales' AS model, 'product_id' AS column_name, 'stg_products' AS parent, CAST(count(*) AS BIGINT) AS failures FROM stg_store_sales ch WHERE ch."product_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products pa WHERE pa."product_id" = ch."product_id")
UNION ALL
SELECT 'stg_products' AS model, 'supplier_id' AS column_name, 'stg_suppliers' AS parent, CAST(count(*) AS BIGINT) AS failures FROM stg_products ch WHERE ch."supplier_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_suppliers pa WHERE pa."supplier_id" = ch."supplier_id")
UNION ALL
SELECT 'stg_inventory' AS model, 'warehouse_id' AS column_name, 'stg_warehouses' AS parent, CAST(count(*) AS BIGINT) AS failures FROM stg_inventory ch WHERE ch."warehouse_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_warehouses pa WHERE pa."warehouse_id" = ch."warehouse_id")
UNION ALL
SELECT 'stg_inventory' AS model, 'product_id' AS column_name, 'stg_products' AS parent, CAST(count(*) AS BIGINT) AS failures FROM stg_inventory ch WHERE ch."product_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products pa WHERE pa."product_id" = ch."product_id")
