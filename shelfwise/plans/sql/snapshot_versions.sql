-- uses: products_history, stores_history, suppliers_history, warehouses_history
SELECT 'product' AS entity, product_id AS entity_id, valid_from, valid_to FROM products_history
UNION ALL SELECT 'store', store_id, valid_from, valid_to FROM stores_history
UNION ALL SELECT 'supplier', supplier_id, valid_from, valid_to FROM suppliers_history
UNION ALL SELECT 'warehouse', warehouse_id, valid_from, valid_to FROM warehouses_history
