-- uses: dedup_inventory, warehouses_history, products_history, calendar
SELECT c.date_sk, i.snapshot_date, i.warehouse_id, w.city AS warehouse_city, w.state AS warehouse_state,
       i.product_id, p.product_name, p.category AS product_category, p.brand, p.unit_price,
       i.quantity_available, i.reorder_threshold,
       CASE WHEN i.quantity_available = 0 THEN 1 ELSE 0 END AS is_stockout,
       CASE WHEN i.quantity_available < i.reorder_threshold THEN 1 ELSE 0 END AS is_below_reorder_threshold,
       CAST(i.quantity_available * p.unit_price AS DECIMAL(33,2)) AS inventory_value
FROM dedup_inventory i
LEFT JOIN warehouses_history w ON w.warehouse_id = i.warehouse_id
     AND w.valid_from <= CAST(i.snapshot_date AS TIMESTAMP)
     AND (w.valid_to IS NULL OR CAST(i.snapshot_date AS TIMESTAMP) < w.valid_to)
LEFT JOIN products_history p ON p.product_id = i.product_id
     AND p.valid_from <= CAST(i.snapshot_date AS TIMESTAMP)
     AND (p.valid_to IS NULL OR CAST(i.snapshot_date AS TIMESTAMP) < p.valid_to)
LEFT JOIN calendar c ON c.date = i.snapshot_date
