-- uses: warehouses_history, inventory_stock_status, store_warehouse_map, sales_enriched
-- Brute force: every history version joined to every inventory row and every sale of its stores.
SELECT wh.warehouse_id, wh.city, wh.state,
       CAST(sum(inv.inventory_value) AS DOUBLE) / count(inv.inventory_value) AS avg_inventory_value,
       CAST(avg(inv.quantity_available) AS DOUBLE) AS avg_inventory_units,
       CAST(sum(s.net_sale_amount) AS DECIMAL(38,4)) AS total_net_sales,
       CAST(sum(s.quantity_sold) AS BIGINT) AS total_units_sold,
       CASE WHEN avg(inv.inventory_value) = 0 THEN NULL
            ELSE CAST(sum(s.net_sale_amount) AS DOUBLE) / (CAST(sum(inv.inventory_value) AS DOUBLE) / count(inv.inventory_value)) END
            AS inventory_turnover_ratio
FROM warehouses_history wh
LEFT JOIN inventory_stock_status inv ON wh.warehouse_id = inv.warehouse_id
LEFT JOIN store_warehouse_map m ON wh.warehouse_id = m.warehouse_id
LEFT JOIN sales_enriched s ON m.store_id = s.store_id
GROUP BY wh.warehouse_id, wh.city, wh.state
