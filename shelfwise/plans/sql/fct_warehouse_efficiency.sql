-- uses: dim_warehouses, inventory_stock_status, store_warehouse_map, sales_enriched
WITH inv AS (
  SELECT warehouse_id, CAST(sum(inventory_value) AS DOUBLE) / count(inventory_value) AS avg_inventory_value,
         CAST(avg(quantity_available) AS DOUBLE) AS avg_inventory_units
  FROM inventory_stock_status GROUP BY warehouse_id
),
sal AS (
  SELECT m.warehouse_id, sum(s.net_sale_amount) AS total_net_sales, sum(s.quantity_sold) AS total_units_sold
  FROM sales_enriched s JOIN store_warehouse_map m ON m.store_id = s.store_id
  GROUP BY m.warehouse_id
)
SELECT w.warehouse_id, w.city, w.state, inv.avg_inventory_value, inv.avg_inventory_units,
       CAST(sal.total_net_sales AS DECIMAL(38,4)) AS total_net_sales,
       CAST(sal.total_units_sold AS BIGINT) AS total_units_sold,
       CASE WHEN inv.avg_inventory_value <> 0 THEN CAST(sal.total_net_sales AS DOUBLE) / inv.avg_inventory_value END
            AS inventory_turnover_ratio
FROM dim_warehouses w
LEFT JOIN inv ON inv.warehouse_id = w.warehouse_id
LEFT JOIN sal ON sal.warehouse_id = w.warehouse_id
