-- uses: inventory_stock_status
-- Rates rounded half up to 4 decimals in exact integer arithmetic.
WITH g AS (
  SELECT date_sk, snapshot_date AS date, warehouse_id, warehouse_city, warehouse_state, product_id,
         product_name, product_category, brand,
         count(*) AS total_days, sum(is_stockout) AS stockout_days,
         sum(is_below_reorder_threshold) AS days_below_reorder_threshold,
         sum(inventory_value) AS total_inventory_value
  FROM inventory_stock_status
  GROUP BY date_sk, snapshot_date, warehouse_id, warehouse_city, warehouse_state, product_id,
           product_name, product_category, brand
)
SELECT date_sk, date, warehouse_id, warehouse_city, warehouse_state, product_id, product_name,
       product_category, brand, CAST(total_days AS BIGINT) AS total_days,
       CAST(stockout_days AS BIGINT) AS stockout_days,
       CAST(CAST((2 * stockout_days * 10000 + total_days) // (2 * total_days) AS DECIMAL(18,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) AS stockout_rate,
       CAST(days_below_reorder_threshold AS BIGINT) AS days_below_reorder_threshold,
       CAST(CAST((2 * days_below_reorder_threshold * 10000 + total_days) // (2 * total_days) AS DECIMAL(18,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) AS below_order_rate,
       CAST(total_inventory_value AS DECIMAL(38,2)) AS total_inventory_value
FROM g
