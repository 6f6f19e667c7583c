-- uses: inventory_stock_status
WITH g AS (
  SELECT product_id, sum(is_stockout) AS stockout_days, count(*) AS total_days
  FROM inventory_stock_status WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY stockout_days DESC, product_id ASC) AS INTEGER) AS rank,
       product_id, CAST(stockout_days AS BIGINT) AS stockout_days, CAST(total_days AS BIGINT) AS total_days,
       CAST(CAST((2 * stockout_days * 10000 + total_days) // (2 * total_days) AS DECIMAL(18,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) AS stockout_rate
FROM g ORDER BY stockout_days DESC, product_id ASC LIMIT 10
