-- uses: sales_enriched, inventory_stock_status
-- Every day of every series from a calendar, each sum looked up on its own.
WITH daily AS (
  SELECT region, product_id, sales_date, sum(coalesce(quantity_sold, 0)) AS units FROM sales_enriched
  WHERE region IS NOT NULL AND product_id IS NOT NULL AND date_sk IS NOT NULL
  GROUP BY region, product_id, sales_date
),
days AS (
  SELECT region, product_id, CAST(unnest(generate_series(min(sales_date), (SELECT max(sales_date) FROM daily), INTERVAL 1 DAY)) AS DATE) AS date
  FROM daily GROUP BY region, product_id
),
firsts AS (SELECT region, product_id, min(sales_date) AS start FROM daily GROUP BY region, product_id),
recent AS (
  SELECT d.region, d.product_id, d.date,
         sum(u.units) FILTER (u.sales_date = d.date) AS today,
         sum(u.units) FILTER (u.sales_date < d.date AND u.sales_date >= d.date - 7) AS prev_7,
         sum(u.units) FILTER (u.sales_date < d.date) AS prev_28
  FROM days d LEFT JOIN daily u ON u.region = d.region AND u.product_id = d.product_id
       AND u.sales_date BETWEEN d.date - 28 AND d.date
  GROUP BY d.region, d.product_id, d.date
),
outs AS (
  SELECT product_id, snapshot_date, count(DISTINCT warehouse_id) AS n FROM inventory_stock_status
  WHERE is_stockout = 1 GROUP BY product_id, snapshot_date
)
SELECT r.region, r.product_id, r.date, CAST(coalesce(today, 0) AS BIGINT) AS units_sold,
       CASE WHEN r.date - start >= 7 THEN CAST(coalesce(prev_7, 0) AS BIGINT) END AS units_prev_7d,
       CASE WHEN r.date - start >= 28 THEN CAST(coalesce(prev_28, 0) AS BIGINT) END AS units_prev_28d,
       CAST(coalesce(n, 0) AS BIGINT) AS stockout_warehouses
FROM recent r JOIN firsts f ON f.region = r.region AND f.product_id = r.product_id
LEFT JOIN outs o ON o.product_id = r.product_id AND o.snapshot_date = r.date
