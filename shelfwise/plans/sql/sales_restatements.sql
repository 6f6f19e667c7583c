-- uses: stg_store_sales, dedup_sales
-- Deduplicates the sales loaded in time anew for every day.
WITH days AS (SELECT DISTINCT CAST(transaction_timestamp AS DATE) AS day FROM stg_store_sales WHERE transaction_timestamp IS NOT NULL),
first_seen AS (
  SELECT * FROM (
    SELECT d.day, s.* FROM days d JOIN stg_store_sales s ON s.ingestion_timestamp < d.day + INTERVAL 2 DAY
    QUALIFY row_number() OVER (PARTITION BY d.day, transaction_id ORDER BY ingestion_timestamp DESC,
        store_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity_sold DESC NULLS LAST,
        unit_price DESC NULLS LAST, discount_pct DESC NULLS LAST, sale_amount DESC NULLS LAST,
        transaction_timestamp DESC NULLS LAST) = 1
  ) WHERE CAST(transaction_timestamp AS DATE) = day
),
lines AS (
  SELECT day, 1 AS is_first, quantity_sold, sale_amount * (1 - coalesce(discount_pct, 0)) AS net FROM first_seen
  UNION ALL
  SELECT CAST(transaction_timestamp AS DATE), 0, quantity_sold, sale_amount * (1 - coalesce(discount_pct, 0)) FROM dedup_sales
  WHERE transaction_timestamp IS NOT NULL
)
SELECT day AS sales_date, count(*) FILTER (is_first = 1) AS first_transactions, count(*) FILTER (is_first = 0) AS current_transactions,
       CAST(coalesce(sum(quantity_sold) FILTER (is_first = 1), 0) AS BIGINT) AS first_units,
       CAST(coalesce(sum(quantity_sold) FILTER (is_first = 0), 0) AS BIGINT) AS current_units,
       CAST(coalesce(sum(net) FILTER (is_first = 1), 0) AS DECIMAL(38,4)) AS first_net_sales,
       CAST(coalesce(sum(net) FILTER (is_first = 0), 0) AS DECIMAL(38,4)) AS current_net_sales
FROM lines GROUP BY day
