-- uses: dedup_shipments, dedup_sales
WITH moves AS (
  SELECT store_id, product_id, actual_delivery_date AS date, coalesce(quantity_shipped, 0) AS received, 0 AS sold FROM dedup_shipments
  UNION ALL
  SELECT store_id, product_id, CAST(transaction_timestamp AS DATE), 0, coalesce(quantity_sold, 0) FROM dedup_sales
),
daily AS (
  SELECT store_id, product_id, date, sum(received) AS received, sum(sold) AS sold FROM moves
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
  GROUP BY store_id, product_id, date
)
SELECT d.store_id, d.product_id, d.date, CAST(any_value(d.received) AS BIGINT) AS units_received,
       CAST(any_value(d.sold) AS BIGINT) AS units_sold, CAST(sum(e.received - e.sold) AS BIGINT) AS balance_units
FROM daily d JOIN daily e ON e.store_id = d.store_id AND e.product_id = d.product_id AND e.date <= d.date
GROUP BY d.store_id, d.product_id, d.date
