-- uses: dedup_sales, stores_history, products_history, calendar
SELECT c.date_sk, CAST(s.transaction_timestamp AS DATE) AS sales_date, s.transaction_id, s.store_id,
       st.store_name, st.region, st.city AS store_city, st.state AS store_state,
       s.product_id, p.product_name, p.category AS product_category, p.brand,
       s.quantity_sold, s.unit_price, s.discount_pct, s.sale_amount,
       CAST(s.sale_amount * (1 - coalesce(s.discount_pct, 0)) AS DECIMAL(26,4)) AS net_sale_amount,
       s.transaction_timestamp
FROM dedup_sales s
LEFT JOIN stores_history st ON st.store_id = s.store_id AND st.valid_from <= s.transaction_timestamp
     AND (st.valid_to IS NULL OR s.transaction_timestamp < st.valid_to)
LEFT JOIN products_history p ON p.product_id = s.product_id AND p.valid_from <= s.transaction_timestamp
     AND (p.valid_to IS NULL OR s.transaction_timestamp < p.valid_to)
LEFT JOIN calendar c ON c.date = CAST(s.transaction_timestamp AS DATE)
