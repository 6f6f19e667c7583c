-- uses: dedup_sales, stores_history
SELECT s.transaction_id, s.store_id, s.transaction_timestamp, h.region, h.valid_from
FROM dedup_sales s
LEFT JOIN stores_history h ON h.store_id = s.store_id AND h.valid_from <= s.transaction_timestamp
     AND (h.valid_to IS NULL OR s.transaction_timestamp < h.valid_to)
