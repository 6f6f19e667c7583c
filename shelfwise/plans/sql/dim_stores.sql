-- uses: stores_history
SELECT md5(store_id) AS store_sk, store_id, store_name, region, city, state, store_open_date, valid_from, valid_to
FROM stores_history WHERE valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY valid_from DESC) = 1
