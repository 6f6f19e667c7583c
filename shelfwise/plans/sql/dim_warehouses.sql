-- uses: warehouses_history
SELECT md5(warehouse_id) AS warehouse_sk, warehouse_id, city, state, valid_from, valid_to
FROM warehouses_history WHERE valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY valid_from DESC) = 1
