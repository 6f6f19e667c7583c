-- uses: suppliers_history
SELECT md5(supplier_id) AS supplier_sk, supplier_id, supplier_name, country, category, valid_from, valid_to
FROM suppliers_history WHERE valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY valid_from DESC) = 1
