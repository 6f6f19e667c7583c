-- uses: current_products
SELECT md5(product_id) AS product_sk, product_id, product_name, category, brand, supplier_id, unit_price,
       valid_from, valid_to
FROM current_products
