-- uses: products_history
SELECT * FROM products_history WHERE valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC,
    product_name DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST,
    supplier_id DESC NULLS LAST, unit_price DESC NULLS LAST) = 1
