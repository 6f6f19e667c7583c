-- uses:
SELECT trim(product_id) AS product_id, trim(supplier_id) AS supplier_id,
       md5(coalesce(trim(product_id), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(trim(supplier_id), '_dbt_utils_surrogate_key_null_')) AS sk
FROM raw_products
