-- uses: stg_store_sales
SELECT * FROM stg_store_sales
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC,
    store_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity_sold DESC NULLS LAST,
    unit_price DESC NULLS LAST, discount_pct DESC NULLS LAST, sale_amount DESC NULLS LAST,
    transaction_timestamp DESC NULLS LAST, loaded_at DESC, source_table DESC) = 1
