-- uses: stg_inventory
SELECT * FROM stg_inventory
QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id, snapshot_date ORDER BY ingestion_timestamp DESC,
    quantity_available DESC NULLS LAST, reorder_threshold DESC NULLS LAST, loaded_at DESC, source_table DESC) = 1
