-- uses:
SELECT * FROM raw_inventory
QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id, snapshot_date ORDER BY _ingestion_timestamp DESC,
    quantity_available DESC NULLS LAST, reorder_threshold DESC NULLS LAST,
    _source_system DESC NULLS LAST, _source_object DESC NULLS LAST) = 1
