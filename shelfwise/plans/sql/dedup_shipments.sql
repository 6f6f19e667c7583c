-- uses: stg_shipments
SELECT * FROM stg_shipments
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY ingestion_timestamp DESC,
    warehouse_id DESC NULLS LAST, store_id DESC NULLS LAST, product_id DESC NULLS LAST,
    quantity_shipped DESC NULLS LAST, shipment_date DESC NULLS LAST, expected_delivery_date DESC NULLS LAST,
    actual_delivery_date DESC NULLS LAST, carrier DESC NULLS LAST, loaded_at DESC, source_table DESC) = 1
