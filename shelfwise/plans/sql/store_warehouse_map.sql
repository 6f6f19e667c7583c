-- uses: dedup_shipments
SELECT store_id, warehouse_id, shipment_date AS last_shipment_date FROM dedup_shipments
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY shipment_date DESC NULLS LAST,
    shipment_id DESC NULLS LAST, warehouse_id DESC NULLS LAST) = 1
