-- uses: shipments_enriched
SELECT date_sk, shipment_date AS date, shipment_id, warehouse_id, store_id, product_id, carrier,
       shipment_date, expected_delivery_date, actual_delivery_date, delivery_delay_days, is_on_time,
       actual_lead_time_days, supplier_id, supplier_name, supplier_country, supplier_category
FROM shipments_enriched
