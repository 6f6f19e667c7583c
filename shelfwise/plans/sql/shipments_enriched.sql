-- uses: dedup_shipments, warehouses_history, stores_history, products_history, suppliers_history, calendar
SELECT c.date_sk, s.shipment_id, s.shipment_date, s.expected_delivery_date, s.actual_delivery_date,
       s.warehouse_id, w.city AS warehouse_city, w.state AS warehouse_state,
       s.store_id, st.store_name, st.region,
       s.product_id, p.product_name, p.category AS product_category, p.brand,
       p.supplier_id, su.supplier_name, su.country AS supplier_country, su.category AS supplier_category,
       s.quantity_shipped, s.carrier,
       CAST(date_diff('day', s.expected_delivery_date, s.actual_delivery_date) AS INTEGER) AS delivery_delay_days,
       CASE WHEN s.actual_delivery_date <= s.expected_delivery_date THEN 1 ELSE 0 END AS is_on_time,
       CAST(date_diff('day', s.shipment_date, s.actual_delivery_date) AS INTEGER) AS actual_lead_time_days
FROM dedup_shipments s
LEFT JOIN warehouses_history w ON w.warehouse_id = s.warehouse_id
     AND w.valid_from <= CAST(s.shipment_date AS TIMESTAMP)
     AND (w.valid_to IS NULL OR CAST(s.shipment_date AS TIMESTAMP) < w.valid_to)
LEFT JOIN stores_history st ON st.store_id = s.store_id
     AND st.valid_from <= CAST(s.shipment_date AS TIMESTAMP)
     AND (st.valid_to IS NULL OR CAST(s.shipment_date AS TIMESTAMP) < st.valid_to)
LEFT JOIN products_history p ON p.product_id = s.product_id
     AND p.valid_from <= CAST(s.shipment_date AS TIMESTAMP)
     AND (p.valid_to IS NULL OR CAST(s.shipment_date AS TIMESTAMP) < p.valid_to)
LEFT JOIN suppliers_history su ON su.supplier_id = p.supplier_id
     AND su.valid_from <= CAST(s.shipment_date AS TIMESTAMP)
     AND (su.valid_to IS NULL OR CAST(s.shipment_date AS TIMESTAMP) < su.valid_to)
LEFT JOIN calendar c ON c.date = s.shipment_date
