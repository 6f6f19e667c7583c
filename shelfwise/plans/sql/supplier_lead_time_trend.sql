-- uses: supplier_deliveries
SELECT supplier_id, CAST(date_trunc('week', shipment_date) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS delivered_shipments,
       avg(date_diff('day', shipment_date, actual_delivery_date)) AS avg_actual_lead_time_days,
       avg(date_diff('day', shipment_date, expected_delivery_date)) AS avg_promised_lead_time_days,
       avg(date_diff('day', shipment_date, actual_delivery_date))
         - avg(date_diff('day', shipment_date, expected_delivery_date)) AS lead_time_gap_days
FROM supplier_deliveries
WHERE supplier_id IS NOT NULL AND shipment_date IS NOT NULL AND expected_delivery_date IS NOT NULL
      AND actual_delivery_date IS NOT NULL
GROUP BY supplier_id, date_trunc('week', shipment_date)
