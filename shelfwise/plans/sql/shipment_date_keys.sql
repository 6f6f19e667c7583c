-- uses: dedup_shipments, calendar
SELECT s.shipment_id, s.shipment_date, c.date_sk
FROM dedup_shipments s LEFT JOIN calendar c ON c.date = s.shipment_date
