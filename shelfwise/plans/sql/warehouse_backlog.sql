-- uses: dedup_shipments
-- Counts every shipment on every day it spans.
WITH s AS (SELECT * FROM dedup_shipments WHERE warehouse_id IS NOT NULL AND shipment_date IS NOT NULL),
days AS (
  SELECT warehouse_id, shipment_date AS date FROM s
  UNION SELECT warehouse_id, actual_delivery_date FROM s WHERE actual_delivery_date IS NOT NULL
),
flows AS (
  SELECT d.warehouse_id, d.date, count(*) FILTER (s.shipment_date = d.date) AS sent,
         coalesce(sum(s.quantity_shipped) FILTER (s.shipment_date = d.date), 0) AS units,
         count(*) FILTER (s.actual_delivery_date = d.date) AS arrived,
         count(*) FILTER (s.shipment_date <= d.date AND (s.actual_delivery_date IS NULL OR s.actual_delivery_date > d.date)) AS under_way,
         count(*) FILTER (s.shipment_date <= d.date AND (s.actual_delivery_date IS NULL OR s.actual_delivery_date > d.date)
                          AND s.expected_delivery_date < d.date) AS late
  FROM days d JOIN s ON s.warehouse_id = d.warehouse_id
  GROUP BY d.warehouse_id, d.date
)
SELECT warehouse_id, date, CAST(sent AS BIGINT) AS dispatched_shipments, CAST(units AS BIGINT) AS dispatched_units,
       CAST(arrived AS BIGINT) AS delivered_shipments, CAST(under_way AS BIGINT) AS open_shipments,
       CAST(late AS BIGINT) AS overdue_shipments
FROM flows
