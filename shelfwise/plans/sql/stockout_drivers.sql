-- uses: inventory_stock_status, dedup_sales, dedup_shipments, store_warehouse_map, products_history, supplier_deliveries
WITH outs AS (
  SELECT warehouse_id, product_id, snapshot_date FROM inventory_stock_status
  WHERE is_stockout = 1 AND warehouse_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL
),
sold AS (
  SELECT m.warehouse_id, s.product_id, CAST(s.transaction_timestamp AS DATE) AS day, sum(s.quantity_sold) AS units
  FROM dedup_sales s JOIN store_warehouse_map m ON m.store_id = s.store_id GROUP BY ALL
),
named AS (
  SELECT o.*, p.supplier_id FROM outs o LEFT JOIN products_history p ON p.product_id = o.product_id
       AND p.valid_from <= o.snapshot_date AND (p.valid_to IS NULL OR o.snapshot_date < p.valid_to)
),
sales AS (
  SELECT o.warehouse_id, o.product_id, o.snapshot_date, sum(s.units) AS units FROM outs o
  JOIN sold s ON s.warehouse_id = o.warehouse_id AND s.product_id = o.product_id
       AND s.day BETWEEN o.snapshot_date - 7 AND o.snapshot_date - 1 GROUP BY ALL
),
shipped AS (
  SELECT o.warehouse_id, o.product_id, o.snapshot_date, sum(s.quantity_shipped) AS units FROM outs o
  JOIN dedup_shipments s ON s.warehouse_id = o.warehouse_id AND s.product_id = o.product_id
       AND s.shipment_date BETWEEN o.snapshot_date - 7 AND o.snapshot_date - 1 GROUP BY ALL
),
supply AS (
  SELECT o.supplier_id, o.snapshot_date, count(*) AS due, count(*) FILTER (d.is_on_time = 0) AS late
  FROM (SELECT DISTINCT supplier_id, snapshot_date FROM named) o
  JOIN supplier_deliveries d ON d.supplier_id = o.supplier_id
       AND d.expected_delivery_date BETWEEN o.snapshot_date - 28 AND o.snapshot_date - 1 GROUP BY ALL
)
SELECT n.warehouse_id, n.product_id, n.snapshot_date, CAST(coalesce(a.units, 0) AS BIGINT) AS units_sold_7d,
       CAST(coalesce(b.units, 0) AS BIGINT) AS units_shipped_7d, n.supplier_id,
       CAST(coalesce(due, 0) AS BIGINT) AS supplier_due_28d, CAST(coalesce(late, 0) AS BIGINT) AS supplier_late_28d
FROM named n
LEFT JOIN sales a ON a.warehouse_id = n.warehouse_id AND a.product_id = n.product_id AND a.snapshot_date = n.snapshot_date
LEFT JOIN shipped b ON b.warehouse_id = n.warehouse_id AND b.product_id = n.product_id AND b.snapshot_date = n.snapshot_date
LEFT JOIN supply c ON c.supplier_id = n.supplier_id AND c.snapshot_date = n.snapshot_date
