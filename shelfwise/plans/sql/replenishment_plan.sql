-- uses: latest_stock, dedup_shipments, dim_products, supplier_scorecard
WITH parts AS (
  SELECT s.warehouse_id, s.product_id, s.snapshot_date, s.quantity_available, s.reorder_threshold, p.supplier_id,
         CAST(ceil(c.avg_actual_lead_time_days) AS INTEGER) AS lead_time_days,
         coalesce((SELECT sum(t.quantity_shipped) FROM dedup_shipments t
                   WHERE t.warehouse_id = s.warehouse_id AND t.product_id = s.product_id
                     AND t.shipment_date BETWEEN (SELECT max(snapshot_date) FROM latest_stock) - 27
                                             AND (SELECT max(snapshot_date) FROM latest_stock)), 0) AS shipped
  FROM latest_stock s LEFT JOIN dim_products p ON p.product_id = s.product_id
  LEFT JOIN supplier_scorecard c ON c.supplier_id = p.supplier_id
)
SELECT warehouse_id, product_id, snapshot_date, quantity_available AS on_hand_units, CAST(shipped AS BIGINT) AS shipped_28d,
       supplier_id, lead_time_days,
       CAST(greatest(0, reorder_threshold - quantity_available
                        + ceil(shipped * greatest(coalesce(lead_time_days, 0), 0) / 28)) AS BIGINT) AS order_units
FROM parts
