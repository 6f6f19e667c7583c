-- uses: dedup_inventory
SELECT warehouse_id, product_id, snapshot_date, quantity_available, reorder_threshold FROM dedup_inventory
WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL
      AND quantity_available IS NOT NULL AND reorder_threshold IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date DESC) = 1
