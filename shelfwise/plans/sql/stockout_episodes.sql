-- uses: inventory_stock_status
-- A run starts on a stockout day whose previous day has none and ends on one whose next day has none.
WITH s AS (
  SELECT DISTINCT warehouse_id, product_id, snapshot_date FROM inventory_stock_status
  WHERE is_stockout = 1 AND warehouse_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL
),
starts AS (
  SELECT a.* FROM s a WHERE NOT EXISTS (
    SELECT 1 FROM s b WHERE b.warehouse_id = a.warehouse_id AND b.product_id = a.product_id
      AND b.snapshot_date = a.snapshot_date - INTERVAL 1 DAY)
),
ends AS (
  SELECT a.* FROM s a WHERE NOT EXISTS (
    SELECT 1 FROM s b WHERE b.warehouse_id = a.warehouse_id AND b.product_id = a.product_id
      AND b.snapshot_date = a.snapshot_date + INTERVAL 1 DAY)
)
SELECT st.warehouse_id, st.product_id, st.snapshot_date AS episode_start,
       min(en.snapshot_date) AS episode_end,
       CAST(date_diff('day', st.snapshot_date, min(en.snapshot_date)) + 1 AS BIGINT) AS stockout_days
FROM starts st JOIN ends en ON en.warehouse_id = st.warehouse_id AND en.product_id = st.product_id
     AND en.snapshot_date >= st.snapshot_date
GROUP BY st.warehouse_id, st.product_id, st.snapshot_date
