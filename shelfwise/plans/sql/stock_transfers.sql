-- uses: latest_stock
-- Each warehouse takes the stretch of units after all before it in turn; a transfer is where two stretches overlap.
WITH s AS (
  SELECT product_id, warehouse_id, quantity_available - reorder_threshold AS surplus FROM latest_stock
),
turns AS (
  SELECT *, abs(surplus) AS units, sum(abs(surplus)) OVER (PARTITION BY product_id, surplus > 0
      ORDER BY abs(surplus) DESC, warehouse_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM s WHERE surplus <> 0
)
SELECT g.product_id, g.warehouse_id AS from_warehouse_id, r.warehouse_id AS to_warehouse_id,
       CAST(least(g.upto, r.upto) - greatest(g.upto - g.units, r.upto - r.units) AS BIGINT) AS transfer_units
FROM turns g JOIN turns r ON r.product_id = g.product_id AND g.surplus > 0 AND r.surplus < 0
     AND least(g.upto, r.upto) > greatest(g.upto - g.units, r.upto - r.units)
