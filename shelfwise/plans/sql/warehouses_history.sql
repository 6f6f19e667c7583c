-- uses: stg_warehouses
WITH s AS (SELECT * FROM stg_warehouses WHERE warehouse_id IS NOT NULL),
loads AS (SELECT DISTINCT ingestion_timestamp AS t FROM s),
state AS (
  SELECT l.t, s.warehouse_id, s.city, s.state
  FROM loads l JOIN s ON s.ingestion_timestamp <= l.t
  QUALIFY row_number() OVER (PARTITION BY l.t, s.warehouse_id ORDER BY s.ingestion_timestamp DESC,
      s.city DESC NULLS LAST, s.state DESC NULLS LAST, s.loaded_at DESC, s.source_table DESC) = 1
),
marked AS (
  SELECT *, lag(t) OVER w AS prev_t, lag(city) OVER w AS p1, lag(state) OVER w AS p2
  FROM state WINDOW w AS (PARTITION BY warehouse_id ORDER BY t)
),
starts AS (
  SELECT * FROM marked WHERE prev_t IS NULL OR p1 IS DISTINCT FROM city OR p2 IS DISTINCT FROM state
)
SELECT warehouse_id, city, state, t AS valid_from,
       lead(t) OVER (PARTITION BY warehouse_id ORDER BY t) AS valid_to
FROM starts
