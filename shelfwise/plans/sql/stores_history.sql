-- uses: stg_store_locations
WITH s AS (SELECT * FROM stg_store_locations WHERE store_id IS NOT NULL),
loads AS (SELECT DISTINCT ingestion_timestamp AS t FROM s),
state AS (
  SELECT l.t, s.store_id, s.store_name, s.region, s.city, s.state, s.store_open_date
  FROM loads l JOIN s ON s.ingestion_timestamp <= l.t
  QUALIFY row_number() OVER (PARTITION BY l.t, s.store_id ORDER BY s.ingestion_timestamp DESC,
      s.store_name DESC NULLS LAST, s.city DESC NULLS LAST, s.state DESC NULLS LAST, s.region DESC NULLS LAST,
      s.store_open_date DESC NULLS LAST, s.loaded_at DESC, s.source_table DESC) = 1
),
marked AS (
  SELECT *, lag(t) OVER w AS prev_t, lag(store_name) OVER w AS p1, lag(region) OVER w AS p2,
         lag(city) OVER w AS p3, lag(state) OVER w AS p4, lag(store_open_date) OVER w AS p5
  FROM state WINDOW w AS (PARTITION BY store_id ORDER BY t)
),
starts AS (
  SELECT * FROM marked
  WHERE prev_t IS NULL OR p1 IS DISTINCT FROM store_name OR p2 IS DISTINCT FROM region
     OR p3 IS DISTINCT FROM city OR p4 IS DISTINCT FROM state OR p5 IS DISTINCT FROM store_open_date
)
SELECT store_id, store_name, region, city, state, store_open_date, t AS valid_from,
       lead(t) OVER (PARTITION BY store_id ORDER BY t) AS valid_to
FROM starts
