-- uses: stg_suppliers
WITH s AS (SELECT * FROM stg_suppliers WHERE supplier_id IS NOT NULL),
loads AS (SELECT DISTINCT ingestion_timestamp AS t FROM s),
state AS (
  SELECT l.t, s.supplier_id, s.supplier_name, s.country, s.category
  FROM loads l JOIN s ON s.ingestion_timestamp <= l.t
  QUALIFY row_number() OVER (PARTITION BY l.t, s.supplier_id ORDER BY s.ingestion_timestamp DESC,
      s.supplier_name DESC NULLS LAST, s.category DESC NULLS LAST, s.country DESC NULLS LAST,
      s.loaded_at DESC, s.source_table DESC) = 1
),
marked AS (
  SELECT *, lag(t) OVER w AS prev_t, lag(supplier_name) OVER w AS p1, lag(country) OVER w AS p2,
         lag(category) OVER w AS p3
  FROM state WINDOW w AS (PARTITION BY supplier_id ORDER BY t)
),
starts AS (
  SELECT * FROM marked
  WHERE prev_t IS NULL OR p1 IS DISTINCT FROM supplier_name OR p2 IS DISTINCT FROM country
     OR p3 IS DISTINCT FROM category
)
SELECT supplier_id, supplier_name, country, category, t AS valid_from,
       lead(t) OVER (PARTITION BY supplier_id ORDER BY t) AS valid_to
FROM starts
