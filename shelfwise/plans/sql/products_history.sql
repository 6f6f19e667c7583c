-- uses: stg_products
-- Literal replay: the state of every key at every load time, then one version per change of state.
WITH s AS (SELECT * FROM stg_products WHERE product_id IS NOT NULL),
loads AS (SELECT DISTINCT ingestion_timestamp AS t FROM s),
state AS (
  SELECT l.t, s.product_id, s.product_name, s.category, s.brand, s.supplier_id, s.unit_price
  FROM loads l JOIN s ON s.ingestion_timestamp <= l.t
  QUALIFY row_number() OVER (PARTITION BY l.t, s.product_id ORDER BY s.ingestion_timestamp DESC,
      s.product_name DESC NULLS LAST, s.category DESC NULLS LAST, s.brand DESC NULLS LAST,
      s.supplier_id DESC NULLS LAST, s.unit_price DESC NULLS LAST, s.loaded_at DESC, s.source_table DESC) = 1
),
marked AS (
  SELECT *, lag(t) OVER w AS prev_t, lag(product_name) OVER w AS p1, lag(category) OVER w AS p2,
         lag(brand) OVER w AS p3, lag(supplier_id) OVER w AS p4, lag(unit_price) OVER w AS p5
  FROM state WINDOW w AS (PARTITION BY product_id ORDER BY t)
),
starts AS (
  SELECT * FROM marked
  WHERE prev_t IS NULL OR p1 IS DISTINCT FROM product_name OR p2 IS DISTINCT FROM category
     OR p3 IS DISTINCT FROM brand OR p4 IS DISTINCT FROM supplier_id OR p5 IS DISTINCT FROM unit_price
)
SELECT product_id, product_name, category, brand, supplier_id, unit_price, t AS valid_from,
       lead(t) OVER (PARTITION BY product_id ORDER BY t) AS valid_to
FROM starts
