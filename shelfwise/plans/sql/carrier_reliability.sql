-- uses: shipments_enriched
WITH g AS (
  SELECT trim(carrier) AS carrier, count(*) AS n, sum(is_on_time) AS on_time,
         sum(delivery_delay_days) AS delay_sum, count(delivery_delay_days) AS delay_n,
         quantile_cont(delivery_delay_days, 0.5) AS p50, quantile_cont(delivery_delay_days, 0.9) AS p90
  FROM shipments_enriched GROUP BY trim(carrier)
)
SELECT carrier, CAST(n AS BIGINT) AS total_shipments, CAST(on_time AS BIGINT) AS on_time_shipments,
       CAST(n - on_time AS BIGINT) AS delayed_shipments,
       CAST(CAST((2 * on_time * 10000 + n) // (2 * n) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4))
            AS DECIMAL(10,4)) AS on_time_delivery_rate,
       CASE WHEN delay_n > 0 THEN CAST(CAST(sign(delay_sum) * ((2 * abs(delay_sum) * 100 + delay_n) // (2 * delay_n))
            AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) END AS avg_delivery_delay_days,
       CAST(p50 AS DOUBLE) AS p50_delay_days, CAST(p90 AS DOUBLE) AS p90_delay_days
FROM g
