-- uses: demand_trends
-- The weighted index goes through the double's shortest decimal text before rounding half up.
SELECT date_sk, sales_date AS date, region, product_id, product_name, product_category, brand,
       CAST(sum(daily_units_sold) AS BIGINT) AS daily_units_sold,
       CAST(sum(daily_net_sales) AS DECIMAL(38,4)) AS daily_net_sales,
       avg(rolling_7d_units_avg) AS avg_rolling_7d_units_sold,
       CAST(CAST(sum(demand_volatility_index * daily_units_sold)
                 / nullif(CAST(sum(daily_units_sold) AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(10,4))
            AS weighted_demand_volatility_index
FROM demand_trends
GROUP BY date_sk, sales_date, region, product_id, product_name, product_category, brand
