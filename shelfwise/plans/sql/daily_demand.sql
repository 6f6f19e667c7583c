-- uses: sales_enriched
SELECT date_sk, sales_date, product_id, product_name, product_category, brand, store_id, region,
       CAST(sum(quantity_sold) AS BIGINT) AS daily_units_sold,
       CAST(sum(net_sale_amount) AS DECIMAL(36,4)) AS daily_net_sales
FROM sales_enriched
GROUP BY date_sk, sales_date, product_id, product_name, product_category, brand, store_id, region
