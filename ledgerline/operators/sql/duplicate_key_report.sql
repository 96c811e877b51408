SELECT date, product_code, customer_code, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (sold_quantity, loaded_at)) AS BIGINT) AS version_count,
       CAST(count(*) - count(DISTINCT (sold_quantity, loaded_at)) AS BIGINT) AS exact_repeats,
       timezone('UTC', min(loaded_at)) AS first_loaded_at, timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM fact_sales_monthly
WHERE date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL
GROUP BY date, product_code, customer_code HAVING count(*) > 1
