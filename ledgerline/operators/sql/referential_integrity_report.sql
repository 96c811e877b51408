SELECT 'fact_sales_monthly' AS table_name, 'product_code' AS column_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE product_code IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product)) AS BIGINT) AS unknown_rows,
       CAST(count(DISTINCT CASE WHEN product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product) THEN product_code END) AS BIGINT) AS unknown_codes
FROM fact_sales_monthly
UNION ALL SELECT 'fact_forecast_monthly' AS table_name, 'product_code' AS column_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE product_code IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product)) AS BIGINT) AS unknown_rows,
       CAST(count(DISTINCT CASE WHEN product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product) THEN product_code END) AS BIGINT) AS unknown_codes
FROM fact_forecast_monthly
UNION ALL SELECT 'fact_post_invoice_deductions' AS table_name, 'product_code' AS column_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE product_code IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product)) AS BIGINT) AS unknown_rows,
       CAST(count(DISTINCT CASE WHEN product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product) THEN product_code END) AS BIGINT) AS unknown_codes
FROM fact_post_invoice_deductions
UNION ALL SELECT 'fact_gross_price' AS table_name, 'product_code' AS column_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE product_code IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product)) AS BIGINT) AS unknown_rows,
       CAST(count(DISTINCT CASE WHEN product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product) THEN product_code END) AS BIGINT) AS unknown_codes
FROM fact_gross_price
UNION ALL SELECT 'fact_manufacturing_cost' AS table_name, 'product_code' AS column_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE product_code IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product)) AS BIGINT) AS unknown_rows,
       CAST(count(DISTINCT CASE WHEN product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product) THEN product_code END) AS BIGINT) AS unknown_codes
FROM fact_manufacturing_cost
UNION ALL SELECT 'fact_sales_monthly' AS table_name, 'customer_code' AS column_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE customer_code IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE customer_code IS NOT NULL AND customer_code NOT IN (SELECT customer_code FROM dim_customer)) AS BIGINT) AS unknown_rows,
       CAST(count(DISTINCT CASE WHEN customer_code IS NOT NULL AND customer_code NOT IN (SELECT customer_code FROM dim_customer) THEN customer_code END) AS BIGINT) AS unknown_codes
FROM fact_sales_monthly
UNION ALL SELECT 'fact_forecast_monthly' AS table_name, 'customer_code' AS column_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE customer_code IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE customer_code IS NOT NULL AND customer_code NOT IN (SELECT customer_code FROM dim_customer)) AS BIGINT) AS unknown_rows,
       CAST(count(DISTINCT CASE WHEN customer_code IS NOT NULL AND customer_code NOT IN (SELECT customer_code FROM dim_customer) THEN customer_code END) AS BIGINT) AS unknown_codes
FROM fact_forecast_monthly
UNION ALL SELECT 'fact_post_invoice_deductions' AS table_name, 'customer_code' AS column_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE customer_code IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE customer_code IS NOT NULL AND customer_code NOT IN (SELECT customer_code FROM dim_customer)) AS BIGINT) AS unknown_rows,
       CAST(count(DISTINCT CASE WHEN customer_code IS NOT NULL AND customer_code NOT IN (SELECT customer_code FROM dim_customer) THEN customer_code END) AS BIGINT) AS unknown_codes
FROM fact_post_invoice_deductions
UNION ALL SELECT 'fact_pre_invoice_deductions' AS table_name, 'customer_code' AS column_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE customer_code IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE customer_code IS NOT NULL AND customer_code NOT IN (SELECT customer_code FROM dim_customer)) AS BIGINT) AS unknown_rows,
       CAST(count(DISTINCT CASE WHEN customer_code IS NOT NULL AND customer_code NOT IN (SELECT customer_code FROM dim_customer) THEN customer_code END) AS BIGINT) AS unknown_codes
FROM fact_pre_invoice_deductions
