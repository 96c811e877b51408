SELECT date, product_code, customer_code, sold_quantity, fiscal_year, timezone('UTC', loaded_at) AS loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS lag_days
FROM fact_sales_monthly WHERE (epoch_us(loaded_at) - epoch_us(CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP))) > 45 * 86400000000
