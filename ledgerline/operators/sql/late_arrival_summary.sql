SELECT date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP))) > 45 * 86400000000) AS BIGINT) AS late_rows,
       CAST(floor(max((epoch_us(loaded_at) - epoch_us(CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP)))) / 86400000000.0) AS INTEGER) AS max_lag_days
FROM fact_sales_monthly GROUP BY date
