WITH valid AS (
  SELECT DISTINCT date, fiscal_year, upper(regexp_replace(product_code, '^\s+|\s+$', '', 'g')) AS product_code, customer_code, forecast_quantity
  FROM fact_forecast_monthly r
  WHERE forecast_quantity IS NOT NULL
    AND EXISTS (SELECT 1 FROM dim_product p WHERE p.product_code = upper(regexp_replace(r.product_code, '^\s+|\s+$', '', 'g')))
    AND EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_code = r.customer_code)
)
SELECT date, product_code, customer_code, CAST(sum(forecast_quantity) AS BIGINT) AS forecast_quantity, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
FROM valid GROUP BY date, product_code, customer_code
