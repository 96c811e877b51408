WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, loaded_at, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
),
fc AS (
  SELECT date, product_code, customer_code, CAST(sum(forecast_quantity) AS BIGINT) AS forecast_quantity
  FROM (SELECT DISTINCT date, fiscal_year, product_code, customer_code, forecast_quantity
        FROM fact_forecast_monthly WHERE forecast_quantity IS NOT NULL)
  GROUP BY date, product_code, customer_code
),
af0 AS (
  SELECT coalesce(s.date, f.date) AS date,
         coalesce(s.product_code, f.product_code) AS product_code,
         coalesce(s.customer_code, f.customer_code) AS customer_code,
         CAST(coalesce(s.sold_quantity, 0) AS BIGINT) AS sold_quantity,
         CAST(coalesce(f.forecast_quantity, 0) AS BIGINT) AS forecast_quantity,
         s.date IS NOT NULL AS in_sales,
         f.date IS NOT NULL AS in_forecast
  FROM cur s FULL OUTER JOIN fc f
    ON s.date = f.date AND s.product_code = f.product_code AND s.customer_code = f.customer_code
), af AS (SELECT *, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year FROM af0)
SELECT date, fiscal_year, product_code, customer_code, sold_quantity, forecast_quantity FROM af
