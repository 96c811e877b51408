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
, g AS (
  SELECT d.market, af.date, CAST(year(af.date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
         CAST(sum(sold_quantity) AS BIGINT) AS total_sold_quantity,
         CAST(sum(forecast_quantity) AS BIGINT) AS total_forecast_quantity,
         CAST(sum(abs(forecast_quantity - sold_quantity)) AS BIGINT) AS abs_error
  FROM af JOIN dim_customer d ON d.customer_code = af.customer_code GROUP BY d.market, af.date
), r AS (
  SELECT *, sum(abs_error) OVER w AS e3, sum(total_forecast_quantity) OVER w AS f3 FROM g
  WINDOW w AS (PARTITION BY market ORDER BY CAST(date AS TIMESTAMP) RANGE BETWEEN INTERVAL 2 MONTH PRECEDING AND CURRENT ROW)
), p AS (
  SELECT *, CASE WHEN total_forecast_quantity = 0 THEN NULL ELSE CAST(((2 * CAST(abs_error AS HUGEINT) * 10000 + total_forecast_quantity) // (2 * total_forecast_quantity)) AS DECIMAL(20,0)) * 0.01 END AS p1,
         CASE WHEN f3 = 0 THEN NULL ELSE CAST(((2 * CAST(e3 AS HUGEINT) * 10000 + f3) // (2 * f3)) AS DECIMAL(20,0)) * 0.01 END AS p3
  FROM r
)
SELECT market, date, fiscal_year, total_sold_quantity, total_forecast_quantity, abs_error,
       CAST(CASE WHEN p1 > 100 THEN 0 ELSE 100 - p1 END AS DECIMAL(20,2)) AS forecast_accuracy,
       CAST(CASE WHEN p3 > 100 THEN 0 ELSE 100 - p3 END AS DECIMAL(20,2)) AS rolling_accuracy
FROM p
