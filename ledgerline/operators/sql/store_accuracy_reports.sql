WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
), fc AS (
  SELECT date, product_code, customer_code, sum(forecast_quantity) AS forecast_quantity
  FROM (SELECT DISTINCT date, fiscal_year, product_code, customer_code, forecast_quantity
        FROM fact_forecast_monthly WHERE forecast_quantity IS NOT NULL)
  GROUP BY ALL
), pairs AS (
  SELECT coalesce(s.date, f.date) AS date, coalesce(s.customer_code, f.customer_code) AS customer_code,
         coalesce(sold_quantity, 0) AS s, coalesce(forecast_quantity, 0) AS f
  FROM cur s FULL JOIN fc f ON s.date = f.date AND s.product_code = f.product_code AND s.customer_code = f.customer_code
)
SELECT 'forecast_accuracy_report_' || year(date + INTERVAL 4 MONTH) AS report_name,
       CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       count(DISTINCT customer_code) AS customers,
       CAST(sum(s) AS BIGINT) AS total_sold_quantity,
       CAST(sum(f) AS BIGINT) AS total_forecast_quantity,
       CAST(sum(abs(f - s)) AS BIGINT) AS abs_error
FROM pairs SEMI JOIN dim_customer USING (customer_code)
GROUP BY 1, 2
