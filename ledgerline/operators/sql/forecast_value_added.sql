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
), keys AS (
  SELECT date, product_code, customer_code FROM cur WHERE fiscal_year = 2023
  UNION SELECT CAST(date + INTERVAL 12 MONTH AS DATE), product_code, customer_code FROM cur WHERE fiscal_year = 2022
  UNION SELECT date, product_code, customer_code FROM fc WHERE year(date + INTERVAL 4 MONTH) = 2023
), errors AS (
  SELECT k.customer_code,
         CAST(sum(abs(coalesce(f.forecast_quantity, 0) - coalesce(s.sold_quantity, 0))) AS BIGINT) AS forecast_abs_error,
         CAST(sum(abs(coalesce(b.sold_quantity, 0) - coalesce(s.sold_quantity, 0))) AS BIGINT) AS repeat_abs_error
  FROM keys k
  LEFT JOIN cur s ON s.date = k.date AND s.product_code = k.product_code AND s.customer_code = k.customer_code
  LEFT JOIN cur b ON b.date = k.date - INTERVAL 12 MONTH AND b.product_code = k.product_code AND b.customer_code = k.customer_code
  LEFT JOIN fc f ON f.date = k.date AND f.product_code = k.product_code AND f.customer_code = k.customer_code
  GROUP BY k.customer_code
)
SELECT e.customer_code, c.customer AS customer_name, c.market, forecast_abs_error, repeat_abs_error,
       repeat_abs_error - forecast_abs_error AS value_added,
       CASE WHEN repeat_abs_error <> 0 THEN CAST(
         sign(repeat_abs_error - forecast_abs_error)
         * ((2 * abs(CAST(repeat_abs_error - forecast_abs_error AS HUGEINT)) * 10000 + repeat_abs_error) // (2 * repeat_abs_error))
         * 0.01 AS DECIMAL(20,2)) END AS value_added_pct
FROM errors e JOIN dim_customer c USING (customer_code)
