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
), moved AS (
  SELECT product_code, date, sold_quantity AS short FROM cur
  UNION ALL SELECT product_code, date, -forecast_quantity FROM fc
), months AS (
  SELECT product_code, date, sum(short) AS short FROM moved
  WHERE date >= DATE '2021-09-01' AND date < DATE '2023-09-01' GROUP BY ALL
), grid AS (
  SELECT p.product_code, CAST(m AS DATE) AS date
  FROM (SELECT DISTINCT product_code FROM months) p, range(DATE '2021-09-01', DATE '2023-09-01', INTERVAL 1 MONTH) r(m)
), filled AS (
  SELECT product_code, coalesce(short, 0) AS short,
         row_number() OVER (PARTITION BY product_code ORDER BY coalesce(short, 0)) AS place
  FROM grid LEFT JOIN months USING (product_code, date)
)
SELECT product_code,
       CAST(count(*) FILTER (short > 0) AS BIGINT) AS short_months,
       CAST(greatest(max(short) FILTER (place = 23), 0) AS BIGINT) AS safety_stock
FROM filled SEMI JOIN dim_product USING (product_code)
GROUP BY product_code
