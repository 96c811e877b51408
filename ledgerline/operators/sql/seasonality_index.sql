WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, loaded_at, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
)
, m AS (
  SELECT CAST(month(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_month, CAST(sum(sold_quantity) AS BIGINT) AS month_quantity
  FROM cur GROUP BY 1
)
SELECT fiscal_month, month_quantity, 12.0 * month_quantity / sum(month_quantity) OVER () AS seasonality_index FROM m
