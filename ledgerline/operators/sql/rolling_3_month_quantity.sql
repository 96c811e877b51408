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
  SELECT product_code, date, CAST(sum(sold_quantity) AS BIGINT) AS month_quantity FROM cur GROUP BY product_code, date
)
SELECT a.product_code, a.date, a.month_quantity, CAST(sum(b.month_quantity) AS BIGINT) AS rolling_3_month_quantity
FROM m a JOIN m b ON b.product_code = a.product_code AND b.date > a.date - INTERVAL 3 MONTH AND b.date <= a.date
GROUP BY a.product_code, a.date, a.month_quantity
