WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, loaded_at, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
),
priced AS (
  SELECT s.*, g.gross_price, CAST(round(CAST(s.sold_quantity AS DECIMAL(20,0)) * g.gross_price, 2) AS DECIMAL(18,2)) AS gross_price_total
  FROM cur s JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
)
, m AS (
  SELECT customer_code, date, fiscal_year, CAST(sum(gross_price_total) AS DECIMAL(28,2)) AS monthly_amount
  FROM priced GROUP BY customer_code, date, fiscal_year
)
SELECT customer_code, date, fiscal_year, monthly_amount,
       CAST(sum(monthly_amount) OVER (PARTITION BY customer_code, fiscal_year ORDER BY date) AS DECIMAL(28,2)) AS ytd_amount
FROM m
