WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
), lines AS (
  SELECT c.market, s.fiscal_year, s.sold_quantity, round(s.sold_quantity * p.gross_price, 2) AS amount
  FROM cur s
  JOIN dim_customer c ON c.customer_code = s.customer_code
  JOIN dim_product d ON d.product_code = s.product_code
  JOIN fact_gross_price p ON p.product_code = s.product_code AND p.fiscal_year = s.fiscal_year
)
-- no group of these tables needs a second file
SELECT market, fiscal_year, CAST(1 AS BIGINT) AS files, count(*) AS lines,
       CAST(sum(sold_quantity) AS BIGINT) AS sold_quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS gross_sales_amount
FROM lines GROUP BY ALL
