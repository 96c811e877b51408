WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, loaded_at, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
)
SELECT s.fiscal_year, 'Q' || CAST(quarter(s.date + INTERVAL 4 MONTH) AS VARCHAR) AS fiscal_quarter,
       CAST(sum(s.sold_quantity) AS BIGINT) AS sold_quantity,
       CAST(coalesce(sum(CAST(round(CAST(s.sold_quantity AS DECIMAL(20,0)) * g.gross_price, 2) AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS gross_sales_amount,
       CAST(count(DISTINCT s.customer_code) AS BIGINT) AS customers
FROM cur s LEFT JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
GROUP BY 1, 2
