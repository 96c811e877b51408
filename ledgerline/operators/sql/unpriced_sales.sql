WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, loaded_at, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
)
SELECT s.date, s.product_code, s.customer_code, s.sold_quantity, s.fiscal_year,
       EXISTS (SELECT 1 FROM dim_product p WHERE p.product_code = s.product_code) AS in_product_dim
FROM cur s
WHERE NOT EXISTS (SELECT 1 FROM fact_gross_price g WHERE g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year)
