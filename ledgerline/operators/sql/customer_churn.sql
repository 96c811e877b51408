WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, loaded_at, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
),
active AS (
  SELECT customer_code, fiscal_year, sum(sold_quantity) AS quantity FROM cur
  GROUP BY customer_code, fiscal_year HAVING sum(sold_quantity) > 0
)
SELECT a.customer_code, c.customer, c.market, CAST(a.quantity AS BIGINT) AS prior_year_quantity
FROM active a LEFT JOIN dim_customer c ON c.customer_code = a.customer_code
WHERE a.fiscal_year = 2022
  AND NOT EXISTS (SELECT 1 FROM active b WHERE b.customer_code = a.customer_code AND b.fiscal_year = 2023)
