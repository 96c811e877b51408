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
, first AS (
  SELECT customer_code, min(fiscal_year) AS fy FROM active GROUP BY customer_code
)
SELECT f.fy AS fiscal_year, c.market, CAST(count(*) AS BIGINT) AS new_customers,
       CAST(sum(a.quantity) AS BIGINT) AS first_year_quantity
FROM first f JOIN active a ON a.customer_code = f.customer_code AND a.fiscal_year = f.fy
JOIN dim_customer c ON c.customer_code = f.customer_code
GROUP BY f.fy, c.market
