WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, loaded_at, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
),
pq AS (
  SELECT p.division, p.product AS product_name, CAST(sum(s.sold_quantity) AS BIGINT) AS total_quantity
  FROM cur s JOIN dim_product p ON p.product_code = s.product_code
  WHERE s.fiscal_year = 2023 GROUP BY p.division, p.product
)
SELECT division, product_name, total_quantity FROM pq
