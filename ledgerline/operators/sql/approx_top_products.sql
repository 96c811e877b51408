WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, loaded_at, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
)
, p AS (SELECT fiscal_year, product_code, sum(sold_quantity) AS q FROM cur GROUP BY fiscal_year, product_code),
t AS (SELECT fiscal_year, sum(q) AS total FROM p GROUP BY fiscal_year)
SELECT p.fiscal_year, p.product_code, CAST(p.q AS DOUBLE) AS estimated_quantity
FROM p JOIN t USING (fiscal_year) WHERE t.total <> 0 AND CAST(p.q AS DOUBLE) / CAST(t.total AS DOUBLE) >= 0.001
