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
, first AS (SELECT customer_code, min(fiscal_year) AS cohort_year FROM active GROUP BY customer_code),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM first GROUP BY cohort_year),
years AS (SELECT DISTINCT fiscal_year FROM active),
grid AS (SELECT s.cohort_year, y.fiscal_year, s.cohort_size FROM sizes s JOIN years y ON y.fiscal_year >= s.cohort_year
         WHERE y.fiscal_year <= (SELECT max(fiscal_year) FROM active)),
counts AS (SELECT f.cohort_year, a.fiscal_year, count(*) AS n FROM active a JOIN first f USING (customer_code)
           GROUP BY f.cohort_year, a.fiscal_year)
SELECT g.cohort_year, g.fiscal_year, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(c.n, 0) AS BIGINT) AS active_customers,
       CAST(coalesce(c.n, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN counts c ON c.cohort_year = g.cohort_year AND c.fiscal_year = g.fiscal_year
