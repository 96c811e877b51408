WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, loaded_at, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
)
, q AS (
  SELECT product_code, sum(CASE WHEN fiscal_year = 2022 THEN sold_quantity END) AS q_a,
         sum(CASE WHEN fiscal_year = 2023 THEN sold_quantity END) AS q_b
  FROM cur GROUP BY product_code
), base AS (
  SELECT a.product_code, CAST(coalesce(q.q_a, 0) AS BIGINT) AS q_a, CAST(coalesce(q.q_b, 0) AS BIGINT) AS q_b,
         a.gross_price AS p_a, b.gross_price AS p_b
  FROM fact_gross_price a JOIN fact_gross_price b ON b.product_code = a.product_code AND a.fiscal_year = 2022 AND b.fiscal_year = 2023
  LEFT JOIN q ON q.product_code = a.product_code
)
SELECT product_code, q_a, q_b, p_a, p_b,
       CAST(CAST(q_a AS DECIMAL(20,0)) * p_a AS DECIMAL(38,4)) AS revenue_a,
       CAST(CAST(q_b AS DECIMAL(20,0)) * p_b AS DECIMAL(38,4)) AS revenue_b,
       CAST(CAST(q_b - q_a AS DECIMAL(20,0)) * p_a AS DECIMAL(38,4)) AS volume_effect,
       CAST((p_b - p_a) * CAST(q_b AS DECIMAL(20,0)) AS DECIMAL(38,4)) AS price_effect
FROM base
