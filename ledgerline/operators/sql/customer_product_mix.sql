WITH cur AS (
  SELECT date, product_code, customer_code, sold_quantity, loaded_at, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
),
lines AS (
  SELECT s.*, c.customer, c.market, c.region, p.product, p.variant, p.division,
         g.gross_price, CAST(round(CAST(s.sold_quantity AS DECIMAL(20,0)) * g.gross_price, 2) AS DECIMAL(18,2)) AS gross_price_total
  FROM cur s
  JOIN dim_product p ON p.product_code = s.product_code
  JOIN dim_customer c ON c.customer_code = s.customer_code
  JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
)
, per AS (
  SELECT customer_code, fiscal_year, division, CAST(sum(gross_price_total) AS DECIMAL(28,2)) AS gross_sales_amount
  FROM lines GROUP BY customer_code, fiscal_year, division
)
SELECT customer_code, fiscal_year, division, gross_sales_amount,
       CASE WHEN sum(gross_sales_amount) OVER (PARTITION BY customer_code, fiscal_year) = 0 THEN NULL
            ELSE CAST(gross_sales_amount AS DOUBLE) / CAST(sum(gross_sales_amount) OVER (PARTITION BY customer_code, fiscal_year) AS DOUBLE)
       END AS share_of_customer
FROM per
