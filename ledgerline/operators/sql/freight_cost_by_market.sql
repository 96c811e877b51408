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
),
net_lines AS (
  SELECT l.*, post.discounts_pct, post.other_deductions_pct,
         CAST(round(l.gross_price_total * (1 - coalesce(pre.pre_invoice_discount_pct, 0)), 2) AS DECIMAL(18,2)) AS net_invoice
  FROM lines l
  LEFT JOIN fact_pre_invoice_deductions pre ON pre.customer_code = l.customer_code AND pre.fiscal_year = l.fiscal_year
  LEFT JOIN fact_post_invoice_deductions post
    ON post.customer_code = l.customer_code AND post.product_code = l.product_code AND post.date = l.date
), net_lines2 AS (
  SELECT *, CAST(round(net_invoice * (1 - coalesce(discounts_pct, 0) - coalesce(other_deductions_pct, 0)), 2)
                 AS DECIMAL(18,2)) AS net
  FROM net_lines
)
, per AS (
  SELECT market, fiscal_year, CAST(sum(net) AS DECIMAL(28,2)) AS net_sales FROM net_lines2 GROUP BY market, fiscal_year
), fr AS (
  SELECT per.*, CAST(round(per.net_sales * f.freight_pct, 2) AS DECIMAL(28,2)) AS freight_cost,
         CAST(round(per.net_sales * f.other_cost_pct, 2) AS DECIMAL(28,2)) AS other_cost
  FROM per LEFT JOIN fact_freight_cost f ON f.market = per.market AND f.fiscal_year = per.fiscal_year
)
SELECT *, CAST(freight_cost + other_cost AS DECIMAL(28,2)) AS total_cost,
       CAST(freight_cost + other_cost AS DOUBLE) / nullif(CAST(net_sales AS DOUBLE), 0) AS cost_share
FROM fr
