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
pre AS (
  SELECT l.*, d.pre_invoice_discount_pct AS pre_invoice_discnt_pct
  FROM lines l JOIN fact_pre_invoice_deductions d ON d.customer_code = l.customer_code AND d.fiscal_year = l.fiscal_year
)
, nis AS (
  SELECT *, CAST(round(gross_price_total * (1 - pre_invoice_discnt_pct), 2) AS DECIMAL(18,2)) AS net_invoice_sales FROM pre
), post AS (
  SELECT n.*, CAST(d.discounts_pct + coalesce(d.other_deductions_pct, 0) AS DECIMAL(6,4)) AS post_invoice_discount_pct
  FROM nis n JOIN fact_post_invoice_deductions d
    ON d.customer_code = n.customer_code AND d.product_code = n.product_code AND d.date = n.date
)
SELECT date, fiscal_year, customer_code, customer, market, product_code, product, variant, sold_quantity,
       gross_price AS gross_price_per_item, gross_price_total, pre_invoice_discnt_pct, net_invoice_sales, post_invoice_discount_pct,
       CAST(round(net_invoice_sales * (1 - post_invoice_discount_pct), 2) AS DECIMAL(18,2)) AS net_sales
FROM post
