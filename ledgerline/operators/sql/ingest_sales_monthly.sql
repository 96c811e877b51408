WITH checked AS (
  SELECT r.*,
    CASE WHEN r.product_code IS NULL THEN 'null_product'
         WHEN r.customer_code IS NULL THEN 'null_customer'
         WHEN r.sold_quantity IS NULL THEN 'null_quantity'
         WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_code = upper(regexp_replace(r.product_code, '^\s+|\s+$', '', 'g'))) THEN 'unknown_product'
         WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_code = r.customer_code) THEN 'unknown_customer'
    END AS reason
  FROM fact_sales_monthly r
)
SELECT date, product_code, customer_code, sold_quantity, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, timezone('UTC', loaded_at) AS loaded_at
FROM (
  SELECT date, upper(regexp_replace(product_code, '^\s+|\s+$', '', 'g')) AS product_code, customer_code, sold_quantity, loaded_at,
         row_number() OVER (PARTITION BY date, upper(regexp_replace(product_code, '^\s+|\s+$', '', 'g')), customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
  FROM checked WHERE reason IS NULL
) WHERE rn = 1
