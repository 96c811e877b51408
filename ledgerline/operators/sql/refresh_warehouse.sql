WITH sales_raw AS (
  SELECT s.date, upper(trim(s.product_code)) AS product_code, s.customer_code, s.sold_quantity,
         s.product_code IS NOT NULL AND s.customer_code IS NOT NULL AND s.sold_quantity IS NOT NULL
         AND upper(trim(s.product_code)) IN (SELECT product_code FROM dim_product)
         AND s.customer_code IN (SELECT customer_code FROM dim_customer) AS valid
  FROM fact_sales_monthly s
), forecast_raw AS (
  SELECT f.date, upper(trim(f.product_code)) AS product_code, f.customer_code,
         f.forecast_quantity IS NOT NULL
         AND upper(trim(f.product_code)) IN (SELECT product_code FROM dim_product)
         AND f.customer_code IN (SELECT customer_code FROM dim_customer) AS valid
  FROM fact_forecast_monthly f
),
s AS (SELECT DISTINCT date, product_code, customer_code, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year FROM sales_raw WHERE valid),
f AS (SELECT DISTINCT date, product_code, customer_code FROM forecast_raw WHERE valid),
either AS (SELECT date, product_code, customer_code FROM s UNION SELECT * FROM f),
net AS (
  SELECT s.* FROM s
  SEMI JOIN fact_gross_price p ON p.product_code = s.product_code AND p.fiscal_year = s.fiscal_year
  SEMI JOIN fact_pre_invoice_deductions d ON d.customer_code = s.customer_code AND d.fiscal_year = s.fiscal_year
  SEMI JOIN fact_post_invoice_deductions q ON q.customer_code = s.customer_code AND q.product_code = s.product_code AND q.date = s.date
),
n AS (
  SELECT (SELECT count(*) FROM sales_raw) AS sr, (SELECT count(*) FROM sales_raw WHERE valid) AS sv, (SELECT count(*) FROM s) AS sw,
         (SELECT count(*) FROM forecast_raw) AS fr, (SELECT count(*) FROM forecast_raw WHERE valid) AS fv, (SELECT count(*) FROM f) AS fw,
         (SELECT count(*) FROM either) AS ew, (SELECT count(*) FROM net) AS nw
)
SELECT 'sales' AS table_name, sr AS rows_read, sr - sv AS rows_dropped, sv - sw AS rows_merged, sw AS rows_written FROM n
UNION ALL SELECT 'forecast', fr, fr - fv, fv - fw, fw FROM n
UNION ALL SELECT 'actuals_forecast', sw + fw, 0, sw + fw - ew, ew FROM n
UNION ALL SELECT 'net_sales', sw, sw - nw, 0, nw FROM n
