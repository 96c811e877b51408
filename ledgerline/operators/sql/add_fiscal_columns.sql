SELECT date, product_code, customer_code, sold_quantity, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, timezone('UTC', loaded_at) AS loaded_at,
       'Q' || CAST(quarter(date + INTERVAL 4 MONTH) AS VARCHAR) AS fiscal_quarter
FROM fact_sales_monthly
