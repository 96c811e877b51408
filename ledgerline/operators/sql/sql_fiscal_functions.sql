SELECT CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       'Q' || CAST(quarter(s.date + INTERVAL 4 MONTH) AS VARCHAR) AS fiscal_quarter,
       CAST(count(*) AS BIGINT) AS raw_rows, CAST(sum(s.sold_quantity) AS BIGINT) AS sold_quantity,
       CAST(count(p.gross_price) AS BIGINT) AS priced_rows
FROM fact_sales_monthly s
LEFT JOIN fact_gross_price p ON p.product_code = s.product_code AND p.fiscal_year = CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER)
GROUP BY 1, 2
