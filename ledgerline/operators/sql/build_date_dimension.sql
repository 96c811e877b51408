SELECT CAST(d AS DATE) AS date, CAST(year(d + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       'Q' || CAST(quarter(d + INTERVAL 4 MONTH) AS VARCHAR) AS fiscal_quarter,
       CAST(month(d + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_month
FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(date)) AS DATE), CAST(date_trunc('month', max(date)) AS DATE), INTERVAL 1 MONTH)) AS d
      FROM fact_sales_monthly)
