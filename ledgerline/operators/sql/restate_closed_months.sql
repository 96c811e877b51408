WITH raw AS (
  SELECT *, loaded_at <= date + INTERVAL 1 MONTH + INTERVAL 45 DAY AS in_time
  FROM fact_sales_monthly
  WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
), today AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) = 1
), closing AS (
  SELECT * FROM raw WHERE in_time
  QUALIFY row_number() OVER (PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) = 1
), amounts AS (
  SELECT t.date, round(t.sold_quantity * p.gross_price, 2) AS now, round(c.sold_quantity * p.gross_price, 2) AS closed
  FROM today t
  JOIN fact_gross_price p ON p.product_code = t.product_code AND p.fiscal_year = year(t.date + INTERVAL 4 MONTH)
  LEFT JOIN closing c ON c.date = t.date AND c.product_code = t.product_code AND c.customer_code = t.customer_code
)
SELECT date,
       CAST(coalesce(sum(closed), 0) AS DECIMAL(28,2)) AS closed_amount,
       CAST(coalesce(sum(now) FILTER (closed IS NULL), 0) AS DECIMAL(28,2)) AS late_amount,
       CAST(coalesce(sum(now - closed), 0) AS DECIMAL(28,2)) AS corrected_amount,
       CAST(sum(now) AS DECIMAL(28,2)) AS current_amount
FROM amounts GROUP BY date
