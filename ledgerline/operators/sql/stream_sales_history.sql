WITH known AS (
  SELECT date, product_code, customer_code, loaded_at, max(sold_quantity) AS sold_quantity
  FROM fact_sales_monthly
  WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  GROUP BY ALL
), steps AS (
  SELECT * FROM known
  QUALIFY lag(sold_quantity) OVER (PARTITION BY date, product_code, customer_code ORDER BY loaded_at) IS DISTINCT FROM sold_quantity
)
SELECT date, product_code, customer_code, sold_quantity, CAST(loaded_at AS TIMESTAMP) AS valid_from,
       CAST(lead(loaded_at) OVER (PARTITION BY date, product_code, customer_code ORDER BY loaded_at) AS TIMESTAMP) AS valid_to
FROM steps
