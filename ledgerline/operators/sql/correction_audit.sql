WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY date, product_code, customer_code ORDER BY loaded_at, sold_quantity DESC) AS first_rn,
            row_number() OVER (PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS last_rn,
            count(DISTINCT loaded_at) OVER (PARTITION BY date, product_code, customer_code) AS instants
  FROM fact_sales_monthly WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
)
SELECT f.date, f.product_code, f.customer_code, f.sold_quantity AS first_quantity, l.sold_quantity AS current_quantity,
       l.sold_quantity - f.sold_quantity AS change, timezone('UTC', f.loaded_at) AS first_loaded_at, timezone('UTC', l.loaded_at) AS last_loaded_at
FROM r f JOIN r l ON l.date = f.date AND l.product_code = f.product_code AND l.customer_code = f.customer_code
WHERE f.first_rn = 1 AND l.last_rn = 1 AND f.instants >= 2
