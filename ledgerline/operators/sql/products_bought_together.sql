WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
      AND date >= DATE '2022-09-01' AND date < DATE '2023-09-01'
  ) WHERE rn = 1 AND sold_quantity > 0
), items AS (
  SELECT DISTINCT date, customer_code, product
  FROM cur JOIN dim_product USING (product_code) SEMI JOIN dim_customer USING (customer_code)
), total AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT date, customer_code FROM items)
), counts AS (
  SELECT product, count(*) AS baskets FROM items GROUP BY product
), pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets_together
  FROM items a JOIN items b ON a.date = b.date AND a.customer_code = b.customer_code AND a.product < b.product
  GROUP BY ALL
)
SELECT product_a, product_b, a.baskets AS baskets_a, b.baskets AS baskets_b, baskets_together,
       CAST(baskets_together AS DOUBLE) * n / (CAST(a.baskets AS DOUBLE) * b.baskets) AS lift
FROM pairs JOIN counts a ON a.product = product_a JOIN counts b ON b.product = product_b, total
WHERE baskets_together * 1000 >= n
