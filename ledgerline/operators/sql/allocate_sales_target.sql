WITH base AS (
  SELECT date, product_code, customer_code, market, sold_quantity AS units
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
      AND date >= DATE '2022-09-01' AND date < DATE '2023-09-01'
  ) JOIN dim_customer USING (customer_code) SEMI JOIN dim_product USING (product_code)
  WHERE rn = 1 AND sold_quantity > 0
), company AS (
  SELECT sum(units) AS whole, (sum(units) * 22 + 10) // 20 AS target FROM base
), m0 AS (
  SELECT market, sum(units) AS units, any_value(whole) AS whole, any_value(target) AS goal FROM base, company GROUP BY market
), m AS (
  SELECT market, units, goal * units // whole + CAST(row_number() OVER (ORDER BY goal * units % whole DESC, market)
         <= goal - sum(goal * units // whole) OVER () AS INTEGER) AS target
  FROM m0
), c0 AS (
  SELECT market, customer_code, sum(b.units) AS units, any_value(m.units) AS whole, any_value(m.target) AS goal
  FROM base b JOIN m USING (market) GROUP BY ALL
), c AS (
  SELECT customer_code, units, goal * units // whole + CAST(row_number() OVER (
           PARTITION BY market ORDER BY goal * units % whole DESC, customer_code)
         <= goal - sum(goal * units // whole) OVER (PARTITION BY market) AS INTEGER) AS target
  FROM c0
), p0 AS (
  SELECT customer_code, product_code, sum(b.units) AS units, any_value(c.units) AS whole, any_value(c.target) AS goal
  FROM base b JOIN c USING (customer_code) GROUP BY ALL
), p AS (
  SELECT customer_code, product_code, units, goal * units // whole + CAST(row_number() OVER (
           PARTITION BY customer_code ORDER BY goal * units % whole DESC, product_code)
         <= goal - sum(goal * units // whole) OVER (PARTITION BY customer_code) AS INTEGER) AS target
  FROM p0
), d0 AS (
  SELECT b.*, p.units AS whole, p.target AS goal FROM base b JOIN p USING (customer_code, product_code)
)
SELECT CAST(date + INTERVAL 12 MONTH AS DATE) AS date, product_code, customer_code, market, units AS base_quantity,
       CAST(goal * units // whole + CAST(row_number() OVER (
              PARTITION BY customer_code, product_code ORDER BY goal * units % whole DESC, date)
            <= goal - sum(goal * units // whole) OVER (PARTITION BY customer_code, product_code) AS INTEGER) AS BIGINT) AS target_quantity
FROM d0
