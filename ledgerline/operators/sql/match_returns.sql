-- Returns are taken one after another; each takes what it can of the stock that earlier sales left.
WITH RECURSIVE cur AS (
  SELECT date, product_code, customer_code, sold_quantity, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM fact_sales_monthly
    WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
  ) WHERE rn = 1
), sold AS (
  SELECT *, CAST(sum(sold_quantity) OVER (PARTITION BY product_code, customer_code ORDER BY date) AS BIGINT) AS upto
  FROM cur WHERE sold_quantity > 0
), returned AS (
  SELECT r.date, r.product_code, r.customer_code, -r.sold_quantity AS units,
         row_number() OVER (PARTITION BY r.product_code, r.customer_code ORDER BY r.date) AS place,
         CAST(coalesce(sum(s.sold_quantity), 0) AS BIGINT) AS stock
  FROM cur r LEFT JOIN sold s ON s.product_code = r.product_code AND s.customer_code = r.customer_code AND s.date < r.date
  WHERE r.sold_quantity < 0
  GROUP BY r.date, r.product_code, r.customer_code, r.sold_quantity
), taken AS (
  SELECT *, CAST(0 AS BIGINT) AS since, least(units, stock) AS upto FROM returned WHERE place = 1
  UNION ALL
  SELECT r.*, t.upto, least(t.upto + r.units, r.stock)
  FROM taken t JOIN returned r
    ON r.product_code = t.product_code AND r.customer_code = t.customer_code AND r.place = t.place + 1
)
SELECT t.date, t.product_code, t.customer_code, t.units AS returned_units, t.upto - t.since AS matched_units,
       t.units - (t.upto - t.since) AS unmatched_units,
       CAST(round(coalesce(sum(
         (least(s.upto, t.upto) - greatest(s.upto - s.sold_quantity, t.since)) * p.gross_price), 0), 2) AS DECIMAL(28, 2)) AS credit_amount
FROM taken t
LEFT JOIN sold s ON s.product_code = t.product_code AND s.customer_code = t.customer_code
  AND s.upto > t.since AND s.upto - s.sold_quantity < t.upto
LEFT JOIN fact_gross_price p ON p.product_code = s.product_code AND p.fiscal_year = s.fiscal_year
GROUP BY t.date, t.product_code, t.customer_code, t.units, t.upto, t.since
