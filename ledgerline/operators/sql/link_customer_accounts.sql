WITH plain AS (
  SELECT customer_code, market, lower(trim(regexp_replace(customer, '\s+', ' ', 'g'))) AS name FROM dim_customer
), chains AS (
  SELECT a.name, arg_min(b.name, length(b.name)) AS chain_name
  FROM (SELECT DISTINCT name FROM plain) a
  JOIN (SELECT DISTINCT name FROM plain) b ON a.name = b.name OR starts_with(a.name, b.name || ' ')
  GROUP BY a.name
), linked AS (
  SELECT customer_code, market, chain_name FROM plain JOIN chains USING (name)
), sizes AS (
  SELECT chain_name, count(DISTINCT customer_code) AS accounts, count(DISTINCT market) AS markets FROM linked GROUP BY chain_name
)
SELECT customer_code, chain_name, accounts, markets FROM linked JOIN sizes USING (chain_name)
