SELECT customer_code, trim(regexp_replace(customer, '\s+', ' ', 'g')) AS customer, platform, channel, market, sub_zone, region
FROM dim_customer
