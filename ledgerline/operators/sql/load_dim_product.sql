SELECT upper(regexp_replace(product_code, '^\s+|\s+$', '', 'g')) AS product_code, division, segment, category, trim(regexp_replace(product, '\s+', ' ', 'g')) AS product, variant
FROM dim_product
