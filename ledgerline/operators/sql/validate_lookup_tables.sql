SELECT 'fact_gross_price' AS table_name, 'duplicate_key' AS rule, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_code, fiscal_year FROM fact_gross_price)) AS BIGINT) AS violations FROM fact_gross_price
UNION ALL SELECT 'fact_gross_price', 'null_value', CAST(count(*) FILTER (WHERE product_code IS NULL OR fiscal_year IS NULL OR gross_price IS NULL) AS BIGINT) FROM fact_gross_price
UNION ALL SELECT 'fact_gross_price', 'out_of_range', CAST(count(*) FILTER (WHERE coalesce(gross_price <= 0, false)) AS BIGINT) FROM fact_gross_price
UNION ALL SELECT 'fact_gross_price', 'unknown_code', CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = t.product_code)) AS BIGINT) FROM fact_gross_price t
UNION ALL SELECT 'fact_manufacturing_cost' AS table_name, 'duplicate_key' AS rule, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_code, cost_year FROM fact_manufacturing_cost)) AS BIGINT) AS violations FROM fact_manufacturing_cost
UNION ALL SELECT 'fact_manufacturing_cost', 'null_value', CAST(count(*) FILTER (WHERE product_code IS NULL OR cost_year IS NULL OR manufacturing_cost IS NULL) AS BIGINT) FROM fact_manufacturing_cost
UNION ALL SELECT 'fact_manufacturing_cost', 'out_of_range', CAST(count(*) FILTER (WHERE coalesce(manufacturing_cost <= 0, false)) AS BIGINT) FROM fact_manufacturing_cost
UNION ALL SELECT 'fact_manufacturing_cost', 'unknown_code', CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = t.product_code)) AS BIGINT) FROM fact_manufacturing_cost t
UNION ALL SELECT 'fact_pre_invoice_deductions' AS table_name, 'duplicate_key' AS rule, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_code, fiscal_year FROM fact_pre_invoice_deductions)) AS BIGINT) AS violations FROM fact_pre_invoice_deductions
UNION ALL SELECT 'fact_pre_invoice_deductions', 'null_value', CAST(count(*) FILTER (WHERE customer_code IS NULL OR fiscal_year IS NULL OR pre_invoice_discount_pct IS NULL) AS BIGINT) FROM fact_pre_invoice_deductions
UNION ALL SELECT 'fact_pre_invoice_deductions', 'out_of_range', CAST(count(*) FILTER (WHERE coalesce(pre_invoice_discount_pct < 0 OR pre_invoice_discount_pct > 1, false)) AS BIGINT) FROM fact_pre_invoice_deductions
UNION ALL SELECT 'fact_pre_invoice_deductions', 'unknown_code', CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = t.customer_code)) AS BIGINT) FROM fact_pre_invoice_deductions t
UNION ALL SELECT 'fact_post_invoice_deductions' AS table_name, 'duplicate_key' AS rule, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_code, product_code, date FROM fact_post_invoice_deductions)) AS BIGINT) AS violations FROM fact_post_invoice_deductions
UNION ALL SELECT 'fact_post_invoice_deductions', 'null_value', CAST(count(*) FILTER (WHERE customer_code IS NULL OR product_code IS NULL OR date IS NULL OR discounts_pct IS NULL OR other_deductions_pct IS NULL) AS BIGINT) FROM fact_post_invoice_deductions
UNION ALL SELECT 'fact_post_invoice_deductions', 'out_of_range', CAST(count(*) FILTER (WHERE coalesce(discounts_pct < 0 OR discounts_pct > 1 OR other_deductions_pct < 0 OR other_deductions_pct > 1, false)) AS BIGINT) FROM fact_post_invoice_deductions
UNION ALL SELECT 'fact_post_invoice_deductions', 'unknown_code', CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = t.product_code) OR NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = t.customer_code)) AS BIGINT) FROM fact_post_invoice_deductions t
UNION ALL SELECT 'fact_freight_cost' AS table_name, 'duplicate_key' AS rule, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT market, fiscal_year FROM fact_freight_cost)) AS BIGINT) AS violations FROM fact_freight_cost
UNION ALL SELECT 'fact_freight_cost', 'null_value', CAST(count(*) FILTER (WHERE market IS NULL OR fiscal_year IS NULL OR freight_pct IS NULL OR other_cost_pct IS NULL) AS BIGINT) FROM fact_freight_cost
UNION ALL SELECT 'fact_freight_cost', 'out_of_range', CAST(count(*) FILTER (WHERE coalesce(freight_pct < 0 OR freight_pct > 1 OR other_cost_pct < 0 OR other_cost_pct > 1, false)) AS BIGINT) FROM fact_freight_cost
UNION ALL SELECT 'fact_freight_cost', 'unknown_code', CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.market = t.market)) AS BIGINT) FROM fact_freight_cost t
