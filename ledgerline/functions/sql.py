"""Fiscal calendar and reports callable from Spark SQL.

The functions are SQL-bodied temporary functions, so Spark inlines their
expressions into the calling query: they optimize and generate code like any
built-in, with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerline.functions.fiscal import FISCAL_START_MONTH, _shift


def register_fiscal_functions(spark: SparkSession, start_month: int = FISCAL_START_MONTH) -> None:
    """Define ``fiscal_year(d)``, ``fiscal_quarter(d)`` and ``fiscal_month(d)`` for this session."""
    shift = _shift(start_month)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION fiscal_year(d DATE) RETURNS INT "
        f"RETURN CAST(year(add_months(d, {shift})) AS INT)"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION fiscal_quarter(d DATE) RETURNS STRING "
        f"RETURN concat('Q', CAST(quarter(add_months(d, {shift})) AS STRING))"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION fiscal_month(d DATE) RETURNS INT "
        f"RETURN CAST(month(add_months(d, {shift})) AS INT)"
    )


# The range in front of the membership test reaches the Parquet scan; the test itself can't.
MONTHLY_GROSS_SALES_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION monthly_gross_sales_of(customer_codes STRING)
RETURNS TABLE (date DATE, customer_code BIGINT, monthly_gross_sales_amount DECIMAL(28,2))
RETURN
  SELECT date, customer_code, CAST(sum(gross_price_total) AS DECIMAL(28,2)) AS monthly_gross_sales_amount
  FROM priced_current_sales
  WHERE customer_code BETWEEN array_min(transform(split(customer_codes, ','), c -> try_cast(c AS BIGINT)))
                          AND array_max(transform(split(customer_codes, ','), c -> try_cast(c AS BIGINT)))
    AND find_in_set(CAST(customer_code AS STRING), customer_codes) > 0
  GROUP BY date, customer_code
"""

TOP_PRODUCTS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION top_products_per_division_of(year INT, n INT)
RETURNS TABLE (division STRING, product_name STRING, total_quantity BIGINT, dense_rnk INT)
RETURN
  SELECT division, product_name, total_quantity, dense_rnk
  FROM ranked_product_quantities
  WHERE fiscal_year = year AND dense_rnk <= n
"""


def register_report_functions(spark: SparkSession, t, start_month: int = FISCAL_START_MONTH) -> None:
    """Publish the base tables and the operators' results as views, and define the report table functions.

    ``monthly_gross_sales_of('c1,c2,...')`` and ``top_products_per_division_of(year, n)``
    return the same rows as the DataFrame reports of the same name.
    """
    from ledgerline.operators.current import current_sales, priced_sales
    from ledgerline.operators.ranking import ranked_product_quantities

    t.register_views()
    current = current_sales(t.fact_sales_monthly, start_month=start_month)
    current.createOrReplaceTempView("current_sales")
    priced_sales(current, t.fact_gross_price).createOrReplaceTempView("priced_current_sales")
    ranked_product_quantities(t, start_month).createOrReplaceTempView("ranked_product_quantities")
    spark.sql(MONTHLY_GROSS_SALES_FUNCTION)
    spark.sql(TOP_PRODUCTS_FUNCTION)
