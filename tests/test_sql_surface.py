"""SQL temporary functions return what the DataFrame functions and reports return."""

from conftest import data_dir
from ledgerline.functions.fiscal import fiscal_month, fiscal_quarter, fiscal_year
from ledgerline.functions.sql import register_fiscal_functions
from ledgerline.sources.tables import StarTables


def test_fiscal_functions_in_select_where_join_and_group(spark):
    t = StarTables.from_path(spark, data_dir("sf0.001"))
    register_fiscal_functions(spark)
    t.register_views()
    via_sql = spark.sql(
        """
        SELECT fiscal_year(s.date) AS y, fiscal_quarter(s.date) AS q, count(*) AS n, count(p.gross_price) AS priced
        FROM fact_sales_monthly s
        LEFT JOIN fact_gross_price p ON p.product_code = s.product_code AND p.fiscal_year = fiscal_year(s.date)
        WHERE fiscal_month(s.date) <= 12
        GROUP BY fiscal_year(s.date), fiscal_quarter(s.date)
        """
    ).collect()
    sales = t.fact_sales_monthly.select(
        "date", "product_code", fiscal_year("date").alias("y"), fiscal_quarter("date").alias("q"), fiscal_month("date").alias("m")
    )
    prices = t.fact_gross_price.withColumnRenamed("fiscal_year", "y")
    via_df = (
        sales.join(prices, ["product_code", "y"], "left")
        .where("m <= 12")
        .groupBy("y", "q")
        .agg({"*": "count", "gross_price": "count"})
        .collect()
    )
    assert sorted(tuple(r) for r in via_sql) == sorted((r.y, r.q, r["count(1)"], r["count(gross_price)"]) for r in via_df)
