"""Runnable jobs: each report or load over a folder of the nine base tables, with default arguments.

Every function takes a SparkSession and the folder holding the tables
(``{root}/{table}.parquet``) and returns a DataFrame. Jobs that write tables
keep them under the session's shared folder (``spark.checkpoint.dir``) and
return the written table read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import accounts, approx, baskets, forecast, models, planning, quality, ranking, reach, recommend
from ledgerline.operators import returns, revenue, targets, trends
from ledgerline.operators.current import actuals_forecast
from ledgerline.functions.sql import register_fiscal_functions, register_report_functions
from ledgerline.plans import ingest, spreadsheets, warehouse
from ledgerline.plans.catalog import create_view
from ledgerline.plans.storage import job_dir, kept_table, publish_table, read_published
from ledgerline.sources.tables import StarTables
from ledgerline.streaming import sales_stream

DEFAULT_CUSTOMER = 7000000001
DEFAULT_CUSTOMERS = (7000000001, 7000000002, 7100000007)
DEFAULT_YEAR = 2023
DEFAULT_QUARTER = "Q4"
DEFAULT_FROM_YEAR = 2022
DEFAULT_TO_YEAR = 2023
DEFAULT_LATE_DAYS = 45
DEFAULT_CUTOFF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, root: str) -> StarTables:
    return StarTables.from_path(spark, root)


# Revenue


def run_customer_transactions(spark: SparkSession, root: str) -> DataFrame:
    return revenue.customer_transactions(_tables(spark, root), DEFAULT_CUSTOMER, DEFAULT_YEAR, DEFAULT_QUARTER)


def run_yearly_gross_sales(spark: SparkSession, root: str) -> DataFrame:
    return revenue.yearly_gross_sales(_tables(spark, root), DEFAULT_CUSTOMER)


def run_monthly_gross_sales(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_gross_sales(_tables(spark, root), DEFAULT_CUSTOMERS)


def run_gross_sales(spark: SparkSession, root: str) -> DataFrame:
    """Gross sales lines, published as the ``gross_sales`` view for SQL reports."""
    return create_view(revenue.gross_sales(_tables(spark, root)), "gross_sales")


def run_pre_invoice_sales(spark: SparkSession, root: str) -> DataFrame:
    return revenue.pre_invoice_sales(_tables(spark, root))


def run_net_invoice_sales(spark: SparkSession, root: str) -> DataFrame:
    return revenue.net_invoice_sales(_tables(spark, root))


def run_net_sales(spark: SparkSession, root: str) -> DataFrame:
    return revenue.net_sales(_tables(spark, root))


def run_gross_to_net_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return revenue.gross_to_net_waterfall(_tables(spark, root))


def run_fiscal_quarter_summary(spark: SparkSession, root: str) -> DataFrame:
    return revenue.fiscal_quarter_summary(_tables(spark, root))


def run_gross_margin_by_product(spark: SparkSession, root: str) -> DataFrame:
    return revenue.gross_margin_by_product(_tables(spark, root))


def run_freight_cost_by_market(spark: SparkSession, root: str) -> DataFrame:
    return revenue.freight_cost_by_market(_tables(spark, root))


def run_market_profitability(spark: SparkSession, root: str) -> DataFrame:
    return revenue.market_profitability(_tables(spark, root))


def run_top_markets_by_net_sales(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_markets_by_net_sales(_tables(spark, root), DEFAULT_YEAR, 5)


def run_top_customers_by_net_sales(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_customers_by_net_sales(_tables(spark, root), DEFAULT_YEAR, 5)


def run_net_sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return revenue.net_sales_by_channel(_tables(spark, root))


# Rankings and shares


def run_market_gross_sales(spark: SparkSession, root: str) -> DataFrame:
    return ranking.market_gross_sales(_tables(spark, root), DEFAULT_YEAR)


def run_top_markets_per_region(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_markets_per_region(_tables(spark, root), DEFAULT_YEAR, 2)


def run_product_quantities(spark: SparkSession, root: str) -> DataFrame:
    return ranking.product_quantities(_tables(spark, root), DEFAULT_YEAR)


def run_top_products_per_division(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_products_per_division(_tables(spark, root), DEFAULT_YEAR, 3)


def run_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_customers(_tables(spark, root), DEFAULT_YEAR, 3)


def run_top_products_by_gross_sales(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_products_by_gross_sales(_tables(spark, root), DEFAULT_YEAR, 5)


def run_market_share_in_region(spark: SparkSession, root: str) -> DataFrame:
    return ranking.market_share_in_region(_tables(spark, root))


def run_abc_product_classes(spark: SparkSession, root: str) -> DataFrame:
    return ranking.abc_product_classes(_tables(spark, root), DEFAULT_YEAR)


def run_sales_cube_by_region_division(spark: SparkSession, root: str) -> DataFrame:
    return ranking.sales_cube_by_region_division(_tables(spark, root), DEFAULT_YEAR)


def run_customer_product_mix(spark: SparkSession, root: str) -> DataFrame:
    return ranking.customer_product_mix(_tables(spark, root))


# Forecasts


def _stored_actuals(spark: SparkSession, root: str, t: StarTables) -> DataFrame:
    """Actuals beside forecasts from the table that all accuracy reports share; it is built anew once a feed has changed."""
    feeds = [t.fact_sales_monthly, t.fact_forecast_monthly]
    return kept_table(f"{job_dir(spark, 'actuals_forecast', root)}/table", feeds, lambda: actuals_forecast(*feeds), ["fiscal_year"])


def run_actuals_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Actuals beside forecasts, written as a table partitioned by fiscal year for the accuracy reports."""
    return _stored_actuals(spark, root, _tables(spark, root)).select(
        "date", "fiscal_year", "product_code", "customer_code", "sold_quantity", "forecast_quantity"
    )


def run_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return forecast.forecast_error(t, DEFAULT_YEAR, actuals=_stored_actuals(spark, root, t))


def run_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return forecast.forecast_accuracy(t, DEFAULT_YEAR, actuals=_stored_actuals(spark, root, t))


def run_forecast_accuracy_drop(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return forecast.forecast_accuracy_drop(t, DEFAULT_FROM_YEAR, DEFAULT_TO_YEAR, actuals=_stored_actuals(spark, root, t))


def run_forecast_accuracy_by_market(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return forecast.forecast_accuracy_by_market(t, actuals=_stored_actuals(spark, root, t))


def run_forecast_accuracy_by_division(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return forecast.forecast_accuracy_by_division(t, actuals=_stored_actuals(spark, root, t))


def run_forecast_accuracy_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return forecast.forecast_accuracy_by_month(t, actuals=_stored_actuals(spark, root, t))


def run_forecast_bias_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return forecast.forecast_bias_by_month(t, actuals=_stored_actuals(spark, root, t))


def run_sales_forecast_keys(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return forecast.sales_forecast_keys(t, actuals=_stored_actuals(spark, root, t))


def run_forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return forecast.forecast_coverage(t, actuals=_stored_actuals(spark, root, t))


def run_store_accuracy_reports(spark: SparkSession, root: str) -> DataFrame:
    """One stored accuracy report per fiscal year, with its totals; reports are rebuilt only once a source has changed."""
    t = _tables(spark, root)
    actuals, base = _stored_actuals(spark, root, t), job_dir(spark, "store_accuracy_reports", root)
    sources = [t.fact_sales_monthly, t.fact_forecast_monthly, t.dim_customer]
    known = actuals.join(t.dim_customer.select("customer_code"), "customer_code", "left_semi")
    years = kept_table(f"{base}/years", sources, lambda: known.select("fiscal_year").distinct())
    totals = []
    for year in sorted(r["fiscal_year"] for r in years.collect()):
        name = f"forecast_accuracy_report_{year}"
        report = kept_table(f"{base}/{name}", sources, lambda: forecast.forecast_accuracy(t, year, actuals=actuals))
        totals.append(forecast.report_totals(create_view(report, name), name, year))
    return reduce(DataFrame.unionByName, totals) if totals else spark.createDataFrame([], forecast.REPORT_TOTALS)


def run_forecast_value_added(spark: SparkSession, root: str) -> DataFrame:
    return planning.forecast_value_added(_tables(spark, root), DEFAULT_YEAR)


def run_safety_stock_by_product(spark: SparkSession, root: str) -> DataFrame:
    return planning.safety_stock_by_product(_tables(spark, root), DEFAULT_YEAR)


def run_allocate_sales_target(spark: SparkSession, root: str) -> DataFrame:
    return targets.allocate_sales_target(_tables(spark, root), DEFAULT_YEAR)


def run_match_returns(spark: SparkSession, root: str) -> DataFrame:
    return returns.match_returns(_tables(spark, root))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(_tables(spark, root), DEFAULT_YEAR)


def run_link_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.link_customer_accounts(_tables(spark, root))


def run_demand_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the latest fiscal year of the data from the years before it, beside the stored forecasts."""
    t = _tables(spark, root)
    return models.demand_forecast_model(t, models.latest_fiscal_year(t))


# Trends and customer life cycle


def run_yoy_gross_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.yoy_gross_sales_growth(_tables(spark, root))


def run_fiscal_ytd_gross_sales(spark: SparkSession, root: str) -> DataFrame:
    return trends.fiscal_ytd_gross_sales(_tables(spark, root))


def run_rolling_3_month_quantity(spark: SparkSession, root: str) -> DataFrame:
    return trends.rolling_3_month_quantity(_tables(spark, root))


def run_seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    return trends.seasonality_index(_tables(spark, root))


def run_price_change_by_product(spark: SparkSession, root: str) -> DataFrame:
    return trends.price_change_by_product(_tables(spark, root))


def run_price_volume_mix(spark: SparkSession, root: str) -> DataFrame:
    return trends.price_volume_mix(_tables(spark, root), DEFAULT_FROM_YEAR, DEFAULT_TO_YEAR)


def run_customer_churn(spark: SparkSession, root: str) -> DataFrame:
    return trends.customer_churn(_tables(spark, root), DEFAULT_YEAR)


def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return trends.cohort_retention(_tables(spark, root))


def run_new_customers_by_market(spark: SparkSession, root: str) -> DataFrame:
    return trends.new_customers_by_market(_tables(spark, root))


def run_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_segments(_tables(spark, root))


def run_price_elasticity_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return models.price_elasticity_by_segment(_tables(spark, root))


def run_recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every customer that it has never bought and is likeliest to take up."""
    return recommend.recommend_products(_tables(spark, root), 10)


# Approximate aggregates and samples


def run_approx_distinct_customers_per_product(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_per_product(_tables(spark, root))


def run_approx_quantity_percentiles_by_division(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_quantity_percentiles_by_division(_tables(spark, root))


def run_approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(_tables(spark, root), 0.001)


def run_stratified_sales_sample(spark: SparkSession, root: str) -> DataFrame:
    return approx.stratified_sales_sample(_tables(spark, root), 0.1)


def run_active_customers_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers in the 1, 3 and 12 months up to each month, from one stored summary per division and month."""
    path = f"{job_dir(spark, 'active_customers_any_period', root)}/sketches"
    return reach.active_customers_any_period(publish_table(reach.monthly_customer_sketches(_tables(spark, root)), path))


# Data quality


def run_validate_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw sales rows, written to the quarantine table and returned from it."""
    rejected = quality.validate_sales_rows(_tables(spark, root))
    return publish_table(rejected, f"{job_dir(spark, 'validate_sales_rows', root)}/quarantine")


def run_validate_lookup_tables(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_lookup_tables(_tables(spark, root))


def run_unpriced_sales(spark: SparkSession, root: str) -> DataFrame:
    return quality.unpriced_sales(_tables(spark, root))


def run_referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_integrity_report(_tables(spark, root))


def run_duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_report(_tables(spark, root))


def run_correction_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.correction_audit(_tables(spark, root))


def run_late_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_summary(_tables(spark, root), DEFAULT_LATE_DAYS)


def run_restate_closed_months(spark: SparkSession, root: str) -> DataFrame:
    return planning.restate_closed_months(_tables(spark, root), DEFAULT_LATE_DAYS)


# Exports


def run_export_sales_for_spreadsheets(spark: SparkSession, root: str) -> DataFrame:
    """Write all priced sales lines as CSV files and return their manifest."""
    path = f"{job_dir(spark, 'export_sales_for_spreadsheets', root)}/files"
    return spreadsheets.export_sales(spark, _tables(spark, root), path)


# Loads


def run_ingest_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "ingest_sales_monthly", root)
    return ingest.ingest_sales_monthly(spark, _tables(spark, root), f"{base}/table", f"{base}/quarantine")


def run_ingest_forecast_monthly(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "ingest_forecast_monthly", root)
    return ingest.ingest_forecast_monthly(spark, _tables(spark, root), f"{base}/table", f"{base}/quarantine")


def run_refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the clean and derived tables from the raw feeds and return the balance of their rows."""
    return warehouse.refresh_warehouse(spark, _tables(spark, root), job_dir(spark, "refresh_warehouse", root))


def run_load_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_dim_customer(spark, _tables(spark, root), f"{job_dir(spark, 'load_dim_customer', root)}/table")


def run_load_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_dim_product(spark, _tables(spark, root), f"{job_dir(spark, 'load_dim_product', root)}/table")


def run_upsert_sales_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Load the rows delivered before the cutoff, then merge those delivered from it on."""
    t = _tables(spark, root)
    base = job_dir(spark, "upsert_sales_corrections", root)
    cutoff = F.lit(DEFAULT_CUTOFF).cast("timestamp")
    before = t.replace(fact_sales_monthly=t.fact_sales_monthly.where(F.col("loaded_at") < cutoff))
    ingest.ingest_sales_monthly(spark, before, f"{base}/table", f"{base}/quarantine")
    batch = t.fact_sales_monthly.where(F.col("loaded_at") >= cutoff)
    return ingest.upsert_sales_corrections(
        spark, t, batch, f"{base}/table", f"{base}/batch_quarantine", batch_id=DEFAULT_CUTOFF.strftime("%Y%m%dT%H%M%S")
    )


def run_add_fiscal_columns(spark: SparkSession, root: str) -> DataFrame:
    return ingest.add_fiscal_columns(_tables(spark, root).fact_sales_monthly)


def run_build_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return ingest.build_date_dimension(
        spark, _tables(spark, root).fact_sales_monthly, f"{job_dir(spark, 'build_date_dimension', root)}/table"
    )


# SQL surface


def run_sql_fiscal_functions(spark: SparkSession, root: str) -> DataFrame:
    """Sales units and priced lines per fiscal year and quarter, written in SQL with the fiscal functions."""
    t = _tables(spark, root)
    register_fiscal_functions(spark)
    t.register_views()
    return spark.sql(
        """
        SELECT fiscal_year(s.date) AS fiscal_year,
               fiscal_quarter(s.date) AS fiscal_quarter,
               CAST(count(*) AS BIGINT) AS raw_rows,
               CAST(sum(s.sold_quantity) AS BIGINT) AS sold_quantity,
               CAST(count(p.gross_price) AS BIGINT) AS priced_rows
        FROM fact_sales_monthly s
        LEFT JOIN fact_gross_price p
          ON p.product_code = s.product_code AND p.fiscal_year = fiscal_year(s.date)
        WHERE fiscal_month(s.date) BETWEEN 1 AND 12
        GROUP BY fiscal_year(s.date), fiscal_quarter(s.date)
        """
    )


def run_sql_report_functions(spark: SparkSession, root: str) -> DataFrame:
    """Both report functions called from SQL: monthly gross sales of customers, and each division's top products."""
    register_report_functions(spark, _tables(spark, root))
    codes = ",".join(str(c) for c in DEFAULT_CUSTOMERS)
    monthly = spark.sql(f"SELECT 'monthly_gross_sales' AS report, * FROM monthly_gross_sales_of('{codes}')")
    top = spark.sql(f"SELECT 'top_products' AS report, * FROM top_products_per_division_of({DEFAULT_YEAR}, 3)")
    return monthly.unionByName(top, allowMissingColumns=True)


# Streams


def _feed_source(spark: SparkSession, root: str) -> dict[str, str | None]:
    """Where to stream the sales table from: the feed's folder, a pattern for its file names, and the delivery's name.

    A table written by Spark is a folder to which files are added. A table kept
    as a single file is streamed from its parent folder by its name; when the
    file is replaced, its time of change and length name a new delivery. The
    table's own file system is asked which of the two it is.
    """
    table = f"{root.rstrip('/')}/fact_sales_monthly.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    status = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path)
    if not status.isFile():
        return {"feed_path": table}
    delivery = f"{status.getModificationTime()}_{status.getLen()}"
    return {"feed_path": root, "file_pattern": "fact_sales_monthly.parquet", "delivery": delivery}


def run_stream_sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "stream_sales_ingest", root)
    paths = {"table_path": f"{base}/table", "quarantine_path": f"{base}/quarantine", "checkpoint_path": f"{base}/checkpoint"}
    sales_stream.stream_sales_ingest(spark, _tables(spark, root), **_feed_source(spark, root), **paths).awaitTermination()
    return ingest.current_rows(spark, paths["table_path"], ingest.CLEAN_SALES_SCHEMA)


def run_stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "stream_late_arrivals", root)
    paths = {"alerts_path": f"{base}/alerts", "checkpoint_path": f"{base}/checkpoint"}
    query = sales_stream.stream_late_arrivals(spark, **_feed_source(spark, root), **paths, late_after_days=DEFAULT_LATE_DAYS)
    query.awaitTermination()
    return read_published(spark, paths["alerts_path"], sales_stream.LATE_ROW_SCHEMA)


def run_stream_monthly_gross_sales(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "stream_monthly_gross_sales", root)
    paths = {"versions_path": f"{base}/versions", "totals_path": f"{base}/totals", "checkpoint_path": f"{base}/checkpoint"}
    prices = _tables(spark, root).fact_gross_price
    sales_stream.stream_monthly_gross_sales(spark, prices, **_feed_source(spark, root), **paths).awaitTermination()
    return sales_stream.read_monthly_gross_sales(spark, paths["totals_path"])


def run_stream_sales_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each sales figure with the time it was in force, from the feed as streamed so far."""
    base = job_dir(spark, "stream_sales_history", root)
    paths = {"versions_path": f"{base}/versions", "checkpoint_path": f"{base}/checkpoint"}
    sales_stream.stream_sales_history(spark, **_feed_source(spark, root), **paths).awaitTermination()
    sales_stream.compact_history(spark, paths["versions_path"])
    return sales_stream.sales_history(spark, paths["versions_path"])
