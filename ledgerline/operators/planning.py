"""Reports for planners: restated months, safety stock and what forecasting adds over repeating last year."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.fiscal import FISCAL_START_MONTH, fiscal_year, in_fiscal_period
from ledgerline.functions.money import line_total, ratio_percent, sum_amount
from ledgerline.operators.current import SALES_KEY, current_forecasts, current_sales, tasks_for
from ledgerline.operators.quality import MICROS_PER_DAY, lag_micros
from ledgerline.sources.tables import StarTables

SAFETY_MONTHS = 24


def restate_closed_months(t: StarTables, close_after_days: int = 45, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Each month's gross sales as known at its closing and today, the difference split into late sales and corrections.

    A month closes ``close_after_days`` after its end. One aggregate over the
    raw rows keeps two versions of each key, the latest one and the latest one
    loaded by the closing. Keys without a list price drop out.
    """
    version = F.struct("loaded_at", "sold_quantity")
    by_closing = lag_micros() <= F.lit(close_after_days * MICROS_PER_DAY)
    versions = (
        t.fact_sales_monthly.dropna(subset=["product_code", "customer_code", "sold_quantity"])
        .groupBy(*SALES_KEY)
        .agg(F.max(version).alias("_now"), F.max(F.when(by_closing, version)).alias("_closed"))
        .withColumn("fiscal_year", fiscal_year("date", start_month))
    )
    priced = versions.join(t.fact_gross_price.select("product_code", "fiscal_year", "gross_price"), ["product_code", "fiscal_year"])
    amounts = priced.select(
        "date",
        line_total("_now.sold_quantity", "gross_price").alias("now"),
        line_total("_closed.sold_quantity", "gross_price").alias("closed"),
    )
    known, zero = F.col("closed").isNotNull(), F.lit(0)
    return amounts.groupBy("date").agg(
        sum_amount(F.coalesce("closed", zero)).alias("closed_amount"),
        sum_amount(F.when(known, zero).otherwise(F.col("now"))).alias("late_amount"),
        sum_amount(F.when(known, F.col("now") - F.col("closed")).otherwise(zero)).alias("corrected_amount"),
        sum_amount("now").alias("current_amount"),
    )


def safety_stock_by_product(
    t: StarTables, year: int, service_level: float = 0.95, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Units of each product that cover sales above forecast in a share ``service_level`` of months.

    The months are the 24 of ``year`` and the year before; a month without
    sales and forecasts has no shortfall. safety_stock is the smallest whole
    number that enough of them do not exceed, and short_months counts those
    with any shortfall. Products need a sale or a forecast in these months.
    """
    where = in_fiscal_period("date", year - 1, start_month=start_month) | in_fiscal_period("date", year, start_month=start_month)
    sold = current_sales(t.fact_sales_monthly, where=where).select("product_code", "date", F.col("sold_quantity").alias("short"))
    forecast = current_forecasts(t.fact_forecast_monthly, where=where).select(
        "product_code", "date", (-F.col("forecast_quantity")).alias("short")
    )
    months = sold.unionByName(forecast).groupBy("product_code", "date").agg(F.sum("short").alias("short"))
    may_exceed = SAFETY_MONTHS - math.ceil(Fraction(str(service_level)) * SAFETY_MONTHS)
    # at most 24 numbers a product
    shortfalls = F.sort_array(F.collect_list(F.when(F.col("short") > 0, F.col("short"))), asc=False)
    products = months.groupBy("product_code").agg(shortfalls.alias("_short"))
    return products.join(t.dim_product.select("product_code"), "product_code", "left_semi").select(
        "product_code",
        F.size("_short").cast("long").alias("short_months"),
        F.coalesce(F.get("_short", F.lit(may_exceed)), F.lit(0)).cast("long").alias("safety_stock"),
    )


def forecast_value_added(t: StarTables, year: int, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Per customer, by how many units the stored forecasts of ``year`` were nearer to sales than last year's sales.

    Sales of the year before are moved on by twelve months, so that one union
    and one aggregate bring a month's sales, forecast and repetition together.
    """
    this_year = in_fiscal_period("date", year, start_month=start_month)
    where = this_year | in_fiscal_period("date", year - 1, start_month=start_month)
    none = F.lit(0).cast("long")
    quantity = F.col("sold_quantity")
    # dealt by pair, a month meets the same month of the year before without moving
    pair, tasks = ["product_code", "customer_code"], tasks_for(t.fact_sales_monthly, t.fact_forecast_monthly)
    sales = current_sales(t.fact_sales_monthly, where=where, deal_by=pair, tasks=tasks).select(
        F.when(this_year, F.col("date")).otherwise(F.add_months("date", 12)).alias("date"),
        "product_code",
        "customer_code",
        F.when(this_year, quantity).otherwise(none).alias("sold"),
        F.when(this_year, none).otherwise(quantity).alias("repeated"),
        none.alias("forecast"),
    )
    forecasts = current_forecasts(t.fact_forecast_monthly, where=this_year, deal_by=pair, tasks=tasks).select(
        *SALES_KEY, none.alias("sold"), none.alias("repeated"), F.col("forecast_quantity").alias("forecast")
    )
    series = sales.unionByName(forecasts).groupBy(*SALES_KEY).agg(*[F.sum(c).alias(c) for c in ("sold", "repeated", "forecast")])
    errors = series.groupBy("customer_code").agg(
        F.sum(F.abs(F.col("forecast") - F.col("sold"))).alias("forecast_abs_error"),
        F.sum(F.abs(F.col("repeated") - F.col("sold"))).alias("repeat_abs_error"),
    )
    added = F.col("repeat_abs_error") - F.col("forecast_abs_error")
    return errors.join(t.dim_customer, "customer_code").select(
        "customer_code",
        F.col("customer").alias("customer_name"),
        "market",
        "forecast_abs_error",
        "repeat_abs_error",
        added.alias("value_added"),
        ratio_percent(added, "repeat_abs_error", 2).alias("value_added_pct"),
    )
