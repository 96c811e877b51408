"""Forecast accuracy reports over the actuals-versus-forecast rows.

All of them start from :func:`actuals_forecast`, one row per (date, product,
customer) with both quantities, restricted by date range when a report covers
given fiscal years. ``actuals`` is that table if it has been stored; without
it the rows are built from the feeds. Errors are summed per row first (so the absolute error
sees each row), aggregated per customer or product and year, and only then
joined to a dimension: the joins see aggregates, never feed rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.fiscal import FISCAL_START_MONTH, in_fiscal_period
from ledgerline.functions.fiscal import fiscal_year as fiscal_year_of
from ledgerline.functions.money import floored_accuracy, ratio_percent
from ledgerline.operators.current import actuals_forecast
from ledgerline.sources.tables import StarTables


def _error_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    f, s = F.col("forecast_quantity"), F.col("sold_quantity")
    return rows.groupBy(*keys).agg(
        F.sum(s).cast("long").alias("total_sold_quantity"),
        F.sum(f).cast("long").alias("total_forecast_quantity"),
        F.sum(f - s).cast("long").alias("net_error"),
        F.sum(F.abs(f - s)).cast("long").alias("abs_error"),
    )


def _error_percentages(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "net_error_pct", ratio_percent("net_error", "total_forecast_quantity", 1)
    ).withColumn("abs_error_pct", ratio_percent("abs_error", "total_forecast_quantity", 2))


def _rows(t: StarTables, actuals: DataFrame | None, start_month: int, years: Iterable[int] = ()) -> DataFrame:
    years = list(years)
    if actuals is not None:
        return actuals.where(F.col("fiscal_year").isin(years)) if years else actuals
    where = reduce(Column.__or__, [in_fiscal_period("date", y, start_month=start_month) for y in years]) if years else None
    return actuals_forecast(t.fact_sales_monthly, t.fact_forecast_monthly, where=where, start_month=start_month)


def forecast_error(
    t: StarTables, fiscal_year: int, start_month: int = FISCAL_START_MONTH, *, actuals: DataFrame | None = None
) -> DataFrame:
    """Sold, forecast, net and absolute error per customer of the dimension for one fiscal year.

    Percentages divide by the forecast total and are NULL when it is 0.
    """
    rows = _rows(t, actuals, start_month, [fiscal_year])
    per_customer = _error_percentages(_error_sums(rows, ["customer_code"]))
    customers = t.dim_customer.select("customer_code", F.col("customer").alias("customer_name"), "market")
    return per_customer.join(customers, "customer_code").select(
        "customer_code",
        "customer_name",
        "market",
        "total_sold_quantity",
        "total_forecast_quantity",
        "net_error",
        "net_error_pct",
        "abs_error",
        "abs_error_pct",
    )


def accuracy_column(fiscal_year: int) -> str:
    return f"forecast_accuracy_{fiscal_year}"


def forecast_accuracy(
    t: StarTables, fiscal_year: int, start_month: int = FISCAL_START_MONTH, *, actuals: DataFrame | None = None
) -> DataFrame:
    """Forecast error per customer plus accuracy, 100 minus the absolute error percentage, floored at 0."""
    name = accuracy_column(fiscal_year)
    return (
        forecast_error(t, fiscal_year, start_month, actuals=actuals)
        .withColumn(name, floored_accuracy("abs_error_pct"))
        .orderBy(F.col(name).desc_nulls_last(), "customer_code")
    )


def forecast_accuracy_drop(
    t: StarTables,
    from_year: int,
    to_year: int,
    start_month: int = FISCAL_START_MONTH,
    *,
    actuals: DataFrame | None = None,
) -> DataFrame:
    """Customers whose accuracy in ``to_year`` is strictly below that in ``from_year``.

    Both years are scored in one pass over the rows of the two years; customers
    missing a year, or with a NULL accuracy in either, drop out.
    """
    rows = _rows(t, actuals, start_month, [from_year, to_year])
    a, b = accuracy_column(from_year), accuracy_column(to_year)

    def year_sum(year: int, value) -> F.Column:
        return F.sum(F.when(F.col("fiscal_year") == year, value))

    f, s = F.col("forecast_quantity"), F.col("sold_quantity")
    sums = rows.groupBy("customer_code").agg(
        year_sum(from_year, F.abs(f - s)).alias("abs_a"),
        year_sum(from_year, f).alias("forecast_a"),
        year_sum(to_year, F.abs(f - s)).alias("abs_b"),
        year_sum(to_year, f).alias("forecast_b"),
    )
    # a customer without rows in a year has NULL sums there, and so a NULL accuracy
    paired = sums.select(
        "customer_code",
        floored_accuracy(ratio_percent("abs_a", "forecast_a", 2)).alias(a),
        floored_accuracy(ratio_percent("abs_b", "forecast_b", 2)).alias(b),
    )
    dropped = paired.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(b) < F.col(a)))
    customers = t.dim_customer.select("customer_code", F.col("customer").alias("customer_name"), "market")
    return (
        dropped.join(customers, "customer_code")
        .select("customer_code", "customer_name", "market", a, b)
        .orderBy(F.col(a).desc(), "customer_code")
    )


REPORT_TOTALS = (
    "report_name string, fiscal_year int, customers long, total_sold_quantity long, total_forecast_quantity long, abs_error long"
)


def report_totals(report: DataFrame, name: str, fiscal_year: int) -> DataFrame:
    """One row about an accuracy report: its name and year, its customers and the sums over them."""
    sums = [F.sum(c).alias(c) for c in ("total_sold_quantity", "total_forecast_quantity", "abs_error")]
    totals = report.agg(F.count("*").alias("customers"), *sums)
    return totals.select(F.lit(name).alias("report_name"), F.lit(fiscal_year).alias("fiscal_year"), "*")


def _accuracy_by(t: StarTables, dim: DataFrame, code: str, attribute: str, start_month: int, actuals: DataFrame | None) -> DataFrame:
    rows = _rows(t, actuals, start_month)
    per_code = _error_sums(rows, [code, "fiscal_year"])
    grouped = per_code.join(dim.select(code, attribute), code).groupBy(attribute, "fiscal_year").agg(
        F.sum("total_sold_quantity").cast("long").alias("total_sold_quantity"),
        F.sum("total_forecast_quantity").cast("long").alias("total_forecast_quantity"),
        F.sum("abs_error").cast("long").alias("abs_error"),
    )
    pct = ratio_percent("abs_error", "total_forecast_quantity", 2)
    return grouped.withColumn("abs_error_pct", pct).withColumn("forecast_accuracy", floored_accuracy("abs_error_pct"))


def forecast_accuracy_by_market(
    t: StarTables, start_month: int = FISCAL_START_MONTH, *, actuals: DataFrame | None = None
) -> DataFrame:
    """Forecast totals, absolute error and accuracy per market and fiscal year."""
    return _accuracy_by(t, t.dim_customer, "customer_code", "market", start_month, actuals)


def forecast_accuracy_by_division(
    t: StarTables, start_month: int = FISCAL_START_MONTH, *, actuals: DataFrame | None = None
) -> DataFrame:
    """Forecast totals, absolute error and accuracy per product division and fiscal year."""
    return _accuracy_by(t, t.dim_product, "product_code", "division", start_month, actuals)


def forecast_accuracy_by_month(
    t: StarTables, start_month: int = FISCAL_START_MONTH, *, actuals: DataFrame | None = None
) -> DataFrame:
    """Monthly and rolling three-month forecast accuracy per market.

    The rolling figure covers the month and
    the two calendar months before it, across fiscal years; months without
    rows add nothing.
    """
    rows = _rows(t, actuals, start_month)
    per_customer = _error_sums(rows, ["customer_code", "date"])
    monthly = per_customer.join(t.dim_customer.select("customer_code", "market"), "customer_code").groupBy(
        "market", "date"
    ).agg(*[F.sum(c).cast("long").alias(c) for c in ("total_sold_quantity", "total_forecast_quantity", "abs_error")])
    month = F.year("date") * 12 + F.month("date")
    last_three = Window.partitionBy("market").orderBy(month).rangeBetween(-2, 0)
    rolling = ratio_percent(F.sum("abs_error").over(last_three), F.sum("total_forecast_quantity").over(last_three), 2)
    return monthly.select(
        "market",
        "date",
        fiscal_year_of("date", start_month).alias("fiscal_year"),
        "total_sold_quantity",
        "total_forecast_quantity",
        "abs_error",
        floored_accuracy(ratio_percent("abs_error", "total_forecast_quantity", 2)).alias("forecast_accuracy"),
        floored_accuracy(rolling).alias("rolling_accuracy"),
    )


def forecast_bias_by_month(
    t: StarTables, start_month: int = FISCAL_START_MONTH, *, actuals: DataFrame | None = None
) -> DataFrame:
    """Company-wide over- (positive) or under-forecasting per month."""
    rows = _rows(t, actuals, start_month)
    totals = rows.groupBy("date").agg(
        F.sum("sold_quantity").cast("long").alias("total_sold_quantity"),
        F.sum("forecast_quantity").cast("long").alias("total_forecast_quantity"),
    )
    net = (F.col("total_forecast_quantity") - F.col("total_sold_quantity")).cast("long")
    return totals.withColumn("net_error", net).withColumn(
        "net_error_pct", ratio_percent("net_error", "total_forecast_quantity", 1)
    )


def sales_forecast_keys(
    t: StarTables, start_month: int = FISCAL_START_MONTH, *, actuals: DataFrame | None = None
) -> DataFrame:
    """Every key of current sales or current forecasts once, flagged by the side(s) holding it."""
    rows = _rows(t, actuals, start_month)
    return rows.select("date", "product_code", "customer_code", "in_sales", "in_forecast")


def forecast_coverage(
    t: StarTables, start_month: int = FISCAL_START_MONTH, *, actuals: DataFrame | None = None
) -> DataFrame:
    """Per market and fiscal year: units sold without a forecast, forecast without a sale, matched keys."""
    rows = _rows(t, actuals, start_month)
    per_customer = rows.groupBy("customer_code", "fiscal_year").agg(
        F.sum(F.when(~F.col("in_forecast"), F.col("sold_quantity")).otherwise(0)).alias("unforecast"),
        F.sum(F.when(~F.col("in_sales"), F.col("forecast_quantity")).otherwise(0)).alias("unsold"),
        F.count(F.when(F.col("in_sales") & F.col("in_forecast"), 1)).alias("matched"),
    )
    return (
        per_customer.join(t.dim_customer.select("customer_code", "market"), "customer_code")
        .groupBy("market", "fiscal_year")
        .agg(
            F.sum("unforecast").cast("long").alias("unforecast_sold_quantity"),
            F.sum("unsold").cast("long").alias("unsold_forecast_quantity"),
            F.sum("matched").cast("long").alias("matched_keys"),
        )
    )
