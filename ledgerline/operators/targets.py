"""Sales targets broken down to markets, customers, products and months without losing a unit."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.fiscal import FISCAL_START_MONTH
from ledgerline.operators.current import current_sales_in_year
from ledgerline.sources.tables import StarTables


def _whole(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(38,0)")


def split_target(parts: DataFrame, within: list[str], part: str) -> DataFrame:
    """Replace ``target``, the one of each group ``within``, by each part's own, in proportion to its ``units``.

    Shares are rounded down; units left over go one each to the parts that
    lost the largest fraction, ties to the smaller ``part``.
    """
    group = Window.partitionBy(*within)
    exact = F.col("target").cast("decimal(18,0)") * F.col("units").cast("decimal(18,0)")
    shares = (
        parts.withColumn("_all", _whole(F.sum("units").over(group)))
        .withColumn("_share", F.call_function("div", _whole(exact), F.col("_all")))
        .withColumn("_lost", _whole(exact) % F.col("_all"))
    )
    left_over = F.col("target") - F.sum("_share").over(group)
    place = F.row_number().over(group.orderBy(F.desc("_lost"), part))
    own = F.col("_share") + F.when(F.col("_place") <= F.col("_left"), 1).otherwise(0)
    return (
        shares.withColumn("_left", left_over).withColumn("_place", place).withColumn("target", own)
        .drop("_all", "_share", "_lost", "_left", "_place")
    )


def allocate_sales_target(t: StarTables, year: int, growth: float = 0.1, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Next year's target, ``growth`` above the units of ``year``, for each of the year's sales one year later.

    The company's target is split over markets, each market's over its
    customers, theirs over their products and those over months.
    """
    base = (
        current_sales_in_year(t.fact_sales_monthly, year, start_month)
        .where("sold_quantity > 0")
        .join(t.dim_customer.select("customer_code", "market"), "customer_code")
        .join(t.dim_product.select("product_code"), "product_code", "left_semi")
        .select("date", "product_code", "customer_code", "market", F.col("sold_quantity").alias("units"))
    )
    units = F.sum("units").alias("units")
    products = base.groupBy("market", "customer_code", "product_code").agg(units)
    customers = products.groupBy("market", "customer_code").agg(units)
    markets = customers.groupBy("market").agg(units)

    rate = 1 + Fraction(str(growth))
    company = F.sum("units").over(Window.partitionBy())  # one row per market
    doubled = _whole(company) * (2 * rate.numerator) + rate.denominator
    markets = markets.withColumn("target", F.call_function("div", _whole(doubled), _whole(F.lit(2 * rate.denominator))))

    markets = split_target(markets, [], "market").drop("units")
    customers = split_target(customers.join(markets, "market"), ["market"], "customer_code").drop("units", "market")
    products = split_target(products.join(customers, "customer_code"), ["customer_code"], "product_code").drop("units", "market")
    months = split_target(base.join(products, ["customer_code", "product_code"]), ["customer_code", "product_code"], "date")
    return months.select(
        F.add_months("date", 12).alias("date"),
        "product_code",
        "customer_code",
        "market",
        F.col("units").alias("base_quantity"),
        F.col("target").cast("long").alias("target_quantity"),
    )
