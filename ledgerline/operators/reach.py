"""How many different customers bought in any span of months, from small stored summaries.

Distinct counts cannot be added up, but sketches of sets can be merged: each
division and month has one of a few kilobytes, and a span's customers are
estimated from the union of its months' sketches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.current import current_sales
from ledgerline.sources.tables import StarTables

#: Logarithm of a sketch's number of registers: 16,384 keep the standard error at about 0.8 %.
REGISTERS = 14


def monthly_customer_sketches(t: StarTables) -> DataFrame:
    """One sketch of the customers with current sales per division and month: division, date, customers."""
    sold = current_sales(t.fact_sales_monthly).join(t.dim_product.select("product_code", "division"), "product_code")
    return sold.groupBy("division", "date").agg(F.hll_sketch_agg("customer_code", F.lit(REGISTERS)).alias("customers"))


def customers_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct customers per division from month ``first`` to month ``last``, both included (ISO dates)."""
    span = sketches.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return span.groupBy("division").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers"))


def active_customers_any_period(sketches: DataFrame, spans: Iterable[int] = (1, 3, 12)) -> DataFrame:
    """Estimated distinct customers of each division in the spans of months that end with each month.

    Each month's sketch goes to all months whose longest span includes it, so
    the sales are not read again; spans go across fiscal years.
    """
    spans = sorted(spans)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(spans[-1] - 1))).alias("_ahead")
    reached = sketches.select("division", F.col("date").alias("_from"), "customers", ahead)
    reached = reached.withColumn("date", F.add_months("_from", F.col("_ahead")))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_ahead") < n, F.col("customers")))).cast("double")
        .alias(f"customers_{n}_month{'s' if n > 1 else ''}")
        for n in spans
    ]
    had_sales = F.max(F.col("_ahead") == 0).alias("_had_sales")
    rows = reached.groupBy("division", "date").agg(*estimates, had_sales)
    return rows.where("_had_sales").drop("_had_sales")
