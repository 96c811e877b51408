"""Returned goods matched to the sales they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.fiscal import FISCAL_START_MONTH
from ledgerline.functions.money import TOTAL_AMOUNT
from ledgerline.operators.current import current_sales, tasks_for
from ledgerline.sources.tables import StarTables


def match_returns(t: StarTables, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Per return, the units that earlier sales of the product to the customer cover, and their credit at those sales' prices.

    Returns take back units in order of date, from the oldest sales first. Laid
    end to end, a customer's bought units of a product form a line, and each
    return takes the next stretch of it. How far the returns have come is a
    running minimum: all units returned so far, less the largest excess over
    the units sold before any of them. The credit is the worth of the line up
    to there, less its worth up to the return before. So both come from windows
    over one row per month, without joining sales to returns.
    """
    key = ["product_code", "customer_code"]
    quantity, none = F.col("sold_quantity"), F.lit(0).cast("long")
    lines = (
        current_sales(t.fact_sales_monthly, start_month=start_month, deal_by=key, tasks=tasks_for(t.fact_sales_monthly))
        .where(quantity != 0)
        .join(t.fact_gross_price.select("product_code", "fiscal_year", "gross_price"), ["product_code", "fiscal_year"], "left")
        .select(
            "date",
            *key,
            F.greatest(quantity, none).alias("sold"),
            F.greatest(-quantity, none).alias("returned"),
            F.coalesce("gross_price", F.lit(0).cast("decimal(15,4)")).alias("price"),
        )
    )
    is_return = F.col("returned") > 0
    months = Window.partitionBy(*key).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    worth = F.col("sold").cast("decimal(19,0)") * F.col("price")
    excess = F.sum("returned").over(months) - F.sum("sold").over(months)
    placed = (
        lines.withColumn("_excess", F.when(is_return, excess))
        .withColumn("_taken", F.sum("returned").over(months) - F.greatest(F.max("_excess").over(months), none))
        .withColumn("_start", F.sum("sold").over(months) - F.col("sold"))
        .withColumn("_worth", F.sum(worth).over(months) - worth)
        .withColumn("_place", F.when(is_return, F.col("_taken")).otherwise(F.col("_start")))
    )
    line = Window.partitionBy(*key).orderBy("_place", is_return, "date")
    sale = F.last(F.when(~is_return, F.struct("_start", "_worth", "price")), ignorenulls=True)
    reached = (
        placed.withColumn("_sale", sale.over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_upto", F.col("_sale._worth") + (F.col("_taken") - F.col("_sale._start")).cast("decimal(19,0)") * F.col("_sale.price"))
        .withColumn(
            "_before",
            F.last(F.when(is_return, F.struct("_taken", "_upto")), ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    matched = F.col("_taken") - F.coalesce("_before._taken", none)
    nothing = F.lit(0).cast("decimal(38,4)")
    credit = F.coalesce("_upto", nothing) - F.coalesce("_before._upto", nothing)
    return reached.where(is_return).select(
        "date",
        *key,
        F.col("returned").alias("returned_units"),
        matched.alias("matched_units"),
        (F.col("returned") - matched).alias("unmatched_units"),
        F.round(credit, 2).cast(TOTAL_AMOUNT).alias("credit_amount"),
    )
