"""Revenue reports: from priced sales lines to net sales and margins.

Every report starts from the current sales versions, filtered as early as
possible (customer, fiscal period) so the predicates reach the Parquet scan,
then joins the lookups it needs. Dimension and price tables are joined with
Spark's own choice of strategy: they are broadcast when their measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffled otherwise, and
adaptive execution re-plans with real sizes. The post-invoice deduction table
grows like the sales feed and joins on the full sales key: beyond the broadcast
limit Spark shuffles only that side, onto the hash partitioning the version
aggregate already gave the sales lines.

Rounding happens where each report specifies it, in exact decimal arithmetic:
line totals round per line, some reports round only after summing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.fiscal import FISCAL_START_MONTH, fiscal_quarter, in_fiscal_period
from ledgerline.functions.money import (
    POST_INVOICE_RATE,
    TOTAL_AMOUNT,
    apply_discount,
    cents,
    line_total,
    ratio_percent,
    sum_amount,
    to_millions,
    zero_if_null,
)
from ledgerline.operators.current import current_sales, priced_sales
from ledgerline.operators.windows import top_n_overall
from ledgerline.sources.tables import StarTables

GROSS_SALES_COLUMNS = [
    "date",
    "fiscal_year",
    "customer_code",
    "customer",
    "market",
    "product_code",
    "product",
    "variant",
    "sold_quantity",
    "gross_price_per_item",
    "gross_price_total",
]


def parse_customer_codes(codes: str | int | Iterable[int | str]) -> list[int]:
    """Customer codes from a list or a comma-separated text, each once, in first-seen order.

    In a comma-separated text, only tokens that are exactly the digits of a code
    count, as with a membership test in such a list; other tokens match nothing.
    A list may hold whole numbers of any type and texts of digits; anything else
    in it raises ValueError.
    """
    if isinstance(codes, int):
        items: list[int | str] = [codes]
    elif isinstance(codes, str):
        items = codes.split(",")
    else:
        items = list(codes)
    seen: dict[int, None] = {}
    for item in items:
        digits = str(item) if not isinstance(item, bool) else ""
        if digits.isdigit() and digits.isascii() and str(int(digits)) == digits:
            seen.setdefault(int(digits), None)
        elif not isinstance(codes, str):
            raise ValueError(f"not a customer code: {item!r}")
    return list(seen)


def gross_sales(t: StarTables, *, where: Column | None = None, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Priced current sales lines with customer and product attributes.

    One row per current sale whose codes are in both dimensions and that has a
    list price for its fiscal year. ``where`` filters the sales key columns
    before anything else runs.
    """
    current = current_sales(t.fact_sales_monthly, where=where, start_month=start_month)
    lines = (
        priced_sales(current, t.fact_gross_price)
        .join(t.dim_product.select("product_code", "product", "variant"), "product_code")
        .join(t.dim_customer.select("customer_code", "customer", "market"), "customer_code")
    )
    return lines.select(
        *GROSS_SALES_COLUMNS[:9],
        F.col("gross_price").alias("gross_price_per_item"),
        "gross_price_total",
    )


def priced_product_lines(
    t: StarTables, product_columns: list[str], *, where: Column | None = None, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Priced current sales lines of known products, whoever the customer.

    For reports that sum per customer: they join the customer table to the sums.
    """
    current = current_sales(t.fact_sales_monthly, where=where, start_month=start_month)
    return priced_sales(current, t.fact_gross_price).join(
        t.dim_product.select("product_code", *product_columns), "product_code"
    )


def gross_sales_with(
    t: StarTables,
    customer_columns: list[str],
    product_columns: list[str],
    *,
    where: Column | None = None,
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Priced current sales lines carrying the named dimension columns.

    The ranking and mix reports need other attributes (region, division, ...)
    than :func:`gross_sales` shows; this keeps the same row set.
    """
    return priced_product_lines(t, product_columns, where=where, start_month=start_month).join(
        t.dim_customer.select("customer_code", *customer_columns), "customer_code"
    )


def customer_transactions(
    t: StarTables,
    customer_code: int,
    fiscal_year: int,
    quarter: str,
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Priced sales lines of one customer in one fiscal quarter."""
    where = (F.col("customer_code") == F.lit(int(customer_code))) & in_fiscal_period(
        "date", fiscal_year, quarter, start_month
    )
    current = current_sales(t.fact_sales_monthly, where=where, start_month=start_month)
    lines = priced_sales(current, t.fact_gross_price).join(
        t.dim_product.select("product_code", "product", "variant"), "product_code"
    )
    return lines.select(
        "date", "product_code", "product", "variant", "sold_quantity", "gross_price", "gross_price_total"
    )


def yearly_gross_sales(t: StarTables, customer_code: int, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """One customer's gross sales per fiscal year: exact sum of quantity times price, rounded once."""
    current = current_sales(
        t.fact_sales_monthly, where=F.col("customer_code") == F.lit(int(customer_code)), start_month=start_month
    )
    priced = current.join(t.fact_gross_price.select("product_code", "fiscal_year", "gross_price"), ["product_code", "fiscal_year"])
    exact = F.col("sold_quantity").cast(DecimalType(20, 0)) * F.col("gross_price")
    return (
        priced.groupBy("fiscal_year")
        .agg(F.round(F.sum(exact), 2).cast(TOTAL_AMOUNT).alias("yearly_total_gross_sales_amount"))
        .orderBy("fiscal_year")
    )


def monthly_gross_sales(
    t: StarTables, customer_codes: str | Iterable[int | str], start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Gross sales per month for each listed customer, summing rounded line totals.

    The list is turned into an ``IN`` predicate, which Spark pushes to the scan.
    """
    codes = parse_customer_codes(customer_codes)
    current = current_sales(t.fact_sales_monthly, where=F.col("customer_code").isin(codes), start_month=start_month)
    lines = priced_sales(current, t.fact_gross_price)
    return (
        lines.groupBy("date", "customer_code")
        .agg(sum_amount("gross_price_total").alias("monthly_gross_sales_amount"))
        .orderBy("date", "customer_code")
    )


def pre_invoice_sales(t: StarTables, *, where: Column | None = None, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Gross sales lines with the customer's pre-invoice discount rate for the year.

    Lines without a rate for (customer_code, fiscal_year) drop out.
    """
    rates = t.fact_pre_invoice_deductions.select(
        "customer_code", "fiscal_year", F.col("pre_invoice_discount_pct").alias("pre_invoice_discnt_pct")
    )
    return gross_sales(t, where=where, start_month=start_month).join(rates, ["customer_code", "fiscal_year"]).select(
        *GROSS_SALES_COLUMNS, "pre_invoice_discnt_pct"
    )


def net_invoice_sales(t: StarTables, *, where: Column | None = None, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Pre-invoice sales lines with net_invoice_sales = round(total * (1 - rate), 2)."""
    return pre_invoice_sales(t, where=where, start_month=start_month).withColumn(
        "net_invoice_sales", apply_discount("gross_price_total", F.col("pre_invoice_discnt_pct"))
    )


def post_invoice_rate(discounts: Column | str, other: Column | str) -> Column:
    """Total post-invoice deduction rate; a null rate counts as 0."""
    return (zero_if_null(discounts) + zero_if_null(other)).cast(POST_INVOICE_RATE)


def net_sales(t: StarTables, *, where: Column | None = None, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Net invoice sales less post-invoice deductions, per line.

    Lines need a post-invoice deduction row for (customer_code, product_code,
    date), joined on the full sales key.
    """
    post = t.fact_post_invoice_deductions.select(
        "customer_code",
        "product_code",
        "date",
        post_invoice_rate("discounts_pct", "other_deductions_pct").alias("post_invoice_discount_pct"),
    )
    lines = net_invoice_sales(t, where=where, start_month=start_month).join(
        post, ["customer_code", "product_code", "date"]
    )
    return lines.select(
        *GROSS_SALES_COLUMNS,
        "pre_invoice_discnt_pct",
        "net_invoice_sales",
        "post_invoice_discount_pct",
        apply_discount("net_invoice_sales", F.col("post_invoice_discount_pct")).alias("net_sales"),
    )


def net_lines(
    t: StarTables,
    customer_columns: list[str] | None = None,
    product_columns: list[str] | None = None,
    *,
    where: Column | None = None,
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Gross sales lines walked down to net, with missing deduction rows counting 0.

    Adds gross (the line total), net_invoice and net, each rounded per line.
    """
    lines = gross_sales_with(t, customer_columns or [], product_columns or [], where=where, start_month=start_month)
    pre = t.fact_pre_invoice_deductions.select("customer_code", "fiscal_year", "pre_invoice_discount_pct")
    post = t.fact_post_invoice_deductions.select(
        "customer_code", "product_code", "date", "discounts_pct", "other_deductions_pct"
    )
    walked = (
        lines.join(pre, ["customer_code", "fiscal_year"], "left")
        .join(post, ["customer_code", "product_code", "date"], "left")
        .withColumn("gross", F.col("gross_price_total"))
        .withColumn("net_invoice", apply_discount("gross", zero_if_null("pre_invoice_discount_pct")))
    )
    return walked.withColumn(
        "net", apply_discount("net_invoice", post_invoice_rate("discounts_pct", "other_deductions_pct"))
    )


def gross_to_net_waterfall(t: StarTables, *, where: Column | None = None, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Per customer and fiscal year: gross sales, both deduction steps and net sales.

    gross_sales_amount - pre_invoice_deductions - post_invoice_deductions = net_sales.
    """
    lines = net_lines(t, where=where, start_month=start_month)
    return lines.groupBy("customer_code", "fiscal_year").agg(
        sum_amount("gross").alias("gross_sales_amount"),
        sum_amount(F.col("gross") - F.col("net_invoice")).alias("pre_invoice_deductions"),
        sum_amount("net_invoice").alias("net_invoice_sales"),
        sum_amount(F.col("net_invoice") - F.col("net")).alias("post_invoice_deductions"),
        sum_amount("net").alias("net_sales"),
    )


def fiscal_quarter_summary(t: StarTables, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Company totals per fiscal quarter: units, gross sales and active customers.

    Units and customers count every current sale; gross sales only the priced ones.
    """
    current = current_sales(t.fact_sales_monthly, start_month=start_month)
    price = t.fact_gross_price.select("product_code", "fiscal_year", "gross_price")
    lines = current.join(price, ["product_code", "fiscal_year"], "left").withColumn(
        "line_total", line_total("sold_quantity", "gross_price")
    )
    return lines.groupBy("fiscal_year", fiscal_quarter("date", start_month).alias("fiscal_quarter")).agg(
        F.sum("sold_quantity").cast("long").alias("sold_quantity"),
        F.coalesce(sum_amount("line_total"), F.lit(0).cast(TOTAL_AMOUNT)).alias("gross_sales_amount"),
        F.countDistinct("customer_code").cast("long").alias("customers"),
    )


def gross_margin_by_product(t: StarTables, *, where: Column | None = None, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Net sales, cost of goods and gross margin per product code and fiscal year.

    Without a manufacturing cost row for the year, the cost and margin columns are NULL.
    """
    lines = net_lines(t, where=where, start_month=start_month)
    per_product = lines.groupBy("product_code", "fiscal_year").agg(
        F.sum("sold_quantity").cast("long").alias("sold_quantity"),
        sum_amount("net").alias("net_sales"),
    )
    cost = t.fact_manufacturing_cost.select(
        "product_code", F.col("cost_year").alias("fiscal_year"), "manufacturing_cost"
    )
    joined = per_product.join(cost, ["product_code", "fiscal_year"], "left")
    cogs = F.round(F.col("sold_quantity").cast(DecimalType(20, 0)) * F.col("manufacturing_cost"), 2).cast(TOTAL_AMOUNT)
    with_cogs = joined.withColumn("cogs", cogs).withColumn(
        "gross_margin", (F.col("net_sales") - F.col("cogs")).cast(TOTAL_AMOUNT)
    )
    return with_cogs.select(
        "product_code",
        "fiscal_year",
        "sold_quantity",
        "net_sales",
        "manufacturing_cost",
        "cogs",
        "gross_margin",
        ratio_percent(cents("gross_margin"), cents("net_sales"), 2).alias("gross_margin_pct"),
    )


def market_profitability(t: StarTables, *, where: Column | None = None, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Net sales less manufacturing, freight and other costs per market and fiscal year."""
    lines = net_lines(t, customer_columns=["market"], where=where, start_month=start_month)
    cost = t.fact_manufacturing_cost.select(
        "product_code", F.col("cost_year").alias("fiscal_year"), "manufacturing_cost"
    )
    costed = lines.join(cost, ["product_code", "fiscal_year"], "left").withColumn(
        "line_cost",
        F.coalesce(line_total("sold_quantity", "manufacturing_cost"), F.lit(0).cast(DecimalType(18, 2))),
    )
    per_market = costed.groupBy("market", "fiscal_year").agg(
        sum_amount("net").alias("net_sales"), sum_amount("line_cost").alias("cogs")
    )
    freight = t.fact_freight_cost.select("market", "fiscal_year", "freight_pct", "other_cost_pct")
    joined = per_market.join(freight, ["market", "fiscal_year"], "left")
    freight_cost = F.round(F.col("net_sales") * F.col("freight_pct"), 2).cast(TOTAL_AMOUNT)
    other_cost = F.round(F.col("net_sales") * F.col("other_cost_pct"), 2).cast(TOTAL_AMOUNT)
    out = joined.select("market", "fiscal_year", "net_sales", "cogs", freight_cost.alias("freight_cost"), other_cost.alias("other_cost"))
    return out.withColumn(
        "margin", (F.col("net_sales") - F.col("cogs") - F.col("freight_cost") - F.col("other_cost")).cast(TOTAL_AMOUNT)
    )


def freight_cost_by_market(t: StarTables, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Freight and other costs per market and fiscal year: yearly rates times net sales, and their share of it.

    Costs are NULL for a market and year without rates.
    """
    lines = net_lines(t, customer_columns=["market"], start_month=start_month)
    per_market = lines.groupBy("market", "fiscal_year").agg(sum_amount("net").alias("net_sales"))
    rates = t.fact_freight_cost.select("market", "fiscal_year", "freight_pct", "other_cost_pct")
    cost = lambda rate: F.round(F.col("net_sales") * F.col(rate), 2).cast(TOTAL_AMOUNT)
    costs = per_market.join(rates, ["market", "fiscal_year"], "left").select(
        "market", "fiscal_year", "net_sales", cost("freight_pct").alias("freight_cost"), cost("other_cost_pct").alias("other_cost")
    )
    total = (F.col("freight_cost") + F.col("other_cost")).cast(TOTAL_AMOUNT)
    return costs.withColumn("total_cost", total).withColumn(
        "cost_share", F.try_divide(F.col("total_cost").cast("double"), F.col("net_sales").cast("double"))
    )


def _net_per(t: StarTables, fiscal_year: int, keys: list[str], start_month: int) -> DataFrame:
    where = in_fiscal_period("date", fiscal_year, start_month=start_month)
    lines = net_lines(t, customer_columns=["customer", "market"], where=where, start_month=start_month)
    return lines.groupBy("fiscal_year", *keys).agg(sum_amount("net").alias("net_sales_amount"))


def top_markets_by_net_sales(
    t: StarTables, fiscal_year: int, n: int = 5, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Markets ranked by net sales (revenue after both deduction steps) in millions, ties kept.

    Lines are those of :func:`gross_to_net_waterfall`: a missing deduction row
    or rate counts as 0. Returns market, net_sales_million, share_of_total
    (of all markets' net sales that year) and drnk.
    """
    per_market = _net_per(t, fiscal_year, ["market"], start_month)
    totals = per_market.groupBy("fiscal_year").agg(F.sum("net_sales_amount").alias("_total"))
    shared = per_market.join(totals, "fiscal_year").select(
        "market",
        to_millions("net_sales_amount").alias("net_sales_million"),
        F.when(F.col("_total") == 0, F.lit(None))
        .otherwise(F.col("net_sales_amount").cast("double") / F.col("_total").cast("double"))
        .alias("share_of_total"),
    )
    return top_n_overall(shared, "net_sales_million", n, "drnk").select(
        "market", "net_sales_million", "share_of_total", "drnk"
    )


def top_customers_by_net_sales(
    t: StarTables, fiscal_year: int, n: int = 5, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Customers ranked by net sales amount over all markets, ties kept, with their share of the year's total."""
    per_customer = _net_per(t, fiscal_year, ["customer_code", "customer", "market"], start_month)
    totals = per_customer.groupBy("fiscal_year").agg(F.sum("net_sales_amount").alias("_total"))
    shared = per_customer.join(totals, "fiscal_year").withColumn(
        "share_of_total",
        F.when(F.col("_total") == 0, F.lit(None)).otherwise(
            F.col("net_sales_amount").cast("double") / F.col("_total").cast("double")
        ),
    )
    return top_n_overall(shared, "net_sales_amount", n, "drnk").select(
        "customer_code", "customer", "market", "net_sales_amount", "share_of_total", "drnk"
    )


def net_sales_by_channel(t: StarTables, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Gross-to-net walk per fiscal year, sales channel and platform of the customer.

    Lines are those of :func:`gross_to_net_waterfall` (missing deduction rows
    count 0). Also counts units and distinct customers.
    """
    lines = net_lines(t, customer_columns=["channel", "platform"], start_month=start_month)
    return lines.groupBy("fiscal_year", "channel", "platform").agg(
        F.sum("sold_quantity").cast("long").alias("sold_quantity"),
        F.countDistinct("customer_code").cast("long").alias("customers"),
        sum_amount("gross").alias("gross_sales_amount"),
        sum_amount(F.col("gross") - F.col("net_invoice")).alias("pre_invoice_deductions"),
        sum_amount(F.col("net_invoice") - F.col("net")).alias("post_invoice_deductions"),
        sum_amount("net").alias("net_sales"),
    )
