"""Approximate aggregates and sampling over current sales.

Sketch-based aggregates (HyperLogLog for distinct counts, Greenwald-Khanna
for percentiles) merge partial sketches across tasks, so a group holding a
third of all rows costs no more memory than any other group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.fiscal import FISCAL_START_MONTH
from ledgerline.operators.current import SALES_KEY, current_sales
from ledgerline.sources.tables import StarTables


def approx_distinct_customers_per_product(
    t: StarTables, relative_sd: float = 0.01, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Estimated distinct customers per product code and fiscal year (HyperLogLog).

    ``relative_sd`` is the sketch's relative standard deviation; 0.01 keeps
    estimates well inside a 5 percent error. Sketches grow with the customers
    they hold, so the many products with few customers take little memory.
    """
    # merged sketches deviate by 1.04 / sqrt(registers)
    registers = min(max(math.ceil(2 * math.log2(1.04 / relative_sd)), 4), 21)
    current = current_sales(t.fact_sales_monthly, start_month=start_month)
    return current.groupBy("product_code", "fiscal_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_code", F.lit(registers))).cast("double").alias("approx_customers")
    )


def approx_quantity_percentiles_by_division(
    t: StarTables, accuracy: int = 10000, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line quantities per division and fiscal year.

    The rank error of each value is at most ``1 / accuracy`` of the group's rows.
    """
    current = current_sales(t.fact_sales_monthly, start_month=start_month)
    lines = current.join(t.dim_product.select("product_code", "division"), "product_code")
    pct = F.percentile_approx("sold_quantity", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("division", "fiscal_year").agg(pct.alias("p")).select(
        "division",
        "fiscal_year",
        F.col("p")[0].cast("long").alias("p50"),
        F.col("p")[1].cast("long").alias("p90"),
        F.col("p")[2].cast("long").alias("p99"),
    )


def approx_top_products(t: StarTables, min_share: float = 0.001, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Heavy-hitter products of each fiscal year: those with at least ``min_share`` of the year's units.

    Per-product sums are built by partial aggregation, which holds one running
    sum per product in each task and spills beyond memory, then compared with
    the year's total (one row per year, joined back). The quantities are exact,
    which is within any error bound asked of an estimate.
    """
    current = current_sales(t.fact_sales_monthly, start_month=start_month)
    per_product = current.groupBy("fiscal_year", "product_code").agg(F.sum("sold_quantity").alias("quantity"))
    per_year = per_product.groupBy("fiscal_year").agg(F.sum("quantity").alias("year_total"))
    joined = per_product.join(per_year, "fiscal_year")
    share = F.col("quantity").cast("double") / F.col("year_total").cast("double")
    return joined.where((F.col("year_total") != 0) & (share >= F.lit(min_share))).select(
        "fiscal_year", "product_code", F.col("quantity").cast("double").alias("estimated_quantity")
    )


def hash_uniform(columns: list[str], seed: int) -> F.Column:
    """A number in [0, 1) that depends only on the row's key values and ``seed``.

    Unlike ``rand()``, it does not depend on how rows are partitioned, so a
    recomputed task after an executor loss selects exactly the same rows.
    """
    bits = 1 << 53
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(bits)).cast("double") / F.lit(float(bits))


def stratified_sales_sample(
    t: StarTables, fraction: float = 0.1, seed: int = 17, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """A ``fraction`` Bernoulli sample of current sales lines in every (market, fiscal_year) stratum.

    Each line is kept independently with probability ``fraction``, decided by a
    hash of its key, so every stratum is sampled at the same rate with no
    per-stratum sort. ``sample_weight`` (1 / fraction) turns sample sums into
    estimates of stratum totals.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    current = current_sales(t.fact_sales_monthly, start_month=start_month)
    lines = current.join(t.dim_customer.select("customer_code", "market"), "customer_code")
    sampled = lines.where(hash_uniform(SALES_KEY, seed) < F.lit(fraction))
    return sampled.select(
        "market",
        "fiscal_year",
        "date",
        "product_code",
        "customer_code",
        "sold_quantity",
        F.lit(1.0 / fraction).alias("sample_weight"),
    )
