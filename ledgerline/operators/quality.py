"""Data-quality reports over the raw feeds and lookup tables.

Code checks are left joins against the dimension keys carrying a marker
column; the dimension side is small and broadcast when its measured size
allows. Rows are counted per key before their codes are looked up, so a code
with very many rows is counted by many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.fiscal import FISCAL_START_MONTH
from ledgerline.operators.current import SALES_KEY, current_sales
from ledgerline.sources.schemas import LOOKUP_KEYS
from ledgerline.sources.tables import StarTables

MICROS_PER_DAY = 86_400_000_000


def normalize_code(code: Column | str) -> Column:
    """Product code trimmed of surrounding white space and upper-cased."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def tidy_name(name: Column | str) -> Column:
    """Name with surrounding white space removed and inner runs of it collapsed to one space."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r"^ | $", "")


def _flag_known(df: DataFrame, column: str, dim_keys: DataFrame, dim_column: str, flag: str) -> DataFrame:
    keys = dim_keys.select(F.col(dim_column).alias("_dim_key")).distinct().withColumn(flag, F.lit(True))
    joined = df.join(keys, df[column] == keys["_dim_key"], "left").drop("_dim_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def sales_rejection_reason(t: StarTables, sales: DataFrame | None = None) -> DataFrame:
    """Raw sales rows with ``reason``: the first validation rule each breaks, or NULL if none."""
    raw = sales if sales is not None else t.fact_sales_monthly
    with_code = raw.withColumn("_code", normalize_code("product_code"))
    flagged = _flag_known(with_code, "_code", t.dim_product, "product_code", "_known_product")
    flagged = _flag_known(flagged, "customer_code", t.dim_customer, "customer_code", "_known_customer")
    reason = (
        F.when(F.col("product_code").isNull(), F.lit("null_product"))
        .when(F.col("customer_code").isNull(), F.lit("null_customer"))
        .when(F.col("sold_quantity").isNull(), F.lit("null_quantity"))
        .when(~F.col("_known_product"), F.lit("unknown_product"))
        .when(~F.col("_known_customer"), F.lit("unknown_customer"))
    )
    return flagged.withColumn("reason", reason).drop("_known_product", "_known_customer")


def validate_sales_rows(t: StarTables) -> DataFrame:
    """Raw sales rows that fail validation, unchanged, each with the first rule it breaks."""
    checked = sales_rejection_reason(t)
    return checked.where(F.col("reason").isNotNull()).select(*t.fact_sales_monthly.columns, "reason")


def _any_null(df: DataFrame) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])


def _out_of_range(name: str) -> Column:
    if name in ("fact_gross_price",):
        return F.col("gross_price") <= 0
    if name == "fact_manufacturing_cost":
        return F.col("manufacturing_cost") <= 0
    rates = {
        "fact_pre_invoice_deductions": ["pre_invoice_discount_pct"],
        "fact_post_invoice_deductions": ["discounts_pct", "other_deductions_pct"],
        "fact_freight_cost": ["freight_pct", "other_cost_pct"],
    }[name]
    return reduce(lambda a, b: a | b, [(F.col(r) < 0) | (F.col(r) > 1) for r in rates])


def validate_lookup_tables(t: StarTables) -> DataFrame:
    """Violations per lookup table and rule: duplicate_key, null_value, out_of_range, unknown_code.

    Always 20 rows (five tables, four rules), zero counts included.
    """
    markets = t.dim_customer.select("market")
    results = []
    for name, key in LOOKUP_KEYS.items():
        df = getattr(t, name)
        per_key = (
            df.withColumn("_null", _any_null(df))
            .withColumn("_range", F.coalesce(_out_of_range(name), F.lit(False)))
            .groupBy(*key)
            .agg(
                F.count("*").alias("_rows"),
                F.count(F.when(F.col("_null"), 1)).alias("_nulls"),
                F.count(F.when(F.col("_range"), 1)).alias("_ranges"),
            )
        )
        unknown_checks = []
        for column, dim in (("product_code", t.dim_product), ("customer_code", t.dim_customer), ("market", markets)):
            if column in key:
                per_key = _flag_known(per_key, column, dim, column, f"_known_{column}")
                unknown_checks.append(~F.col(f"_known_{column}"))
        unknown = reduce(lambda a, b: a | b, unknown_checks)
        per_key = per_key.withColumn("_unknowns", F.when(unknown, F.col("_rows")).otherwise(F.lit(0)))
        totals = per_key.agg(
            F.sum(F.col("_rows") - 1).alias("duplicate_key"),
            F.sum("_nulls").alias("null_value"),
            F.sum("_ranges").alias("out_of_range"),
            F.sum("_unknowns").alias("unknown_code"),
        )
        results.append(
            totals.select(
                F.lit(name).alias("table_name"),
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(rule).alias("rule"), F.coalesce(F.col(rule), F.lit(0)).cast("long").alias("violations"))
                            for rule in ("duplicate_key", "null_value", "out_of_range", "unknown_code")
                        ]
                    )
                ).alias("r"),
            ).select("table_name", "r.rule", "r.violations")
        )
    return reduce(DataFrame.unionByName, results)


INTEGRITY_CHECKS = [
    ("fact_sales_monthly", "product_code"),
    ("fact_forecast_monthly", "product_code"),
    ("fact_post_invoice_deductions", "product_code"),
    ("fact_gross_price", "product_code"),
    ("fact_manufacturing_cost", "product_code"),
    ("fact_sales_monthly", "customer_code"),
    ("fact_forecast_monthly", "customer_code"),
    ("fact_post_invoice_deductions", "customer_code"),
    ("fact_pre_invoice_deductions", "customer_code"),
]


def referential_integrity_report(t: StarTables) -> DataFrame:
    """Per fact table and code column: rows, null codes, unknown codes and distinct unknown codes."""
    results = []
    for table, column in INTEGRITY_CHECKS:
        dim = t.dim_product if column == "product_code" else t.dim_customer
        df = _flag_known(getattr(t, table).select(column), column, dim, column, "_known")
        unknown = F.col(column).isNotNull() & ~F.col("_known")
        results.append(
            df.agg(
                F.count("*").cast("long").alias("rows_checked"),
                F.count(F.when(F.col(column).isNull(), 1)).cast("long").alias("null_rows"),
                F.count(F.when(unknown, 1)).cast("long").alias("unknown_rows"),
                F.countDistinct(F.when(unknown, F.col(column))).cast("long").alias("unknown_codes"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
        )
    return reduce(DataFrame.unionByName, results)


def unpriced_sales(t: StarTables, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Current sales with no list price for their fiscal year, flagged if the product is known."""
    current = current_sales(t.fact_sales_monthly, start_month=start_month)
    prices = t.fact_gross_price.select("product_code", "fiscal_year")
    unpriced = current.join(prices, ["product_code", "fiscal_year"], "left_anti")
    flagged = _flag_known(unpriced, "product_code", t.dim_product, "product_code", "in_product_dim")
    return flagged.select("date", "product_code", "customer_code", "sold_quantity", "fiscal_year", "in_product_dim")


def duplicate_key_report(t: StarTables) -> DataFrame:
    """Sales keys delivered more than once, with exact repeats told apart from new versions."""
    raw = t.fact_sales_monthly.where(
        F.col("date").isNotNull() & F.col("product_code").isNotNull() & F.col("customer_code").isNotNull()
    )
    versions = raw.groupBy(*SALES_KEY, "sold_quantity", "loaded_at").agg(F.count("*").alias("copies"))
    per_key = versions.groupBy(*SALES_KEY).agg(
        F.sum("copies").cast("long").alias("row_count"),
        F.count("*").cast("long").alias("version_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_key.where(F.col("row_count") > 1).select(
        *SALES_KEY,
        "row_count",
        "version_count",
        (F.col("row_count") - F.col("version_count")).alias("exact_repeats"),
        "first_loaded_at",
        "last_loaded_at",
    )


def correction_audit(t: StarTables) -> DataFrame:
    """Sales keys loaded at two or more instants, with first and current quantity."""
    raw = t.fact_sales_monthly.where(
        F.col("product_code").isNotNull() & F.col("customer_code").isNotNull() & F.col("sold_quantity").isNotNull()
    )
    per_key = raw.groupBy(*SALES_KEY).agg(
        # earliest instant, ties to the larger quantity: the smallest (loaded_at, -quantity)
        F.min(F.struct("loaded_at", (-F.col("sold_quantity")).alias("neg_quantity"))).alias("first"),
        F.max(F.struct("loaded_at", "sold_quantity")).alias("current"),
    )
    corrected = per_key.where(F.col("first.loaded_at") < F.col("current.loaded_at"))
    first_quantity = (-F.col("first.neg_quantity")).cast("long")
    return corrected.select(
        *SALES_KEY,
        first_quantity.alias("first_quantity"),
        F.col("current.sold_quantity").alias("current_quantity"),
        (F.col("current.sold_quantity") - first_quantity).alias("change"),
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("current.loaded_at").alias("last_loaded_at"),
    )


def lag_micros(date: str = "date", loaded_at: str = "loaded_at") -> Column:
    """Microseconds from the end of the row's month (next month's first day, 00:00 UTC) to its load."""
    month_end = F.unix_date(F.add_months(F.trunc(F.col(date), "month"), 1)).cast("long") * F.lit(MICROS_PER_DAY)
    return F.unix_micros(F.col(loaded_at)) - month_end


def whole_days(micros: Column) -> Column:
    """Whole days in a signed microsecond span, rounded down."""
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("int")


def late_arrival_summary(t: StarTables, late_after_days: int = 45) -> DataFrame:
    """Per sales month: raw rows, rows loaded more than ``late_after_days`` after month end, longest delay."""
    lag = lag_micros()
    return t.fact_sales_monthly.groupBy("date").agg(
        F.count("*").cast("long").alias("rows"),
        F.count(F.when(lag > F.lit(late_after_days * MICROS_PER_DAY), 1)).cast("long").alias("late_rows"),
        whole_days(F.max(lag)).alias("max_lag_days"),
    )
