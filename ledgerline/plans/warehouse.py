"""Rebuilding the warehouse's tables in one run, with a row balance that shows where every input row went.

Rows are counted while they are written: Spark observes them on their way into
each table. A run whose balance does not add up fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.fiscal import FISCAL_START_MONTH, fiscal_year
from ledgerline.functions.money import apply_discount, line_total
from ledgerline.operators.current import SALES_KEY
from ledgerline.operators.quality import normalize_code
from ledgerline.operators.revenue import post_invoice_rate
from ledgerline.plans.ingest import CLEAN_FORECAST_COLUMNS, CLEAN_SALES_COLUMNS, SALES_PARTITIONS, clean_forecasts, clean_sales
from ledgerline.plans.storage import publish_table
from ledgerline.sources.tables import StarTables

BALANCE_SCHEMA = "table_name string, rows_read long, rows_dropped long, rows_merged long, rows_written long"


class UnbalancedTableError(RuntimeError):
    """A table was written with more or fewer rows than its input explains."""


def _written(df: DataFrame, path: str, partition_by: list[str] | None = None, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
    """Publish ``df`` without the columns that only ``counts`` need; returns the table and what was counted."""
    seen = Observation()
    observed = df.observe(seen, *[F.coalesce(F.sum(c.cast("long")), F.lit(0)).alias(name) for name, c in counts.items()])
    kept = observed.select([c for c in df.columns if not c.startswith("_")])
    return publish_table(kept, path, partition_by), seen.get


def _known(t: StarTables, rows: DataFrame) -> DataFrame:
    return rows.join(t.dim_product.select("product_code"), "product_code", "left_semi").join(
        t.dim_customer.select("customer_code"), "customer_code", "left_semi"
    )


def _clean_feed(raw: DataFrame, quarantine: DataFrame, table: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write a feed's quarantine and clean table; ``table`` says in _rows how many raw rows each of its rows stands for."""
    one = F.lit(1)
    _, dropped = _written(quarantine, f"{path}_quarantine", rows=one)
    # months stay together unless they are large; ranges would be sampled first, which computes the whole table twice
    spread = table.hint("rebalance", F.col("date"))
    clean, counts = _written(spread, path, SALES_PARTITIONS, rows=one, merged=F.col("_rows") - 1)
    return clean, {"read": raw.count(), "dropped": dropped["rows"], "merged": counts["merged"], "written": counts["rows"]}


def refresh_warehouse(spark: SparkSession, t: StarTables, base: str, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Rebuild the clean sales, clean forecast, actuals-forecast and net sales tables under ``base``.

    Returns a row per table: rows_read = rows_dropped + rows_merged +
    rows_written. Dropped rows of the feeds are in quarantine tables with their
    reason; net sales drops sales without a price or a deduction row. A rerun
    replaces every table, while readers of the last run keep theirs.
    """
    year = fiscal_year("date", start_month)
    one = F.lit(1)

    def coded(rows: DataFrame, quantity: str) -> DataFrame:
        return rows.withColumn("product_code", normalize_code("product_code")).dropna(subset=["product_code", "customer_code", quantity])

    versions = coded(t.fact_sales_monthly, "sold_quantity").groupBy(*SALES_KEY).agg(
        F.max(F.struct("loaded_at", "sold_quantity")).alias("_latest"), F.count("*").alias("_rows")
    )
    latest = versions.select(*SALES_KEY, "_latest.*", year.alias("fiscal_year"), "_rows").select(*CLEAN_SALES_COLUMNS, "_rows")
    sales, sales_counts = _clean_feed(t.fact_sales_monthly, clean_sales(t).quarantine, _known(t, latest), f"{base}/sales")

    repeats = coded(t.fact_forecast_monthly, "forecast_quantity").groupBy(*SALES_KEY, "fiscal_year", "forecast_quantity").agg(
        F.count("*").alias("_rows")
    )
    sums = repeats.groupBy(*SALES_KEY).agg(F.sum("forecast_quantity").alias("forecast_quantity"), F.sum("_rows").alias("_rows"))
    sums = sums.withColumn("fiscal_year", year).select(*CLEAN_FORECAST_COLUMNS, "_rows")
    forecasts, forecast_counts = _clean_feed(
        t.fact_forecast_monthly, clean_forecasts(t).quarantine, _known(t, sums), f"{base}/forecast"
    )

    both = sales.select(*SALES_KEY, "sold_quantity", one.alias("_s")).join(
        forecasts.select(*SALES_KEY, "forecast_quantity", one.alias("_f")), SALES_KEY, "full_outer"
    )
    both = both.withColumn("fiscal_year", year).fillna(0, ["sold_quantity", "forecast_quantity", "_s", "_f"])
    _, pair_counts = _written(both, f"{base}/actuals_forecast", ["fiscal_year"], written=one, merged=F.col("_s") * F.col("_f"))
    pair_counts |= {"read": sales_counts["written"] + forecast_counts["written"], "dropped": 0}

    prices = t.fact_gross_price.select("product_code", "fiscal_year", "gross_price")
    before = t.fact_pre_invoice_deductions.select("customer_code", "fiscal_year", "pre_invoice_discount_pct")
    after = t.fact_post_invoice_deductions.select(*SALES_KEY, post_invoice_rate("discounts_pct", "other_deductions_pct").alias("_after"))
    lines = sales.join(prices, ["product_code", "fiscal_year"], "left").join(before, ["customer_code", "fiscal_year"], "left")
    lines = lines.join(after, SALES_KEY, "left").withColumn("gross_sales", line_total("sold_quantity", "gross_price"))
    lines = lines.withColumn("net_invoice_sales", apply_discount("gross_sales", F.col("pre_invoice_discount_pct")))
    lines = lines.withColumn("net_sales", apply_discount("net_invoice_sales", F.col("_after")))
    seen = Observation()
    lines = lines.observe(seen, F.count("*").alias("read"), F.count_if(F.col("net_sales").isNull()).alias("dropped"))
    _, line_counts = _written(lines.where("net_sales IS NOT NULL"), f"{base}/net_sales", ["fiscal_year"], written=one)
    line_counts |= seen.get | {"merged": 0}

    counts = {"sales": sales_counts, "forecast": forecast_counts, "actuals_forecast": pair_counts, "net_sales": line_counts}
    rows = [(name, *(int(n[c]) for c in ("read", "dropped", "merged", "written"))) for name, n in counts.items()]
    for name, read, *parts in rows:
        if read != sum(parts):
            raise UnbalancedTableError(f"{name}: {read} rows read, but {sum(parts)} dropped, merged or written")
    return spark.createDataFrame(rows, BALANCE_SCHEMA)
