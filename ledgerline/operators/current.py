"""Current versions of the raw monthly feeds, and the priced sales lines built on them.

The sales feed may deliver a (date, product_code, customer_code) key several
times: whole files twice, and corrections with a later ``loaded_at``. The
current version of a key is its row with the latest ``loaded_at``, ties going
to the larger ``sold_quantity``. That rule is a plain keyed aggregate: the
maximum of the struct ``(loaded_at, sold_quantity)``, since structs compare
field by field. Spark runs it with a partial aggregate on each input partition
before the shuffle, so repeated deliveries collapse map-side and even a key
delivered a huge number of times sends one row per task across the network;
the sort-based aggregate spills to disk rather than running out of memory.
Reports that keep several sorted copies of their rows in a task deal large
feeds to more tasks first (:func:`tasks_for`), and then combine there only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.fiscal import FISCAL_START_MONTH, fiscal_year, in_fiscal_period
from ledgerline.functions.money import line_total
from ledgerline.plans.storage import file_bytes

SALES_KEY = ["date", "product_code", "customer_code"]

#: Bytes of a feed's files and rows of it that one task sorts, whichever is reached first.
TASK_BYTES, TASK_ROWS = 10_000_000, 500_000


def tasks_for(*feeds: DataFrame) -> int | None:
    """Into how many tasks to deal the rows of the largest of ``feeds``; None if there are enough without dealing.

    Spark's own number of tasks does not grow with the feeds, so each would sort ever more rows in memory.
    Rows are counted too, since a feed that compresses well has many of them in a small file.
    """
    tasks = max(max(-(-file_bytes(feed) // TASK_BYTES), -(-feed.count() // TASK_ROWS)) for feed in feeds)
    return tasks if tasks > feeds[0].sparkSession.sparkContext.defaultParallelism else None


def dealt(rows: DataFrame, keys: list[str], tasks: int | None) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as :func:`tasks_for` says."""
    return rows.repartition(tasks, *keys) if tasks else rows


def latest_versions(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``, the loaded_at and sold_quantity of the latest version (ties to the larger quantity)."""
    winners = rows.groupBy(*key).agg(F.max(F.struct("loaded_at", "sold_quantity")).alias("_version"))
    return winners.select(
        *key,
        F.col("_version.loaded_at").alias("loaded_at"),
        F.col("_version.sold_quantity").alias("sold_quantity"),
    )


def current_sales(
    sales: DataFrame,
    *,
    where: Column | None = None,
    start_month: int = FISCAL_START_MONTH,
    deal_by: list[str] = SALES_KEY,
    tasks: int | None = None,
) -> DataFrame:
    """Current version of every sales key whose codes and quantity are present.

    Codes are kept exactly as stored. ``where`` is an optional predicate on
    ``date`` and the codes (the key columns); it is applied before the
    aggregate, so it reaches the Parquet scan. With ``tasks``, rows are first
    dealt to that many by ``deal_by``, some of the key columns, and stay there.
    Returns date, product_code, customer_code, sold_quantity, loaded_at and
    fiscal_year derived from date.
    """
    rows = sales.where(
        F.col("product_code").isNotNull()
        & F.col("customer_code").isNotNull()
        & F.col("sold_quantity").isNotNull()
    )
    if where is not None:
        rows = rows.where(where)
    return latest_versions(dealt(rows, deal_by, tasks), SALES_KEY).select(
        "date",
        "product_code",
        "customer_code",
        "sold_quantity",
        "loaded_at",
        fiscal_year("date", start_month).alias("fiscal_year"),
    )


def current_sales_in_year(sales: DataFrame, year: int, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """:func:`current_sales` of one fiscal year, filtered by a pushed-down date range."""
    return current_sales(sales, where=in_fiscal_period("date", year, start_month=start_month), start_month=start_month)


def current_forecasts(
    forecasts: DataFrame,
    *,
    where: Column | None = None,
    start_month: int = FISCAL_START_MONTH,
    deal_by: list[str] = SALES_KEY,
    tasks: int | None = None,
) -> DataFrame:
    """One forecast per (date, product_code, customer_code), codes as stored.

    Rows with a null quantity are skipped, an exact repeat of a whole row counts
    once, and distinct rows sharing a key add up. The stored fiscal year is
    replaced by the one derived from date. ``deal_by`` and ``tasks`` are those
    of :func:`current_sales`.
    """
    rows = forecasts.where(F.col("forecast_quantity").isNotNull())
    if where is not None:
        rows = rows.where(where)
    rows = rows.select("date", "fiscal_year", "product_code", "customer_code", "forecast_quantity")
    distinct_rows = dealt(rows, deal_by, tasks).distinct()
    return distinct_rows.groupBy(*SALES_KEY).agg(
        F.sum("forecast_quantity").cast("long").alias("forecast_quantity")
    ).withColumn("fiscal_year", fiscal_year("date", start_month))


def actuals_forecast(
    sales: DataFrame,
    forecasts: DataFrame,
    *,
    where: Column | None = None,
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Sold and forecast quantity of each key on one row; a missing side counts 0.

    A full outer join of current sales with current forecasts on the key. Both
    sides arrive already aggregated on the key, so the join reuses that hash
    partitioning. Returns date, fiscal_year, product_code, customer_code,
    sold_quantity, forecast_quantity, plus the booleans in_sales and
    in_forecast telling which side had the key.
    """
    tasks = tasks_for(sales, forecasts)
    s = current_sales(sales, where=where, start_month=start_month, tasks=tasks).select(
        *SALES_KEY, "sold_quantity", F.lit(True).alias("in_sales")
    )
    f = current_forecasts(forecasts, where=where, start_month=start_month, tasks=tasks).select(
        *SALES_KEY, "forecast_quantity", F.lit(True).alias("in_forecast")
    )
    joined = s.join(f, SALES_KEY, "full_outer")
    return joined.select(
        "date",
        fiscal_year("date", start_month).alias("fiscal_year"),
        "product_code",
        "customer_code",
        F.coalesce("sold_quantity", F.lit(0).cast("long")).alias("sold_quantity"),
        F.coalesce("forecast_quantity", F.lit(0).cast("long")).alias("forecast_quantity"),
        F.coalesce("in_sales", F.lit(False)).alias("in_sales"),
        F.coalesce("in_forecast", F.lit(False)).alias("in_forecast"),
    )


def priced_sales(current: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach the list price of each sale's product and fiscal year; unpriced sales drop out.

    Adds gross_price and gross_price_total = round(sold_quantity * gross_price, 2).
    """
    price = prices.select("product_code", "fiscal_year", "gross_price")
    return current.join(price, ["product_code", "fiscal_year"], "inner").withColumn(
        "gross_price_total", line_total("sold_quantity", "gross_price")
    )
