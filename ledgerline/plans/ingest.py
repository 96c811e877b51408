"""Loading jobs: raw feeds and dimensions into clean, keyed tables.

The clean sales table holds one current row per (date, product_code,
customer_code) and is partitioned by fiscal_year and month. Merging a batch of
corrections writes just the batch; the table is compacted once enough of them
have gathered. Rows that fail validation are written to a quarantine table with
their reason.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.fiscal import FISCAL_START_MONTH, fiscal_month, fiscal_quarter, fiscal_year
from ledgerline.operators.current import SALES_KEY, current_sales, latest_versions
from ledgerline.operators.quality import normalize_code, sales_rejection_reason, tidy_name
from ledgerline.plans.storage import publish_changes, publish_table, read_parts, size_of, table_parts
from ledgerline.sources.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_FORECAST_MONTHLY, FACT_SALES_MONTHLY
from ledgerline.sources.tables import StarTables

CLEAN_SALES_COLUMNS = ["date", "product_code", "customer_code", "sold_quantity", "fiscal_year", "loaded_at"]
CLEAN_SALES_SCHEMA = StructType([f for name in CLEAN_SALES_COLUMNS for f in FACT_SALES_MONTHLY.fields if f.name == name])
CLEAN_FORECAST_COLUMNS = ["date", "product_code", "customer_code", "forecast_quantity", "fiscal_year"]
CLEAN_FORECAST_SCHEMA = StructType(
    [f for name in CLEAN_FORECAST_COLUMNS for f in FACT_FORECAST_MONTHLY.fields if f.name == name]
)
SALES_QUARANTINE_SCHEMA = StructType([*FACT_SALES_MONTHLY.fields, StructField("reason", StringType(), True)])
# The clean tables are partitioned by fiscal year, then month.
SALES_PARTITIONS = ["fiscal_year", "date"]


class DuplicateKeyError(ValueError):
    """A dimension load found a key more than once and wrote nothing."""


@dataclass(frozen=True)
class IngestResult:
    table: DataFrame
    quarantine: DataFrame


def _known_codes(t: StarTables, rows: DataFrame) -> DataFrame:
    """Rows whose product and customer are in the dimensions."""
    return rows.join(t.dim_product.select("product_code"), "product_code", "left_semi").join(
        t.dim_customer.select("customer_code"), "customer_code", "left_semi"
    )


def clean_sales(
    t: StarTables, sales: DataFrame | None = None, start_month: int = FISCAL_START_MONTH
) -> IngestResult:
    """Validate raw sales rows and keep the current version of each key.

    product_code is trimmed and upper-cased; rows with a null code or quantity,
    or a code missing from its dimension, go to quarantine with their reason.
    Among valid rows the latest loaded_at wins, ties to the larger quantity.
    Whether a code is known depends on the key alone, so versions are settled
    first and only the winners are looked up in the dimensions.
    """
    checked = sales_rejection_reason(t, sales)
    raw_columns = FACT_SALES_MONTHLY.fieldNames()
    quarantine = checked.where(F.col("reason").isNotNull()).select(*raw_columns, "reason")
    raw = sales if sales is not None else t.fact_sales_monthly
    coded = raw.withColumn("product_code", normalize_code("product_code"))
    table = _known_codes(t, current_sales(coded, start_month=start_month)).select(*CLEAN_SALES_COLUMNS)
    return IngestResult(table=table, quarantine=quarantine)


def _by_month(df: DataFrame) -> DataFrame:
    # Range-partition on (month, key) before writing: each writer task holds a
    # contiguous slice of months, so the file count stays near the task count,
    # and a large month is split across several tasks by the sampled ranges
    # instead of landing in one.
    return df.repartitionByRange("date", "product_code", "customer_code")


def ingest_sales_monthly(
    spark: SparkSession,
    t: StarTables,
    table_path: str,
    quarantine_path: str,
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Build the clean sales table and its quarantine from the whole raw feed, replacing both.

    Returns the written table, read back.
    """
    result = clean_sales(t, start_month=start_month)
    publish_table(result.quarantine, quarantine_path)
    return publish_table(_by_month(result.table), table_path, SALES_PARTITIONS)


def current_rows(spark: SparkSession, table_path: str, schema: StructType, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """The latest version of every key in the table at ``table_path`` and in the batches merged into it.

    A table without newer batches has one row per key already and is read as it is.
    """
    parts = read_parts(spark, table_path, schema)
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return spark.createDataFrame([], schema)
    return _winners(reduce(DataFrame.unionByName, parts), schema, start_month)


def _winners(rows: DataFrame, schema: StructType, start_month: int) -> DataFrame:
    winners = latest_versions(rows, SALES_KEY)
    if "fiscal_year" in schema.fieldNames():
        winners = winners.withColumn("fiscal_year", fiscal_year("date", start_month))
    return winners.select(schema.fieldNames())


def _partitions(schema: StructType) -> list[str]:
    return SALES_PARTITIONS if "fiscal_year" in schema.fieldNames() else ["date"]


def upsert_versions(batch: DataFrame, table_path: str, schema: StructType, key: str) -> None:
    """Merge a batch, one sales version per key, into the table at ``table_path``.

    Only the batch's own rows are written; readers settle which version of a
    key is the latest. Merging a batch again, under its key or another, changes nothing.
    """
    publish_changes(_by_month(batch.select(schema.fieldNames())), table_path, key, _partitions(schema))


def compact_versions(
    spark: SparkSession, table_path: str, schema: StructType, start_month: int = FISCAL_START_MONTH, least_share: float = 0.25
) -> bool:
    """Write the table at ``table_path`` anew with all merged batches, once these have grown to a share of its size.

    So each row is rewritten a few times in the table's life, however many
    batches arrive. Batches merged meanwhile stay on top. Returns whether it was written.
    """
    parts = table_parts(spark, table_path)
    changes = [p for p in parts if not p.whole]
    if len(parts) < 2 or sum(size_of(spark, p) for p in changes) < least_share * sum(size_of(spark, p) for p in parts if p.whole):
        return False
    read = [spark.read.schema(schema).parquet(p.folder).select(schema.fieldNames()) for p in parts]
    rows = _winners(reduce(DataFrame.unionByName, read), schema, start_month)
    publish_table(_by_month(rows), table_path, _partitions(schema), number=parts[-1].number)
    return True


def upsert_sales_corrections(
    spark: SparkSession,
    t: StarTables,
    batch: DataFrame,
    table_path: str,
    quarantine_path: str,
    batch_id: str,
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Merge newly loaded raw sales rows into the clean sales table in place.

    The batch is validated like the full load; its invalid rows are written to
    the quarantine under ``batch_id`` (replacing an earlier run of the same
    batch), and each key keeps its latest version across table and batch.
    Applying the same batch again changes nothing. Returns the table read back.
    """
    result = clean_sales(t, sales=batch, start_month=start_month)
    publish_changes(result.quarantine, quarantine_path, batch_id)
    upsert_versions(result.table, table_path, CLEAN_SALES_SCHEMA, batch_id)
    compact_versions(spark, table_path, CLEAN_SALES_SCHEMA, start_month)
    return current_rows(spark, table_path, CLEAN_SALES_SCHEMA, start_month)


def clean_forecasts(t: StarTables, start_month: int = FISCAL_START_MONTH) -> IngestResult:
    """Validate raw forecast rows and sum each key's distinct rows.

    Invalid rows (null quantity, unknown product or customer) go to quarantine.
    """
    raw = t.fact_forecast_monthly.withColumn("_code", normalize_code("product_code"))
    products = t.dim_product.select(F.col("product_code").alias("_p")).distinct().withColumn("_kp", F.lit(True))
    customers = t.dim_customer.select(F.col("customer_code").alias("_c")).distinct().withColumn("_kc", F.lit(True))
    flagged = raw.join(products, raw["_code"] == products["_p"], "left").join(
        customers, raw["customer_code"] == customers["_c"], "left"
    )
    reason = (
        F.when(F.col("forecast_quantity").isNull(), F.lit("null_quantity"))
        .when(F.col("_kp").isNull(), F.lit("unknown_product"))
        .when(F.col("_kc").isNull(), F.lit("unknown_customer"))
    )
    checked = flagged.withColumn("reason", reason)
    raw_columns = FACT_FORECAST_MONTHLY.fieldNames()
    quarantine = checked.where(F.col("reason").isNotNull()).select(*raw_columns, "reason")
    valid = t.fact_forecast_monthly.where(F.col("forecast_quantity").isNotNull())
    sums = (
        valid.withColumn("product_code", normalize_code("product_code"))
        .select(*raw_columns)
        .distinct()
        .groupBy(*SALES_KEY)
        .agg(F.sum("forecast_quantity").cast("long").alias("forecast_quantity"))
        .withColumn("fiscal_year", fiscal_year("date", start_month))
    )
    table = _known_codes(t, sums).select(*CLEAN_FORECAST_COLUMNS)
    return IngestResult(table=table, quarantine=quarantine)


def ingest_forecast_monthly(
    spark: SparkSession,
    t: StarTables,
    table_path: str,
    quarantine_path: str,
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Build the clean forecast table and its quarantine, replacing both; returns the table read back."""
    result = clean_forecasts(t, start_month)
    publish_table(result.quarantine, quarantine_path)
    return publish_table(_by_month(result.table), table_path, SALES_PARTITIONS)


def _fail_on_repeated_key(df: DataFrame, key: str, what: str) -> None:
    repeated = df.groupBy(key).count().where(F.col("count") > 1).select(key).limit(5).collect()
    if repeated:
        shown = ", ".join(repr(r[0]) for r in repeated)
        raise DuplicateKeyError(f"{what}: {key} occurs more than once (e.g. {shown}); nothing was written")


def tidy_customers(customers: DataFrame) -> DataFrame:
    """The customer dimension with tidied names; every other column unchanged."""
    return customers.select(*[tidy_name("customer").alias(c) if c == "customer" else F.col(c) for c in DIM_CUSTOMER.fieldNames()])


def tidy_products(products: DataFrame) -> DataFrame:
    """The product dimension with normalized codes and tidied names."""
    out = []
    for c in DIM_PRODUCT.fieldNames():
        if c == "product_code":
            out.append(normalize_code(c).alias(c))
        elif c == "product":
            out.append(tidy_name(c).alias(c))
        else:
            out.append(F.col(c))
    return products.select(*out)


def load_dim_customer(spark: SparkSession, t: StarTables, table_path: str) -> DataFrame:
    """Tidy customer names, check the key is unique, and write the dimension.

    Raises :class:`DuplicateKeyError` and writes nothing if a customer_code repeats.
    """
    tidy = tidy_customers(t.dim_customer)
    _fail_on_repeated_key(tidy, "customer_code", "dim_customer")
    return publish_table(tidy, table_path)


def load_dim_product(spark: SparkSession, t: StarTables, table_path: str) -> DataFrame:
    """Normalize product codes, tidy names, check the key is unique, and write the dimension.

    Raises :class:`DuplicateKeyError` and writes nothing if two rows end with the same code.
    """
    tidy = tidy_products(t.dim_product)
    _fail_on_repeated_key(tidy, "product_code", "dim_product")
    return publish_table(tidy, table_path)


def add_fiscal_columns(sales: DataFrame, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Every raw sales row with fiscal_year re-derived from date and a fiscal_quarter added."""
    return sales.withColumn("fiscal_year", fiscal_year("date", start_month)).withColumn(
        "fiscal_quarter", fiscal_quarter("date", start_month)
    )


def date_dimension(sales: DataFrame, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """One row per calendar month from the first to the last month of ``sales``, with fiscal attributes.

    The range comes from one global min/max aggregate (a single row), and the
    months are generated from it, so months without sales are included.
    """
    bounds = sales.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    months = bounds.select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("date")
    )
    return months.select(
        "date",
        fiscal_year("date", start_month).alias("fiscal_year"),
        fiscal_quarter("date", start_month).alias("fiscal_quarter"),
        fiscal_month("date", start_month).alias("fiscal_month"),
    )


def build_date_dimension(
    spark: SparkSession, sales: DataFrame, table_path: str, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Write the month table and return it read back."""
    return publish_table(date_dimension(sales, start_month), table_path)
