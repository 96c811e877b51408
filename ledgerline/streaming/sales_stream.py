"""Structured Streaming jobs over the sales feed.

The feed is a folder of Parquet files that land in arrival order; the file
source picks them up in that order, ``max_files_per_trigger`` at a time.
Progress lives in the checkpoint location, so a restarted query resumes after
the last committed micro-batch. A micro-batch writes only its own rows, under
a key of its own, so a batch replayed after a failure takes its own place.

A feed may also be a single file that is replaced in place. The file source
reads a name once, so each content of such a file is a ``delivery`` of its own
name, with progress of its own. What an earlier delivery already had changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StructField, StructType

from ledgerline.functions.fiscal import FISCAL_START_MONTH, fiscal_year
from ledgerline.functions.money import line_total, sum_amount
from ledgerline.operators.quality import MICROS_PER_DAY, lag_micros, whole_days
from ledgerline.operators.current import SALES_KEY, latest_versions
from ledgerline.plans.ingest import CLEAN_SALES_SCHEMA, clean_sales, compact_versions, current_rows, upsert_versions
from ledgerline.plans.storage import publish_changes, publish_table, read_parts, read_published, table_parts
from ledgerline.sources.schemas import FACT_SALES_MONTHLY
from ledgerline.sources.tables import StarTables

LATE_ROW_SCHEMA = StructType([*FACT_SALES_MONTHLY.fields, StructField("lag_days", IntegerType(), True)])
MONTHLY_GROSS_SCHEMA = StructType(
    [
        StructField("date", DateType(), True),
        StructField("customer_code", LongType(), True),
        StructField("monthly_gross_sales_amount", DecimalType(28, 2), True),
    ]
)
VERSION_COLUMNS = ["date", "product_code", "customer_code", "sold_quantity", "loaded_at"]
VERSION_SCHEMA = StructType([f for name in VERSION_COLUMNS for f in FACT_SALES_MONTHLY.fields if f.name == name])


def read_sales_feed(
    spark: SparkSession,
    feed_path: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """The raw sales feed in folder ``feed_path`` as a streaming DataFrame with the declared schema.

    ``file_pattern`` (a glob on file names) picks the feed's files when the
    folder holds other files too.
    """
    reader = spark.readStream.schema(FACT_SALES_MONTHLY)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(feed_path)


def _run(feed: DataFrame, write_batch, checkpoint_path: str, delivery: str, available_now: bool) -> StreamingQuery:
    """Start ``write_batch(batch, key)`` on the feed; a key names a micro-batch for good."""
    progress = f"{checkpoint_path}/{delivery}" if delivery else checkpoint_path
    writer = feed.writeStream.foreachBatch(lambda batch, number: write_batch(batch, f"{delivery}_{number}"))
    writer = writer.option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_sales_ingest(
    spark: SparkSession,
    t: StarTables,
    feed_path: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    delivery: str = "",
    available_now: bool = True,
    start_month: int = FISCAL_START_MONTH,
) -> StreamingQuery:
    """Upsert each micro-batch of the raw feed into the clean sales table.

    Validation and the version rule are those of the batch load, so once the
    feed is drained the table equals a full load of every row delivered.
    Invalid rows go to the quarantine under the micro-batch's key.
    """

    def merge_batch(batch: DataFrame, key: str) -> None:
        result = clean_sales(t, sales=batch, start_month=start_month)
        publish_changes(result.quarantine, quarantine_path, key)
        upsert_versions(result.table, table_path, CLEAN_SALES_SCHEMA, key)
        compact_versions(spark, table_path, CLEAN_SALES_SCHEMA, start_month)

    feed = read_sales_feed(spark, feed_path, max_files_per_trigger, file_pattern)
    return _run(feed, merge_batch, checkpoint_path, delivery, available_now)


def late_rows(feed: DataFrame, late_after_days: int = 45) -> DataFrame:
    """Rows loaded more than ``late_after_days`` after their month ended, with lag_days."""
    lag = lag_micros()
    return feed.where(lag > F.lit(late_after_days * MICROS_PER_DAY)).withColumn("lag_days", whole_days(lag))


def stream_late_arrivals(
    spark: SparkSession,
    feed_path: str,
    alerts_path: str,
    checkpoint_path: str,
    *,
    late_after_days: int = 45,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    delivery: str = "",
    available_now: bool = True,
) -> StreamingQuery:
    """Append every late raw row, unchanged plus lag_days, to the alert table.

    A row that repeats in the feed is flagged as often as it was delivered. If
    the feed is a file that was replaced, rows flagged in an earlier delivery are not flagged again.
    """

    def append_late(batch: DataFrame, key: str) -> None:
        late = late_rows(batch, late_after_days).select(LATE_ROW_SCHEMA.fieldNames())
        if delivery:
            own = f"{delivery}_"
            for part in table_parts(spark, alerts_path):
                if not part.key.startswith(own):
                    late = late.exceptAll(spark.read.schema(LATE_ROW_SCHEMA).parquet(part.folder))
        publish_changes(late, alerts_path, key)

    feed = read_sales_feed(spark, feed_path, max_files_per_trigger, file_pattern)
    return _run(feed, append_late, checkpoint_path, delivery, available_now)


def stream_monthly_gross_sales(
    spark: SparkSession,
    prices: DataFrame,
    feed_path: str,
    versions_path: str,
    totals_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    delivery: str = "",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep monthly gross sales per customer current as the feed streams in.

    Each micro-batch (1) merges its rows into the table of current versions
    per key, codes as stored, which is the query's state, and (2) works out the
    totals of just the months the batch touched from that state and adds them
    to the totals table, where the latest totals of a month count. A newer
    version of a key thus replaces the older one's contribution however late it arrives.
    """
    price = prices.select("product_code", "fiscal_year", "gross_price")

    def merge_batch(batch: DataFrame, key: str) -> None:
        rows = batch.where(
            F.col("product_code").isNotNull() & F.col("customer_code").isNotNull() & F.col("sold_quantity").isNotNull()
        )
        upsert_versions(latest_versions(rows, SALES_KEY), versions_path, VERSION_SCHEMA, key)
        # the months are partitions, so only theirs are read
        months = rows.select("date").distinct()
        touched = current_rows(spark, versions_path, VERSION_SCHEMA).join(months, "date", "left_semi")
        totals = (
            touched.withColumn("fiscal_year", fiscal_year("date"))
            .join(price, ["product_code", "fiscal_year"])
            .withColumn("line_total", line_total("sold_quantity", "gross_price"))
            .groupBy("date", "customer_code")
            .agg(sum_amount("line_total").alias("monthly_gross_sales_amount"))
        )
        publish_changes(totals, totals_path, key)
        compact_versions(spark, versions_path, VERSION_SCHEMA)

    feed = read_sales_feed(spark, feed_path, max_files_per_trigger, file_pattern)
    return _run(feed, merge_batch, checkpoint_path, delivery, available_now)


def read_monthly_gross_sales(spark: SparkSession, totals_path: str) -> DataFrame:
    """The totals table written by :func:`stream_monthly_gross_sales`: the latest totals of each month."""
    parts = [part.withColumn("_part", F.lit(i)) for i, part in enumerate(read_parts(spark, totals_path, MONTHLY_GROSS_SCHEMA))]
    if not parts:
        return spark.createDataFrame([], MONTHLY_GROSS_SCHEMA)
    rows = reduce(DataFrame.unionByName, parts)
    latest = rows.groupBy("date").agg(F.max("_part").alias("_part"))
    return rows.join(latest, ["date", "_part"]).select(MONTHLY_GROSS_SCHEMA.fieldNames())


def stream_sales_history(
    spark: SparkSession,
    feed_path: str,
    versions_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    delivery: str = "",
    available_now: bool = True,
) -> StreamingQuery:
    """Store every quantity ever delivered for a key with the time it was loaded, each micro-batch writing its own rows.

    Rows with a null code or quantity are skipped, and codes stay as stored.
    """

    def add_versions(batch: DataFrame, key: str) -> None:
        publish_changes(known_quantities(batch).repartitionByRange(*SALES_KEY), versions_path, key, ["date"])

    feed = read_sales_feed(spark, feed_path, max_files_per_trigger, file_pattern)
    return _run(feed, add_versions, checkpoint_path, delivery, available_now)


def known_quantities(rows: DataFrame) -> DataFrame:
    """One quantity, the largest, per key and time of loading (``VERSION_COLUMNS``)."""
    complete = rows.dropna(subset=["product_code", "customer_code", "sold_quantity"])
    return complete.groupBy(*SALES_KEY, "loaded_at").agg(F.max("sold_quantity").alias("sold_quantity")).select(VERSION_COLUMNS)


def compact_history(spark: SparkSession, versions_path: str) -> None:
    """Write the stored history as one table, repeated deliveries once.

    Deliveries that changed nothing stay: one that arrives late may still come between them.
    """
    parts = table_parts(spark, versions_path)
    if len(parts) > 1:
        known = known_quantities(read_published(spark, versions_path, VERSION_SCHEMA))
        publish_table(known.repartitionByRange(*SALES_KEY), versions_path, ["date"], number=parts[-1].number)


def sales_history(spark: SparkSession, versions_path: str) -> DataFrame:
    """Every version of each sales figure with the time it was in force, from valid_from until before valid_to.

    A version starts when a key's quantity changes; valid_to is null while it
    is in force. The sales known at a time are the versions then in force.
    """
    known = known_quantities(read_published(spark, versions_path, VERSION_SCHEMA))
    in_order = Window.partitionBy(*SALES_KEY).orderBy("loaded_at")
    before = F.lag("sold_quantity").over(in_order)
    changes = known.withColumn("_before", before).where("_before IS NULL OR _before != sold_quantity")
    return changes.select(
        *SALES_KEY, "sold_quantity", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to")
    )
