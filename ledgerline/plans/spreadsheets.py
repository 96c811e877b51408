"""Exporting priced sales lines as CSV files that spreadsheet programs open, with a manifest read back from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import sum_amount
from ledgerline.operators.current import SALES_KEY, current_sales, priced_sales
from ledgerline.plans.storage import new_part, table_parts, written_out
from ledgerline.sources.tables import StarTables

#: Lines in a file, without its header; spreadsheets hold 1,048,576 rows.
FILE_LINES = 1_000_000

FOLDERS = ["market", "fiscal_year"]
COLUMNS = {
    "date": "date",
    "customer_code": "bigint",
    "customer": "string",
    "product_code": "string",
    "product": "string",
    "variant": "string",
    "sold_quantity": "bigint",
    "gross_price": "decimal(15,4)",
    "gross_price_total": "decimal(18,2)",
}

#: Quotes are doubled, as spreadsheets do, and white space around a value belongs to it.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}

#: At the start of a file, this tells spreadsheets that it is UTF-8.
BYTE_ORDER_MARK = "﻿"


def into_files(lines: DataFrame, file_lines: int) -> DataFrame:
    """``lines`` with the number of each one's _file in its folder."""
    # an even deal may fill some files a little more than others, so it leaves them room
    files = F.ceil(F.count("*") / (0.9 * file_lines)).cast("int").alias("_files")
    # there is one count per folder: it goes to the lines, which need not move to meet it
    dealt = lines.join(F.broadcast(lines.groupBy(*FOLDERS).agg(files)), FOLDERS)
    return dealt.withColumn("_file", F.pmod(F.xxhash64(*SALES_KEY), F.col("_files")))


def export_sales(spark: SparkSession, t: StarTables, path: str, file_lines: int = FILE_LINES) -> DataFrame:
    """Write all priced sales lines to CSV files in a folder per market and fiscal year; returns the manifest.

    No file has over ``file_lines`` lines: larger groups are dealt evenly into
    as many files as they need, which also spreads them over tasks. Every
    export goes to a new folder under ``path``, and the latest complete one counts.
    """
    lines = (
        priced_sales(current_sales(t.fact_sales_monthly), t.fact_gross_price)
        .join(t.dim_product.select("product_code", "product", "variant"), "product_code")
        .join(t.dim_customer.select("customer_code", "customer", "market"), "customer_code")
        .select(*FOLDERS, *COLUMNS)
    )
    folder = new_part(spark, path, whole=True)
    with written_out(lines) as lines:
        dealt = into_files(lines, file_lines).repartition(*FOLDERS, "_file")
        first, *others = COLUMNS
        marked = dealt.sortWithinPartitions(*FOLDERS, "_file", *SALES_KEY).select(
            *FOLDERS, F.col(first).alias(BYTE_ORDER_MARK + first), *others
        )
        marked.write.partitionBy(*FOLDERS).option("maxRecordsPerFile", file_lines).options(**CSV).csv(folder)
    return manifest(spark, path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the latest export under ``path``, each with the name of its _file."""
    folder = table_parts(spark, path)[-1].folder
    schema = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items()) + ", market string, fiscal_year int"
    # names may hold line breaks; quotes around nothing are an empty text, which a null value of its own tells from null
    reader = spark.read.schema(schema).options(**CSV, multiLine=True, mode="FAILFAST", nullValue="\0")
    files = reader.csv(folder)
    return files.select("*", F.col("_metadata.file_path").alias("_file"))


def manifest(spark: SparkSession, path: str) -> DataFrame:
    """Files, lines, units and amount per market and fiscal year, as the files of the latest export have them."""
    per_file = read_export(spark, path).groupBy(*FOLDERS, "_file").agg(
        F.count("*").alias("lines"), F.sum("sold_quantity").alias("sold_quantity"), F.sum("gross_price_total").alias("amount")
    )
    return per_file.groupBy(*FOLDERS).agg(
        F.count("*").alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("sold_quantity").alias("sold_quantity"),
        sum_amount("amount").alias("gross_sales_amount"),
    )
