"""Reading planners' forecast spreadsheets: a line per customer and product, a column per month.

Planners fill in one sheet per market and hand it back as CSV, in a folder
named ``market=<name>``. Cells are typed by hand, so those that hold no whole
number are set aside with their place, for the planner to mend.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.spreadsheets import CSV
from ledgerline.plans.storage import publish_table

#: Columns that say what a line is about; every other column is a month, named like 2022-09.
LINE_COLUMNS = ["customer_code", "product_code", "customer"]


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The filled cells of all sheets under ``folder``: sheet, market, date, the line's columns and cell, all but date as text.

    The sheets must agree in their columns, whose order is free. Empty cells
    and cells of blanks alone are left out.
    """
    # names may hold line breaks; quotes around nothing are an empty text, which a null value of its own tells from null
    reader = spark.read.options(**CSV, multiLine=True, enforceSchema=False, mode="FAILFAST", nullValue="\0")
    columns = [name for name in reader.csv(folder).columns if name != "market"]
    months = [name for name in columns if name not in LINE_COLUMNS]
    unknown = [name for name in months if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", name)]
    missing = [name for name in LINE_COLUMNS if name not in columns]
    if unknown or missing or not months:
        raise ValueError(f"planning sheets need {LINE_COLUMNS} and months like 2022-09; missing {missing}, not understood {unknown}")
    lines = reader.schema(", ".join(f"`{name}` string" for name in [*columns, "market"])).csv(folder)
    cells = lines.select("*", F.col("_metadata.file_path").alias("sheet")).unpivot(
        ["sheet", "market", *LINE_COLUMNS], months, "month", "cell"
    )
    return cells.where(F.trim("cell") != "").select(
        "sheet", "market", F.to_date("month", "yyyy-MM").alias("date"), *LINE_COLUMNS, "cell"
    )


def import_planning_sheets(spark: SparkSession, folder: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Forecasts of all sheets under ``folder``, published at ``table_path``; unreadable cells go to ``quarantine_path``.

    Returns a row per cell with a whole number, 0 included: market, date,
    product_code, customer_code, customer and forecast_quantity. Digits with an
    optional sign count as one, blanks around them ignored. Separators don't,
    since 1,200 is a different number in different countries. A cell is also
    unreadable if its line lacks a product code or a numeric customer code.
    Lines that repeat stay repeated.
    """
    cells = read_cells(spark, folder)
    number = F.when(F.trim("cell").rlike(r"^[+-]?[0-9]+$"), F.trim("cell").try_cast("bigint"))
    customer = F.when(F.trim("customer_code").rlike("^[0-9]+$"), F.trim("customer_code").try_cast("bigint"))
    readable = number.isNotNull() & customer.isNotNull() & F.col("product_code").isNotNull()
    publish_table(cells.where(~readable), quarantine_path)
    forecasts = cells.where(readable).select(
        "market", "date", "product_code", customer.alias("customer_code"), "customer", number.alias("forecast_quantity")
    )
    return publish_table(forecasts, table_path)
