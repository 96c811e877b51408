"""A small hand-made star schema (all names, codes and numbers are made up for the tests).

It pins down rounding order, ties, missing lookups, fiscal boundaries and
zero forecasts. Every row is loaded once at the same instant unless a test
adds more versions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.sources.schemas import TABLE_SCHEMAS
from ledgerline.sources.tables import StarTables

LOADED = dt.datetime(2021, 9, 15, 8, 0, 0)

CUSTOMERS = [
    (1, "Alder", "India", "APAC"),
    (2, "Birch", "Japan", "APAC"),
    (3, "Cedar", "Korea", "APAC"),
    (4, "Dune", "Nepal", "APAC"),
    (5, "Alder", "USA", "NA"),
]

PRODUCTS = [
    ("P1", "Storage", "Flash", "Standard"),
    ("P2", "Storage", "Flash", "Plus"),
    ("P3", "Storage", "Disk", "Standard"),
    ("P4", "Storage", "Tape", "Standard"),
]

PRICES = [("P1", 2020, "2.0000"), ("P1", 2021, "1.0050"), ("P2", 2021, "1.0050"), ("P3", 2021, "1000.0000")]

# date, product, customer, sold (None: no sale), forecast (None: no forecast), post-invoice rates
LINES = [
    ("2020-08-01", "P1", 1, 10, 10, None),
    ("2020-08-01", "P1", 2, 10, 8, None),
    ("2020-08-01", "P1", 3, 10, 10, None),
    ("2020-08-01", "P1", 4, 10, 10, None),
    ("2020-08-01", "P1", 5, 10, None, None),
    ("2020-09-01", "P3", 1, 2000, 2100, ("0.10", "0.05")),
    ("2021-05-01", "P3", 2, 1004, 400, ("0.02", "0.01")),
    ("2021-05-01", "P3", 3, 996, 0, None),
    ("2021-05-01", "P3", 4, 500, 500, None),
    ("2021-06-01", "P1", 1, 1, None, ("0.10", "0.05")),
    ("2021-06-01", "P2", 1, 1, None, None),
    ("2021-06-01", "P4", 5, 2, 2, None),
    ("2021-07-01", "P1", 1, None, 50, None),
]

PRE_INVOICE = [(1, 2020, "0.1000"), (1, 2021, "0.1250"), (2, 2021, "0.2000")]


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _fiscal_year(day: dt.date) -> int:
    return day.year + 1 if day.month >= 9 else day.year


def sales_rows(extra: list[tuple] | None = None) -> list[tuple]:
    rows = [
        (_day(d), p, c, q, _fiscal_year(_day(d)), LOADED) for d, p, c, q, _, _ in LINES if q is not None
    ]
    return rows + (extra or [])


def golden_tables(spark, sales: list[tuple] | None = None) -> StarTables:
    def frame(name, rows):
        return spark.createDataFrame(rows, TABLE_SCHEMAS[name])

    return StarTables(
        dim_customer=frame(
            "dim_customer", [(c, n, "Store", "Retailer", m, f"{r}-1", r) for c, n, m, r in CUSTOMERS]
        ),
        dim_product=frame("dim_product", [(p, d, "Drives", "Media", n, v) for p, d, n, v in PRODUCTS]),
        fact_sales_monthly=frame("fact_sales_monthly", sales if sales is not None else sales_rows()),
        fact_forecast_monthly=frame(
            "fact_forecast_monthly",
            [(_day(d), _fiscal_year(_day(d)), p, c, f) for d, p, c, _, f, _ in LINES if f is not None],
        ),
        fact_gross_price=frame("fact_gross_price", [(p, y, Decimal(v)) for p, y, v in PRICES]),
        fact_manufacturing_cost=frame("fact_manufacturing_cost", []),
        fact_pre_invoice_deductions=frame("fact_pre_invoice_deductions", [(c, y, Decimal(v)) for c, y, v in PRE_INVOICE]),
        fact_post_invoice_deductions=frame(
            "fact_post_invoice_deductions",
            [(c, p, _day(d), Decimal(r[0]), Decimal(r[1])) for d, p, c, _, _, r in LINES if r is not None],
        ),
        fact_freight_cost=frame("fact_freight_cost", []),
    )
