"""Fiscal calendar as Spark column expressions.

The fiscal year runs from September to August and is named for the calendar
year it ends in: Q1 is Sep-Nov, Q2 Dec-Feb, Q3 Mar-May, Q4 Jun-Aug. Shifting a
month forward by ``(13 - start_month) % 12`` months maps the fiscal calendar
onto the calendar one, so every value below is a built-in expression that
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 9


def _shift(start_month: int) -> int:
    if not 1 <= start_month <= 12:
        raise ValueError(f"start_month must be 1..12, got {start_month}")
    return (13 - start_month) % 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(date: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal year of a date, named for the calendar year the fiscal year ends in."""
    return F.year(F.add_months(_col(date), _shift(start_month))).cast("int")


def fiscal_quarter(date: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal quarter of a date as the text ``'Q1'`` to ``'Q4'``."""
    return F.concat(F.lit("Q"), F.quarter(F.add_months(_col(date), _shift(start_month))).cast("string"))


def fiscal_month(date: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Month number within the fiscal year, 1 for its first month to 12 for its last."""
    return F.month(F.add_months(_col(date), _shift(start_month))).cast("int")


def fiscal_year_start(year: int, start_month: int = FISCAL_START_MONTH) -> dt.date:
    """First day of fiscal ``year``."""
    first_calendar_year = year if start_month == 1 else year - 1
    return dt.date(first_calendar_year, start_month, 1)


def _add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def fiscal_period_bounds(
    year: int, quarter: str | None = None, start_month: int = FISCAL_START_MONTH
) -> tuple[dt.date, dt.date]:
    """Half-open date range ``[start, end)`` of a fiscal year, or of one of its quarters."""
    start = fiscal_year_start(year, start_month)
    if quarter is None:
        return start, _add_months(start, 12)
    q = normalize_quarter(quarter)
    begin = _add_months(start, 3 * (q - 1))
    return begin, _add_months(begin, 3)


def normalize_quarter(quarter: str | int) -> int:
    """Quarter argument as 1..4; accepts 4, '4', 'Q4' and 'q4'."""
    text = str(quarter).strip().upper()
    if text.startswith("Q"):
        text = text[1:]
    if text not in {"1", "2", "3", "4"}:
        raise ValueError(f"not a fiscal quarter: {quarter!r}")
    return int(text)


def in_fiscal_period(
    date: Column | str,
    year: int,
    quarter: str | None = None,
    start_month: int = FISCAL_START_MONTH,
) -> Column:
    """Predicate for dates inside a fiscal year or quarter.

    Written as a date range rather than ``fiscal_year(date) == year`` so that
    it reaches the Parquet scan as a pushed filter and prunes row groups and
    ``fiscal_year`` partitions.
    """
    start, end = fiscal_period_bounds(year, quarter, start_month)
    d = _col(date)
    return (d >= F.lit(start)) & (d < F.lit(end))


def with_fiscal_year(df, date_col: str = "date", start_month: int = FISCAL_START_MONTH):
    """Add (or replace) ``fiscal_year`` derived from the month of ``date_col``."""
    return df.withColumn("fiscal_year", fiscal_year(date_col, start_month))


def month_start(date: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(_col(date), "month")
