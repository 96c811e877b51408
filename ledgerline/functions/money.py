"""Exact decimal money arithmetic and percentages.

All money is DECIMAL; no double ever enters a rounded amount. Spark's
``round`` on decimals rounds half away from zero, which is the rounding the
reports use. Percentages are computed from whole numbers with integer
division, so the result is rounded exactly once from the exact ratio.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

LINE_AMOUNT = DecimalType(18, 2)
TOTAL_AMOUNT = DecimalType(28, 2)
PERCENT_1 = DecimalType(20, 1)
PERCENT_2 = DecimalType(20, 2)
UNIT_PRICE = DecimalType(15, 4)
EXACT_AMOUNT = DecimalType(38, 4)
POST_INVOICE_RATE = DecimalType(6, 4)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """``round(quantity * unit_price, 2)`` as DECIMAL(18,2)."""
    exact = _col(quantity).cast(DecimalType(20, 0)) * _col(unit_price)
    return F.round(exact, 2).cast(LINE_AMOUNT)


def apply_discount(amount: Column | str, rate: Column) -> Column:
    """``round(amount * (1 - rate), 2)`` as DECIMAL(18,2); ``rate`` is a fraction."""
    return F.round(_col(amount) * (F.lit(1).cast(DecimalType(1, 0)) - rate), 2).cast(LINE_AMOUNT)


def zero_if_null(rate: Column | str) -> Column:
    return F.coalesce(_col(rate), F.lit(0).cast(DecimalType(5, 4)))


def sum_amount(amount: Column | str) -> Column:
    """Sum of amounts as DECIMAL(28,2)."""
    return F.sum(_col(amount)).cast(TOTAL_AMOUNT)


def to_millions(amount: Column | str) -> Column:
    """Amount in millions, computed exactly and rounded half up to 2 places once."""
    exact = _col(amount).cast(TOTAL_AMOUNT) * F.lit(0.000001).cast(DecimalType(7, 6))
    return F.round(exact, 2).cast(TOTAL_AMOUNT)


def cents(amount: Column | str) -> Column:
    """A DECIMAL(_,2) amount as a whole number of cents."""
    return (_col(amount) * F.lit(100)).cast("long")


def ten_thousandths(price: Column | str) -> Column:
    """A DECIMAL(_,4) price as a whole number of ten-thousandths."""
    return (_col(price) * F.lit(10000)).cast("long")


def ratio_percent(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """``numerator * 100 / denominator`` rounded half away from zero to ``scale`` places.

    Both arguments are whole numbers (counts, cents, ...). The ratio is rounded
    from its exact value with integer arithmetic, never through a double or a
    truncated decimal quotient; a zero denominator gives NULL.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    whole = DecimalType(38, 0)
    # round(|n| * f / |d|) = floor((2 * |n| * f + |d|) / (2 * |d|)) for f = 100 * 10**scale
    two_d = F.when(d == 0, F.lit(1).cast("long")).otherwise(F.abs(d) * F.lit(2))
    m = F.abs(n) * F.lit(2 * 100 * 10**scale) + F.abs(d)
    quotient = ((m - F.pmod(m, two_d)).cast(whole) / two_d.cast(whole)).cast("long")
    signed = quotient * F.signum(n).cast("long") * F.signum(d).cast("long")
    unit = F.lit(Decimal(1).scaleb(-scale))
    return F.when(d == 0, F.lit(None)).otherwise((signed.cast(DecimalType(18, 0)) * unit).cast(DecimalType(20, scale)))


def floored_accuracy(error_pct: Column | str) -> Column:
    """Forecast accuracy: 0 when the error exceeds 100 percent, else 100 minus it; NULL stays NULL."""
    e = _col(error_pct)
    return (
        F.when(e.isNull(), F.lit(None))
        .when(e > 100, F.lit(0))
        .otherwise(F.lit(100) - e)
        .cast(PERCENT_2)
    )
