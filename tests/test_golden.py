"""Reports over the hand-made fixture, against values worked out by hand with exact decimals."""

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import LOADED, golden_tables
from ledgerline.operators import forecast, revenue
from ledgerline.operators.current import actuals_forecast
from ledgerline.plans.ingest import date_dimension


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def D(text):
    return Decimal(text)


def test_customer_transactions_round_half_up(t):
    rows = revenue.customer_transactions(t, 1, 2021, "Q4").collect()
    assert sorted((r.product_code, r.gross_price_total) for r in rows) == [("P1", D("1.01")), ("P2", D("1.01"))]


def test_customer_transactions_quarter_boundary(t):
    # May is fiscal Q3, so customer 2 has nothing in Q4
    assert revenue.customer_transactions(t, 2, 2021, "q4").count() == 0


def test_a_list_of_codes_may_not_hold_anything_else():
    assert revenue.parse_customer_codes([1, "2", Decimal(3), 1]) == [1, 2, 3]
    with pytest.raises(ValueError):
        revenue.parse_customer_codes([1, "x"])


def test_yearly_gross_sales_sums_then_rounds(t):
    rows = revenue.yearly_gross_sales(t, 1).collect()
    assert [(r.fiscal_year, r.yearly_total_gross_sales_amount) for r in rows] == [(2020, D("20.00")), (2021, D("2000002.01"))]


def test_monthly_gross_sales_rounds_then_sums(t):
    rows = revenue.monthly_gross_sales(t, "1,2,2,x,01").collect()
    got = {(r.customer_code, r.date.isoformat()): r.monthly_gross_sales_amount for r in rows}
    assert got == {
        (1, "2020-08-01"): D("20.00"),
        (1, "2020-09-01"): D("2000000.00"),
        (1, "2021-06-01"): D("2.02"),
        (2, "2020-08-01"): D("20.00"),
        (2, "2021-05-01"): D("1004000.00"),
    }


def test_net_invoice_sales_drops_lines_without_rate(t):
    values = sorted(r.net_invoice_sales for r in revenue.net_invoice_sales(t).collect())
    assert values == sorted([D("18.00"), D("1750000.00"), D("803200.00"), D("0.88"), D("0.88")])


def test_gross_sales_drops_unpriced(t):
    assert revenue.gross_sales(t).count() == 11


def test_forecast_error_per_row_and_zero_fill(t):
    row = [r for r in forecast.forecast_error(t, 2021).collect() if r.customer_code == 1][0]
    assert (row.total_sold_quantity, row.total_forecast_quantity, row.net_error, row.abs_error) == (2002, 2150, 148, 152)
    assert (row.net_error_pct, row.abs_error_pct) == (D("6.9"), D("7.07"))


@pytest.mark.parametrize(
    "year, expected",
    [
        (2020, {1: D("100.00"), 2: D("75.00"), 3: D("100.00"), 4: D("100.00"), 5: None}),
        (2021, {1: D("92.93"), 2: D("0.00"), 3: None, 4: D("100.00"), 5: D("100.00")}),
    ],
)
def test_forecast_accuracy_floor_and_zero_divisor(t, year, expected):
    rows = forecast.forecast_accuracy(t, year).collect()
    assert {r.customer_code: r[f"forecast_accuracy_{year}"] for r in rows} == expected


def test_forecast_accuracy_drop_needs_a_strict_fall(t):
    rows = forecast.forecast_accuracy_drop(t, 2020, 2021).collect()
    assert [r.customer_code for r in rows] == [1, 2]


def test_actuals_forecast_keeps_both_unmatched_sides(t):
    rows = actuals_forecast(t.fact_sales_monthly, t.fact_forecast_monthly).collect()
    assert len(rows) == 13
    assert sum(r.sold_quantity for r in rows) == 4554
    assert sum(r.forecast_quantity for r in rows) == 3090


def test_net_sales_adds_both_post_rates(t):
    values = sorted(r.net_sales for r in revenue.net_sales(t).collect())
    assert values == [D("0.75"), D("779104.00"), D("1487500.00")]


def test_waterfall_law(t):
    for r in revenue.gross_to_net_waterfall(t).collect():
        assert r.gross_sales_amount - r.pre_invoice_deductions - r.post_invoice_deductions == r.net_sales


def test_date_dimension_includes_months_without_sales(t):
    rows = date_dimension(t.fact_sales_monthly).collect()
    assert len(rows) == 11
    assert (rows[0].date, rows[-1].date) == (dt.date(2020, 8, 1), dt.date(2021, 6, 1))
    assert (rows[0].fiscal_year, rows[0].fiscal_quarter, rows[0].fiscal_month) == (2020, "Q4", 12)
    assert (rows[1].fiscal_year, rows[1].fiscal_quarter, rows[1].fiscal_month) == (2021, "Q1", 1)


def test_later_correction_replaces_a_sale(spark):
    later = LOADED + dt.timedelta(days=30)
    # a made-up correction of customer 1's September sale, and an exact repeat of another row
    extra = [
        (dt.date(2020, 9, 1), "P3", 1, 1000, 2021, later),
        (dt.date(2020, 8, 1), "P1", 2, 10, 2020, LOADED),
    ]
    from fixtures import sales_rows

    t = golden_tables(spark, sales_rows(extra))
    rows = revenue.yearly_gross_sales(t, 1).collect()
    assert [(r.fiscal_year, r.yearly_total_gross_sales_amount) for r in rows] == [(2020, D("20.00")), (2021, D("1000002.01"))]
    assert revenue.monthly_gross_sales(t, [2]).collect()[0].monthly_gross_sales_amount == D("20.00")
