"""Reports and loads on hand-made rows: returns, cost rates, rolling accuracy and other fiscal calendars."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import LOADED, golden_tables, sales_rows
from ledgerline.functions.fiscal import in_fiscal_period
from ledgerline.operators import forecast, models, revenue
from ledgerline.operators.current import current_forecasts, current_sales
from ledgerline.plans import ingest, storage
from ledgerline.sources.schemas import TABLE_SCHEMAS
from ledgerline.sources.tables import StarTables

JUNE = dt.date(2021, 6, 1)


def _sale(product, quantity):
    return (JUNE, product, 1, quantity, 2021, LOADED)


def test_freight_is_a_rate_of_rounded_net_sales(spark):
    t = golden_tables(spark)
    rates = [("India", 2021, Decimal("0.0100"), Decimal("0.0050"))]
    t = t.replace(fact_freight_cost=spark.createDataFrame(rates, TABLE_SCHEMAS["fact_freight_cost"]))
    rows = {(r.market, r.fiscal_year): r for r in revenue.freight_cost_by_market(t).collect()}
    # 2,000,000.00 less 12.5 % less 15 %, and two lines of 1.01 that end at 0.75 and 0.88
    india = rows["India", 2021]
    assert (india.net_sales, india.freight_cost, india.other_cost, india.total_cost) == tuple(
        map(Decimal, ("1487501.63", "14875.02", "7437.51", "22312.53"))
    )
    assert rows["India", 2020].net_sales == Decimal("18.00") and rows["India", 2020].cost_share is None


def test_rolling_accuracy_covers_three_calendar_months(spark):
    rows = forecast.forecast_accuracy_by_month(golden_tables(spark)).collect()
    got = {(r.market, r.date.isoformat()): (r.forecast_accuracy, r.rolling_accuracy) for r in rows}
    assert got["Japan", "2020-08-01"] == (Decimal("75.00"), Decimal("75.00"))
    assert got["India", "2020-09-01"] == (Decimal("95.24"), Decimal("95.26"))  # 100 of 2,100; with August 100 of 2,110
    assert got["India", "2021-06-01"] == (None, None)  # nothing forecast, and no rows in April and May
    assert got["India", "2021-07-01"] == (Decimal("0.00"), Decimal("0.00"))


def test_merging_keeps_the_tables_fiscal_calendar(spark, tmp_path):
    t, table, bad = golden_tables(spark), str(tmp_path / "table"), str(tmp_path / "bad")
    first = ingest.ingest_sales_monthly(spark, t, table, bad, start_month=4)
    keys = first.count()
    later = [(*row[:3], 7, row[4], LOADED + dt.timedelta(days=1)) for row in sales_rows()]
    batch = spark.createDataFrame(later, TABLE_SCHEMAS["fact_sales_monthly"])
    merged = ingest.upsert_sales_corrections(spark, t, batch, table, f"{bad}-2", "b", start_month=4)
    assert merged.count() == keys and {r.sold_quantity for r in merged.collect()} == {7}


def test_a_price_of_zero_is_no_point_of_the_elasticity(spark):
    t = golden_tables(spark, [(dt.date(2020, 8, 1), "P1", 1, 5, 2020, LOADED), _sale("P1", 5)])
    prices = [("P1", 2020, Decimal("2.0000")), ("P1", 2021, Decimal("0.0000"))]
    t = t.replace(fact_gross_price=spark.createDataFrame(prices, TABLE_SCHEMAS["fact_gross_price"]))
    assert models.price_elasticity_by_segment(t).count() == 0


def test_demand_forecast_covers_all_forecast_and_sold_units(spark):
    t = StarTables.from_path(spark, data_dir("sf0.01"))
    out = models.demand_forecast_model(t, 2024).agg(F.sum("stored_forecast_quantity"), F.sum("sold_quantity")).first()
    year = in_fiscal_period("date", 2024)
    stored = current_forecasts(t.fact_forecast_monthly, where=year).agg(F.sum("forecast_quantity")).first()[0]
    sold = current_sales(t.fact_sales_monthly, where=year).agg(F.sum("sold_quantity")).first()[0]
    assert tuple(out) == (stored, sold)


def test_a_job_finds_its_folder_again(spark):
    folder = storage.job_dir(spark, "stream", "/data/feed/")
    assert folder == storage.job_dir(spark, "stream", "/data/feed") != storage.job_dir(spark, "stream", "/data/other")
    assert spark.sparkContext.applicationId not in folder
