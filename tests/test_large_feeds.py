"""Reports over feeds that are too large for Spark's own number of tasks."""

import pytest

from conftest import data_dir
from ledgerline.operators import current, forecast, planning, returns
from ledgerline.plans.storage import file_bytes
from ledgerline.sources.tables import StarTables

TASKS = 40


@pytest.fixture
def tables(spark):
    return StarTables.from_path(spark, data_dir("sf0.001"))


@pytest.fixture
def as_if_large(tables, monkeypatch):
    """Call it to have the small feeds dealt to 40 tasks."""
    size = max(file_bytes(tables.fact_sales_monthly), file_bytes(tables.fact_forecast_monthly))
    return lambda: monkeypatch.setattr(current, "TASK_BYTES", -(-size // TASKS))


def rows(df):
    return sorted(map(str, df.collect()))


def exchanges(df, capsys):
    """Keys and ways of all exchanges that deal rows by hash; a plan that has run is shown twice."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    return [line.split("hashpartitioning", 1)[1] for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_actuals_meet_forecasts_in_tasks_that_grow_with_the_feeds(tables, as_if_large, capsys):
    feeds = tables.fact_sales_monthly, tables.fact_forecast_monthly
    before = rows(current.actuals_forecast(*feeds))
    as_if_large()
    joined = current.actuals_forecast(*feeds)
    assert rows(joined) == before
    found = exchanges(joined, capsys)
    assert len(found) == 2 and all(f", {current.tasks_for(*feeds)}), REPARTITION_BY_NUM" in e for e in found)


def test_many_rows_in_small_files_are_dealt_to_more_tasks(spark, tmp_path):
    tasks = 2 * spark.sparkContext.defaultParallelism
    spark.range(tasks * 500_000).selectExpr("1 AS sold_quantity").write.parquet(f"{tmp_path}/feed")
    feed = spark.read.parquet(f"{tmp_path}/feed")
    assert file_bytes(feed) < current.TASK_BYTES
    assert current.tasks_for(feed) == tasks


def test_monthly_accuracy_is_the_same_over_large_feeds(tables, as_if_large, capsys):
    before = rows(forecast.forecast_accuracy_by_month(tables))
    as_if_large()
    report = forecast.forecast_accuracy_by_month(tables)
    assert rows(report) == before
    assert sum("REPARTITION_BY_NUM" in e for e in exchanges(report, capsys)) == 2


def test_value_added_sorts_in_tasks_that_grow_with_the_feeds(tables, as_if_large, capsys):
    before = rows(planning.forecast_value_added(tables, 2023))
    as_if_large()
    report = planning.forecast_value_added(tables, 2023)
    assert rows(report) == before
    found = exchanges(report, capsys)
    assert sum("REPARTITION_BY_NUM" in e for e in found) == 2
    assert not any("date" in e for e in found)  # months do not move again


def test_returns_are_matched_in_tasks_that_grow_with_the_feed(tables, as_if_large, capsys):
    before = rows(returns.match_returns(tables))
    as_if_large()
    report = returns.match_returns(tables)
    assert rows(report) == before
    found = exchanges(report, capsys)
    assert len(found) == 1 and "REPARTITION_BY_NUM" in found[0]
