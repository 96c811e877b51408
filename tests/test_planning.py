"""Planning reports on small made-up feeds with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from fixtures import golden_tables
from ledgerline.operators import planning, reach, recommend
from ledgerline.operators.current import current_sales
from ledgerline.plans import spreadsheets, warehouse
from ledgerline.sources.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_FORECAST_MONTHLY, FACT_GROSS_PRICE, FACT_SALES_MONTHLY
from ledgerline.sources.tables import StarTables
from conftest import data_dir

MAY = dt.date(2021, 5, 1)


def feeds(spark, sales=(), forecasts=()):
    return golden_tables(spark).replace(
        fact_sales_monthly=spark.createDataFrame(list(sales), FACT_SALES_MONTHLY),
        fact_forecast_monthly=spark.createDataFrame(list(forecasts), FACT_FORECAST_MONTHLY),
    )


def test_restated_month(spark):
    in_time, closing, late = dt.datetime(2021, 6, 9), dt.datetime(2021, 7, 16), dt.datetime(2021, 7, 16, 0, 0, 1)
    rows = [
        (MAY, "P3", 1, 5, 2021, in_time),  # corrected after the closing: 5,000 then, 3,000 now
        (MAY, "P3", 1, 3, 2021, late),
        (MAY, "P3", 2, 4, 2021, closing),  # just in time
        (MAY, "P3", 3, 2, 2021, late),  # late
        (MAY, "P4", 1, 9, 2021, in_time),  # has no price
    ]
    (row,) = planning.restate_closed_months(feeds(spark, rows)).collect()
    assert tuple(row) == (MAY, Decimal(9000), Decimal(2000), Decimal(-2000), Decimal(9000))


def test_safety_stock_covers_all_but_the_allowed_months(spark):
    loaded = dt.datetime(2022, 1, 1)
    month = lambda i: dt.date(2020 + (8 + i) // 12, (8 + i) % 12 + 1, 1)
    sales = [(month(i), "P1", 1, 100 + 10 * i, 2021, loaded) for i in range(3)] + [(month(0), "P2", 1, 7, 2021, loaded)]
    forecasts = [(month(i), 2021, "P1", 2, 100) for i in range(4)] + [(month(0), 2021, "P3", 1, 5)]
    t = feeds(spark, sales, forecasts)
    found = {r.product_code: (r.short_months, r.safety_stock) for r in planning.safety_stock_by_product(t, 2022).collect()}
    assert found == {"P1": (2, 10), "P2": (1, 0), "P3": (0, 0)}  # one month of 24 may exceed the stock
    found = {r.product_code: r.safety_stock for r in planning.safety_stock_by_product(t, 2022, service_level=1.0).collect()}
    assert found == {"P1": 20, "P2": 7, "P3": 0}


def test_value_added_compares_with_last_year(spark):
    loaded, before = dt.datetime(2021, 7, 1), dt.date(2020, 5, 1)
    sales = [(MAY, "P1", 1, 10, 2021, loaded), (before, "P1", 1, 4, 2020, loaded), (before, "P2", 1, 3, 2020, loaded), (before, "P1", 2, 0, 2020, loaded)]
    forecasts = [(MAY, 2021, "P1", 1, 12), (before, 2020, "P1", 1, 99)]
    found = {r.customer_code: tuple(r)[3:] for r in planning.forecast_value_added(feeds(spark, sales, forecasts), 2021).collect()}
    assert found == {1: (2, 9, 7, Decimal("77.78")), 2: (0, 0, 0, None)}


def test_estimated_customers_are_near_the_exact_numbers(spark):
    t = StarTables.from_path(spark, data_dir("sf0.1"))
    lines = current_sales(t.fact_sales_monthly).join(t.dim_product, "product_code").select("division", "date", "customer_code")
    buyers = {}
    for r in lines.distinct().collect():
        buyers.setdefault((r.division, 12 * r.date.year + r.date.month), set()).add(r.customer_code)
    sketches = reach.monthly_customer_sketches(t).checkpoint()
    rows = reach.active_customers_any_period(sketches).collect()
    assert len(rows) == len(buyers)
    for r in rows:
        month = 12 * r.date.year + r.date.month
        for n, found in zip((1, 3, 12), tuple(r)[2:]):
            exact = len(set().union(*(buyers.get((r.division, month - i), set()) for i in range(n))))
            assert abs(found - exact) <= 0.05 * exact
    between = {r.division: r.customers for r in reach.customers_between(sketches, "2021-01-01", "2021-03-01").collect()}
    assert between == {r.division: r.customers_3_months for r in rows if r.date == dt.date(2021, 3, 1)}


def test_recommendations_follow_taste_rather_than_popularity(spark):
    # made-up customers of two tastes; the larger group makes its products the most popular ones
    loaded = dt.datetime(2022, 1, 1)
    tastes = {c: "A" if c < 24 else "B" for c in range(32)}
    sales = [
        (MAY, f"{taste}{p}", c, 5, 2021, loaded) for c, taste in tastes.items() for p in range(10) if (c + p) % 5
    ] + [(MAY, "A0", 99, 5, 2021, loaded), (MAY, "A1", 1, -5, 2021, loaded)]
    t = feeds(spark, sales).replace(
        dim_product=spark.createDataFrame([(f"{k}{p}", k, "s", "c", f"name {p}", "v") for k in "AB" for p in range(10)], DIM_PRODUCT),
        dim_customer=spark.createDataFrame([(c, f"c{c}", "p", "ch", "m", "z", "r") for c in tastes], DIM_CUSTOMER),
    )
    bought = {(r.customer_code, r.product_code) for r in recommend.purchases(t).collect()}
    rows = recommend.recommend_products(t, 2).collect()
    assert {r.customer_code for r in rows} == set(tastes)
    assert all((r.customer_code, r.product_code) not in bought for r in rows)
    assert all(r.division == tastes[r.customer_code] for r in rows)
    assert recommend.recommend_products(feeds(spark), 2).count() == 0


def test_customers_are_scored_some_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(recommend, "TOGETHER", 3)
    who, what = np.random.default_rng(1).normal(size=(2, 8, 4))
    factors = lambda x: spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(x)], "id int, features array<float>")
    pairs = spark.createDataFrame([(i, i) for i in range(8)], "_customer int, _product int")
    scores = who @ what.T
    np.fill_diagonal(scores, -np.inf)
    rows = recommend.best_new_products(factors(who), factors(what), pairs, 2).collect()
    found = {(r._customer, r["rank"]): r._product for r in rows}
    assert found == {(i, k + 1): p for i, row in enumerate(scores) for k, p in enumerate(np.argsort(-row)[:2])}


def test_lines_stay_in_place_until_they_are_dealt(spark):
    lines = spark.range(10).selectExpr(
        "'m' || id % 2 AS market", "2021 AS fiscal_year", "current_date() AS date", "'P' AS product_code", "id AS customer_code"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spreadsheets.into_files(lines, 2)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_export_reads_back_as_written(spark, tmp_path):
    # made-up names with everything that CSV files tend to lose
    names = ['  "Quoted", with comma  ', "Élan 数码\nsecond line", "=1+1", "\\back\\slash\\", "'", "semi;colon\ttab"]
    loaded = dt.datetime(2021, 7, 1)
    customers = [(c, name, "p", "ch", ["Côte d'Ivoire", "A/B: 100%"][c % 2], "z", "r") for c, name in enumerate(names)]
    sales = [(MAY, "P1", c, c + 1, 2021, loaded) for c in range(len(names))]
    sales += [(dt.date(2021, m, 1), "P1", 1, 1, 2021, loaded) for m in (1, 2, 3, 4, 6, 7, 8)]
    t = feeds(spark, sales).replace(
        dim_customer=spark.createDataFrame(customers, DIM_CUSTOMER),
        dim_product=spark.createDataFrame([("P1", "d", "s", "c", ' a "b" ', "")], DIM_PRODUCT),
        fact_gross_price=spark.createDataFrame([("P1", 2021, Decimal("1.0050"))], FACT_GROSS_PRICE),
    )
    path = str(tmp_path / "export")
    for _ in range(2):  # a second export replaces the first
        manifest = {r.market: tuple(r)[1:] for r in spreadsheets.export_sales(spark, t, path, file_lines=4).collect()}
    rows = spreadsheets.read_export(spark, path).collect()
    assert sorted((r.customer_code, r.customer, r.market, r.date, r.sold_quantity) for r in rows) == sorted(
        (c, customers[c][1], customers[c][4], day, q) for day, _, c, q, *_ in sales
    )
    assert {(r.product, r.variant, r.gross_price) for r in rows} == {(' a "b" ', "", Decimal("1.0050"))}
    assert {m: (x[0], x[2], x[3]) for m, x in manifest.items()} == {"Côte d'Ivoire": (2021, 3, 9), "A/B: 100%": (2021, 10, 19)}
    assert manifest["A/B: 100%"][1] >= 3
    lines = {}
    for r in rows:
        lines[r._file] = lines.get(r._file, 0) + 1
    assert max(lines.values()) <= 4
    (first, *_) = sorted(tmp_path.glob("export/*/*/*/*.csv"))
    assert first.read_bytes().startswith(b"\xef\xbb\xbfdate,customer_code,")


def test_clean_tables_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def one(_):
        computed.add(1)
        return 1

    months = spark.range(60).selectExpr("add_months(DATE'2021-01-01', int(id % 3)) AS date", "'P' || id AS product_code", "id AS customer_code")
    table = months.select("*", F.lit(2021).alias("fiscal_year"), F.udf(one, "long").asNondeterministic()("customer_code").alias("_rows"))
    clean, counts = warehouse._clean_feed(months, months.limit(0), table, str(tmp_path / "clean"))
    assert counts == {"read": 60, "dropped": 0, "merged": 0, "written": 60}
    assert clean.count() == 60 and computed.value == 60
