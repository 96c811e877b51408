"""Approximate aggregates, the sample and the learned models, against brute force on the sf0.01 tables."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerline.operators import approx, models
from ledgerline.operators.current import actuals_forecast, current_sales
from ledgerline.sources.schemas import FACT_SALES_MONTHLY
from ledgerline.sources.tables import StarTables


@pytest.fixture(scope="module")
def t(spark):
    return StarTables.from_path(spark, data_dir("sf0.01"))


def test_distinct_customers_within_five_percent(t):
    current = current_sales(t.fact_sales_monthly)
    exact = {
        (r.product_code, r.fiscal_year): r.n
        for r in current.groupBy("product_code", "fiscal_year").agg(F.countDistinct("customer_code").alias("n")).collect()
    }
    estimate = {(r.product_code, r.fiscal_year): r.approx_customers for r in approx.approx_distinct_customers_per_product(t).collect()}
    assert estimate.keys() == exact.keys()
    assert all(abs(estimate[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_few_customers_take_small_sketches_that_count_exactly(spark):
    loaded = dt.datetime(2021, 7, 1)
    sales = [(dt.date(2021, 5, 1), f"P{p}", 1000 * p + c, 1, 2021, loaded) for p in range(5) for c in range(500)]
    t = StarTables(fact_sales_monthly=spark.createDataFrame(sales, FACT_SALES_MONTHLY))
    found = approx.approx_distinct_customers_per_product(t).collect()
    assert {r.product_code: r.approx_customers for r in found} == {f"P{p}": 500.0 for p in range(5)}


def test_percentiles_within_one_percent_of_rank(t):
    current = current_sales(t.fact_sales_monthly).join(t.dim_product.select("product_code", "division"), "product_code")
    groups = {}
    for r in current.select("division", "fiscal_year", "sold_quantity").collect():
        groups.setdefault((r.division, r.fiscal_year), []).append(r.sold_quantity)
    result = approx.approx_quantity_percentiles_by_division(t).collect()
    assert {(r.division, r.fiscal_year) for r in result} == set(groups)
    for r in result:
        values = sorted(groups[(r.division, r.fiscal_year)])
        n = len(values)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(t):
    s = 0.001
    current = current_sales(t.fact_sales_monthly)
    per = {}
    totals = {}
    for r in current.select("fiscal_year", "product_code", "sold_quantity").collect():
        per[(r.fiscal_year, r.product_code)] = per.get((r.fiscal_year, r.product_code), 0) + r.sold_quantity
        totals[r.fiscal_year] = totals.get(r.fiscal_year, 0) + r.sold_quantity
    got = {(r.fiscal_year, r.product_code): r.estimated_quantity for r in approx.approx_top_products(t, s).collect()}
    for key, q in per.items():
        share = q / totals[key[0]]
        if share >= s:
            assert key in got
        if share < 0.9 * s:
            assert key not in got
    assert all(abs(v - per[k]) <= 0.0001 * totals[k[0]] for k, v in got.items())


def test_stratified_sample_is_a_stable_subset_at_the_rate(t):
    sample = approx.stratified_sales_sample(t, 0.2, seed=3)
    rows = sample.collect()
    again = approx.stratified_sales_sample(t, 0.2, seed=3).repartition(5).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    current = current_sales(t.fact_sales_monthly).join(t.dim_customer.select("customer_code", "market"), "customer_code")
    keys = {(r.date, r.product_code, r.customer_code) for r in current.collect()}
    assert {(r.date, r.product_code, r.customer_code) for r in rows} <= keys
    assert abs(len(rows) / len(keys) - 0.2) < 0.02
    assert all(r.sample_weight == 5.0 for r in rows)


def test_segments_assign_every_customer_year_to_its_nearest_centre(spark, t):
    seg = models.customer_segments(t, k=3, restarts=2).toPandas()
    features, shares = models.customer_year_features(t)
    assert len(seg) == features.count()
    cols = ["log_units", "log_gross", "discount_rate", *shares]
    x = seg[cols].to_numpy(dtype=float)
    scaled = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) == 0, 1, x.std(axis=0, ddof=1))
    centres = np.stack([scaled[seg.segment == k].mean(axis=0) for k in sorted(seg.segment.unique())])
    nearest = np.argmin(((scaled[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    labels = np.array(sorted(seg.segment.unique()))[nearest]
    assert (labels == seg.segment.to_numpy()).mean() > 0.97


def test_elasticity_equals_least_squares_slope(t):
    result = {r.segment: r for r in models.price_elasticity_by_segment(t).collect()}
    current = current_sales(t.fact_sales_monthly)
    units = current.groupBy("product_code", "fiscal_year").agg(F.sum("sold_quantity").alias("q")).toPandas()
    prices = t.fact_gross_price.toPandas()
    segs = t.dim_product.select("product_code", "segment").toPandas()
    df = units.merge(prices, on=["product_code", "fiscal_year"]).merge(segs, on="product_code")
    df = df[df.q > 0]
    prior = df.assign(fiscal_year=df.fiscal_year + 1)[["product_code", "fiscal_year", "q", "gross_price"]]
    pts = df.merge(prior, on=["product_code", "fiscal_year"], suffixes=("", "_prior"))
    pts = pts[pts.gross_price_prior > 0]
    for segment, g in pts.groupby("segment"):
        x = np.log(g.gross_price.astype(float)) - np.log(g.gross_price_prior.astype(float))
        y = np.log(g.q.astype(float)) - np.log(g.q_prior.astype(float))
        assert result[segment].observations == len(g)
        if len(g) > 1 and x.var() > 0:
            assert result[segment].elasticity == pytest.approx(np.polyfit(x, y, 1)[0], rel=1e-6, abs=1e-9)


def test_demand_model_beats_naive_forecasts_on_a_held_out_year(t):
    # trained on fiscal 2023 (features from 2021-2022), scored on 2024, which it never saw
    out = models.demand_forecast_model(t, 2024).toPandas()
    assert (out.predicted_quantity >= 0).all()
    assert out.groupby(["product_code", "customer_code"]).size().eq(12).all()
    history = models.demand_features(models._monthly_series(t, 2024, 9), 2024, models._stored_forecasts(t, 2024, 9)).toPandas()
    actual = out.sold_quantity.astype(float)

    def rmse(pred):
        return float(np.sqrt(((pred - actual) ** 2).mean()))

    assert rmse(out.predicted_quantity) < rmse(0.0 * actual)
    yearly = out.groupby(["product_code", "customer_code"])[["predicted_quantity", "sold_quantity"]].sum()
    naive = history.groupby(["product_code", "customer_code"])[["same_month_1y"]].sum()
    joined = yearly.join(naive)
    model_wape = (joined.predicted_quantity - joined.sold_quantity).abs().sum() / joined.sold_quantity.abs().sum()
    naive_wape = (joined.same_month_1y - joined.sold_quantity).abs().sum() / joined.sold_quantity.abs().sum()
    assert model_wape < naive_wape


def test_months_of_a_pair_are_made_where_the_pair_is(spark, t):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        features = models.demand_features(models._monthly_series(t, 2024, 9), 2024, models._stored_forecasts(t, 2024, 9))
        after, explode, _ = features._jdf.queryExecution().executedPlan().toString().partition("Generate explode")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert explode and "Exchange" not in after and "Sort" not in after


def test_demand_forecasts_keep_all_sales_and_stored_forecasts(t):
    out = models.demand_forecast_model(t, 2024).groupBy("product_code", "customer_code", "date")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in out.sum("sold_quantity", "stored_forecast_quantity").collect() if any(tuple(r)[3:])}
    both = actuals_forecast(t.fact_sales_monthly, t.fact_forecast_monthly).where("fiscal_year = 2024")
    rows = both.select("product_code", "customer_code", "date", "sold_quantity", "forecast_quantity").collect()
    assert found == {tuple(r)[:3]: tuple(r)[3:] for r in rows if any(tuple(r)[3:])}


def test_every_large_stratum_is_sampled_at_the_fraction(t):
    fraction = 0.25
    sample = approx.stratified_sales_sample(t, fraction, seed=11)
    current = current_sales(t.fact_sales_monthly).join(t.dim_customer.select("customer_code", "market"), "customer_code")
    sizes = {(r.market, r.fiscal_year): r["count"] for r in current.groupBy("market", "fiscal_year").count().collect()}
    taken = {(r.market, r.fiscal_year): r["count"] for r in sample.groupBy("market", "fiscal_year").count().collect()}
    assert set(taken) <= set(sizes)
    for stratum, n in sizes.items():
        if n >= 400:
            sigma = math.sqrt(n * fraction * (1 - fraction))
            assert abs(taken.get(stratum, 0) - n * fraction) <= 5 * sigma, stratum
