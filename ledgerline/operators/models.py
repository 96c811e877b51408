"""Learned models over the sales history: customer segments, price elasticity, demand forecasts.

Features are built with DataFrame aggregates and joins; the models are Spark
ML estimators or built-in regression aggregates, so training is distributed
and no rows pass through the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.fiscal import FISCAL_START_MONTH, fiscal_month, fiscal_year, fiscal_year_start, in_fiscal_period
from ledgerline.operators.current import current_sales, current_forecasts, priced_sales
from ledgerline.plans.storage import for_this_run
from ledgerline.sources.tables import StarTables


def customer_year_features(t: StarTables, start_month: int = FISCAL_START_MONTH) -> tuple[DataFrame, list[str]]:
    """Per (customer_code, fiscal_year): units, gross sales, pre-invoice rate and division shares.

    Returns the features and the names of the division share columns. The
    division list is read from the product dimension: one value per division.
    """
    lines = priced_sales(current_sales(t.fact_sales_monthly, start_month=start_month), t.fact_gross_price)
    lines = lines.join(t.dim_product.select("product_code", "division"), "product_code")
    divisions = sorted(r[0] for r in t.dim_product.select("division").distinct().collect())
    share_names = [f"share_{i}" for i in range(len(divisions))]
    yearly = lines.groupBy("customer_code", "fiscal_year").pivot("division", divisions).agg(
        F.sum("gross_price_total")
    )
    totals = lines.groupBy("customer_code", "fiscal_year").agg(
        F.sum("sold_quantity").alias("units"), F.sum("gross_price_total").alias("gross")
    )
    rates = t.fact_pre_invoice_deductions.select("customer_code", "fiscal_year", "pre_invoice_discount_pct")
    # only sums meet the customer table: a customer with much of all sales is summed by many tasks first
    joined = (
        totals.join(t.dim_customer.select("customer_code"), "customer_code", "left_semi")
        .join(yearly, ["customer_code", "fiscal_year"])
        .join(rates, ["customer_code", "fiscal_year"], "left")
    )
    gross = F.col("gross").cast("double")
    shares = [
        F.when(gross == 0, F.lit(0.0)).otherwise(F.coalesce(F.col(f"`{d}`").cast("double"), F.lit(0.0)) / gross).alias(name)
        for d, name in zip(divisions, share_names)
    ]
    features = joined.select(
        "customer_code",
        "fiscal_year",
        F.log1p(F.greatest(F.col("units").cast("double"), F.lit(0.0))).alias("log_units"),
        F.log1p(F.greatest(gross, F.lit(0.0))).alias("log_gross"),
        F.coalesce(F.col("pre_invoice_discount_pct").cast("double"), F.lit(0.0)).alias("discount_rate"),
        *shares,
    )
    return features, share_names


def customer_segments(
    t: StarTables, k: int = 4, restarts: int = 3, seed: int = 7, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Segment customer-years by volume, gross sales, discount rate and product mix with k-means.

    Features are standardised; k-means runs ``restarts`` times from different
    seeds and the clustering with the lowest within-cluster cost is kept.
    Returns customer_code, fiscal_year, segment and the raw features.
    """
    features, share_names = customer_year_features(t, start_month)
    inputs = ["log_units", "log_gross", "discount_rate", *share_names]
    # one row per customer and year: written once for the scaler, the restarts and the returned assignment
    kept = for_this_run(features, "customer-features")
    assembled = VectorAssembler(inputCols=inputs, outputCol="raw_features").transform(kept)
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    best = None
    for attempt in range(restarts):
        model = KMeans(k=k, seed=seed + attempt, featuresCol="features", predictionCol="segment").fit(scaled)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    assigned = best[1].transform(scaled)
    return assigned.select("customer_code", "fiscal_year", F.col("segment").cast("int").alias("segment"), *inputs)


def price_elasticity_by_segment(t: StarTables, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Price elasticity of units per product segment, from year-over-year changes.

    For every product with a list price and positive units in two consecutive
    fiscal years, the change in log units and in log price form one point; the
    elasticity is the least-squares slope of log-unit change on log-price
    change over the segment's points (Spark's ``regr_slope``).
    """
    units = current_sales(t.fact_sales_monthly, start_month=start_month).groupBy("product_code", "fiscal_year").agg(
        F.sum("sold_quantity").alias("units")
    )
    yearly = (
        units.join(t.fact_gross_price.select("product_code", "fiscal_year", "gross_price"), ["product_code", "fiscal_year"])
        .join(t.dim_product.select("product_code", "segment"), "product_code")
        .where(F.col("units") > 0)
    )
    prior = yearly.select(
        "product_code",
        (F.col("fiscal_year") + 1).alias("fiscal_year"),
        F.col("units").alias("prior_units"),
        F.col("gross_price").alias("prior_price"),
    )
    points = yearly.join(prior, ["product_code", "fiscal_year"]).where((F.col("prior_price") > 0) & (F.col("gross_price") > 0)).select(
        "segment",
        (F.log(F.col("units").cast("double")) - F.log(F.col("prior_units").cast("double"))).alias("dlog_units"),
        (F.log(F.col("gross_price").cast("double")) - F.log(F.col("prior_price").cast("double"))).alias("dlog_price"),
    )
    return points.groupBy("segment").agg(
        F.count("*").cast("long").alias("observations"),
        F.regr_slope("dlog_units", "dlog_price").alias("elasticity"),
        F.regr_intercept("dlog_units", "dlog_price").alias("intercept"),
        F.regr_r2("dlog_units", "dlog_price").alias("r2"),
        F.avg("dlog_price").alias("mean_dlog_price"),
    )


FORECAST_FEATURES = [
    "same_month_1y",
    "same_month_2y",
    "mean_month_1y",
    "mean_month_2y",
    "active_months_1y",
    "product_mean_1y",
    "customer_mean_1y",
]
PAIR = ["product_code", "customer_code"]


def _monthly_series(t: StarTables, target_year: int, start_month: int) -> DataFrame:
    """Sales of ``target_year`` and the two years before it, per month and pair."""
    first, last = fiscal_year_start(target_year - 2, start_month), fiscal_year_start(target_year + 1, start_month)
    current = current_sales(
        t.fact_sales_monthly, where=(F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(last)), start_month=start_month
    )
    return current.select(
        *PAIR,
        "fiscal_year",
        fiscal_month("date", start_month).alias("fiscal_month"),
        F.col("sold_quantity").cast("double").alias("quantity"),
    )


def _stored_forecasts(t: StarTables, year: int, start_month: int) -> DataFrame:
    return current_forecasts(
        t.fact_forecast_monthly, where=in_fiscal_period("date", year, start_month=start_month), start_month=start_month
    ).select(*PAIR, fiscal_month("date", start_month).alias("fiscal_month"), "forecast_quantity")


def pair_features(series: DataFrame, target_year: int, planned: DataFrame) -> DataFrame:
    """One row per pair of :func:`demand_features`: its yearly features, and in ``months`` those months that have figures.

    Most pairs sell in few months, so this is far smaller than a row for each month.
    """

    def in_year(offset: int):
        return F.when(F.col("fiscal_year") == target_year - offset, F.col("quantity"))

    by_month = {"same_month_1y": in_year(1), "same_month_2y": in_year(2), "label": in_year(0)}
    sold = series.select(*PAIR, "fiscal_month", *[value.alias(name) for name, value in by_month.items()])
    # a pair's rows meet in one place, where both aggregates find them
    rows = sold.unionByName(planned.select(*PAIR, "fiscal_month", "forecast_quantity"), allowMissingColumns=True).repartition(*PAIR)
    figures = [*by_month, "forecast_quantity"]
    monthly = rows.groupBy(*PAIR, "fiscal_month").agg(*[F.sum(name).alias(name) for name in figures])
    pairs = monthly.groupBy(*PAIR).agg(
        (F.sum("same_month_1y") / 12).alias("mean_month_1y"),
        (F.sum("same_month_2y") / 12).alias("mean_month_2y"),
        F.count("same_month_1y").cast("double").alias("active_months_1y"),
        (F.count(F.coalesce("same_month_1y", "same_month_2y", "forecast_quantity")) > 0).alias("foreseen"),
        F.map_from_entries(F.collect_list(F.struct("fiscal_month", F.struct(*figures)))).alias("months"),
    )
    pairs = for_this_run(pairs, "demand-pairs")
    per_product = pairs.groupBy("product_code").agg(F.avg("mean_month_1y").alias("product_mean_1y"))
    per_customer = pairs.groupBy("customer_code").agg(F.avg("mean_month_1y").alias("customer_mean_1y"))
    return pairs.join(per_product, "product_code", "left").join(per_customer, "customer_code", "left")


def _every_month(pairs: DataFrame, target_year: int) -> DataFrame:
    """The twelve months of ``target_year`` for each row of :func:`pair_features`."""
    rows = pairs.withColumn("fiscal_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    rows = rows.withColumn("_month", F.try_element_at("months", "fiscal_month")).select("*", "_month.*").drop("_month", "months")
    return rows.fillna(0.0, subset=[*FORECAST_FEATURES, "label"]).withColumn("fiscal_year", F.lit(target_year))


def demand_features(series: DataFrame, target_year: int, planned: DataFrame) -> DataFrame:
    """Rows for every (product, customer, fiscal month) of ``target_year`` for all pairs known by its end.

    Those are pairs sold in the two years before, pairs in ``planned`` (those
    with a stored forecast) and pairs first sold in the target year, for which
    ``foreseen`` is false. Features: the quantity of the same fiscal month one
    and two years earlier, the monthly mean of each of those years, how many
    months of the last year had a sale, and what a pair of the same product and
    of the same customer sold a month on average last year, which speaks for
    pairs without history. ``label`` is the actual quantity of the target month
    (0 when nothing was sold) and never enters a feature; neither does
    ``forecast_quantity``, the month's stored forecast. Monthly demand per
    pair is sparse, so the model estimates the mean: it is meant for squared
    error and for totals over months or pairs, not for guessing which single
    months will sell.
    """
    return _every_month(pair_features(series, target_year, planned), target_year)


def train_demand_model(t: StarTables, train_year: int, start_month: int = FISCAL_START_MONTH):
    """Fit a linear model of monthly demand on what was known before ``train_year``."""
    series, planned = _monthly_series(t, train_year, start_month), _stored_forecasts(t, train_year, start_month)
    # the fit passes over its rows more than once: pairs are kept for that, their months made anew each time
    pairs = for_this_run(pair_features(series, train_year, planned).where("foreseen"), "training-pairs")
    rows = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features").transform(_every_month(pairs, train_year))
    # few features: the normal equations give the exact ridge solution from one
    # distributed aggregate instead of one job per optimizer iteration
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, solver="normal")
    return regression.fit(rows.select("features", "label"))


def latest_fiscal_year(t: StarTables, start_month: int = FISCAL_START_MONTH) -> int:
    """The fiscal year of the latest month with a sales row (one global aggregate, one row)."""
    return t.fact_sales_monthly.agg(F.max(fiscal_year("date", start_month)).alias("y")).first()["y"]


def demand_forecast_model(t: StarTables, target_year: int, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Forecast monthly demand of ``target_year`` per product and customer, beside the stored forecast.

    The model is trained on ``target_year - 1`` (its features come from the
    two years before it) and applied to ``target_year``, for every pair with
    history, a stored forecast or a sale in it. Returns date, product_code,
    customer_code, predicted_quantity, the stored forecast (current forecasts,
    0 when absent) and the actual quantity sold, whose totals are those of all
    current forecasts and sales of the year.
    """
    model = train_demand_model(t, target_year - 1, start_month)
    stored = _stored_forecasts(t, target_year, start_month)
    scoring = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features").transform(
        demand_features(_monthly_series(t, target_year, start_month), target_year, stored)
    )
    predicted = model.transform(scoring).withColumn("predicted_quantity", F.greatest(F.col("prediction"), F.lit(0.0)))
    shift = (13 - start_month) % 12
    dated = predicted.withColumn(
        "date", F.add_months(F.make_date(F.lit(target_year), F.lit(1), F.lit(1)), F.col("fiscal_month") - 1 - shift)
    )
    return dated.select(
        "date",
        "product_code",
        "customer_code",
        "predicted_quantity",
        F.coalesce(F.col("forecast_quantity"), F.lit(0)).cast("long").alias("stored_forecast_quantity"),
        F.col("label").cast("long").alias("sold_quantity"),
    )
