"""Product recommendations from what all customers have bought.

Customers and products get factors such that their products explain who buys
what (implicit-feedback factorisation). Scores are computed in blocks of
customers and products, each leaving out what the customer has bought, so no
task holds more than one block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.current import current_sales
from ledgerline.plans.storage import ensure_checkpoint_dir
from ledgerline.sources.tables import StarTables

#: Customers and products scored together in one task.
CUSTOMERS, PRODUCTS = 2_000, 10_000

#: Customers of a block whose scores are in memory at a time.
TOGETHER = 100


def numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values of ``column``, each with an integer ``name`` from 0 without gaps.

    Values are numbered within their partition; only the partitions' sizes are added up in one place.
    """
    within = F.monotonically_increasing_id()
    rows = values.select(column).distinct().repartitionByRange(column).sortWithinPartitions(column)
    rows = rows.select(column, F.shiftright(within, 33).alias("_part"), within.bitwiseAND((1 << 33) - 1).alias("_row")).checkpoint()
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(parts), "_part").select(column, (F.col("_before") + F.col("_row")).cast("int").alias(name))


def purchases(t: StarTables, where: Column | None = None) -> DataFrame:
    """Months in which a known customer bought a known product: customer_code, product_code, months."""
    bought = current_sales(t.fact_sales_monthly, where=where).where("sold_quantity > 0")
    pairs = bought.groupBy("customer_code", "product_code").agg(F.count("*").cast("double").alias("months"))
    return pairs.join(t.dim_product.select("product_code"), "product_code", "left_semi").join(
        t.dim_customer.select("customer_code"), "customer_code", "left_semi"
    )


def recommend_products(
    t: StarTables, k: int = 10, *, where: Column | None = None, rank: int = 16, confidence: float = 1.0, regularization: float = 1.0
) -> DataFrame:
    """For every customer with purchases, the ``k`` products it is likeliest to take up among those it never bought.

    Returns customer_code, customer, market, rank (from 1), product_code,
    product, division and score. Products that nobody bought cannot be
    recommended; a customer with fewer than ``k`` left gets fewer. ``where``
    restricts the purchases to learn from, by date or code.
    """
    ensure_checkpoint_dir(t.dim_product.sparkSession)
    bought = purchases(t, where).checkpoint()
    customers, products = numbered(bought, "customer_code", "_customer"), numbered(bought, "product_code", "_product")
    pairs = bought.join(customers, "customer_code").join(products, "product_code").select("_customer", "_product", "months").checkpoint()
    if pairs.isEmpty():
        best = t.dim_product.sparkSession.createDataFrame([], "_customer int, _product int, score double, rank int")
    else:
        als = ALS(
            userCol="_customer", itemCol="_product", ratingCol="months", implicitPrefs=True, seed=1,
            rank=rank, alpha=confidence, regParam=regularization, maxIter=10,
        )
        model = als.fit(pairs)
        best = best_new_products(model.userFactors, model.itemFactors, pairs, k)
    return (
        best.join(customers, "_customer")
        .join(products, "_product")
        .join(t.dim_customer.select("customer_code", "customer", "market"), "customer_code")
        .join(t.dim_product.select("product_code", "product", "division"), "product_code")
        .select("customer_code", "customer", "market", "rank", "product_code", "product", "division", "score")
    )


def best_new_products(customers: DataFrame, products: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Per customer the ``k`` products of highest score that are not among its ``pairs``; ties go to the smaller number."""
    n_customers, n_products = -(-customers.count() // CUSTOMERS), -(-products.count() // PRODUCTS)
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own_block = F.pmod(F.xxhash64("id"), F.lit(n_customers)).cast("int").alias("_c")
    bought = pairs.groupBy(F.col("_customer").alias("id")).agg(F.collect_list("_product").alias("bought"))
    left = customers.join(bought, "id").select(own_block, "id", "features", "bought").select("*", blocks(n_products).alias("_p"))
    right = products.select(F.pmod(F.xxhash64("id"), F.lit(n_products)).cast("int").alias("_p"), "id", "features")
    right = right.select("*", blocks(n_customers).alias("_c"))

    def best(who: pd.DataFrame, ids: np.ndarray, factors: np.ndarray) -> pd.DataFrame:
        scores = np.stack(who["features"]).astype(float) @ factors
        for row, own in zip(scores, who["bought"]):
            row[np.isin(ids, own)] = -np.inf
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(scores, top, axis=1)
        rows = pd.DataFrame({"_customer": np.repeat(who["id"].to_numpy(), top.shape[1]), "_product": ids[top.ravel()], "score": found.ravel()})
        return rows[np.isfinite(rows["score"])]

    def score(who: pd.DataFrame, what: pd.DataFrame) -> pd.DataFrame:
        if who.empty or what.empty:
            return pd.DataFrame({"_customer": [], "_product": [], "score": []}).astype({"_customer": "int32", "_product": "int32"})
        what = what.sort_values("id")
        ids, factors = what["id"].to_numpy(), np.stack(what["features"]).astype(float).T
        # some customers at a time: their scores for all products of the block are the largest thing in memory
        return pd.concat([best(who.iloc[i : i + TOGETHER], ids, factors) for i in range(0, len(who), TOGETHER)])

    scored = left.groupBy("_c", "_p").cogroup(right.groupBy("_c", "_p")).applyInPandas(score, "_customer int, _product int, score double")
    order = Window.partitionBy("_customer").orderBy(F.desc("score"), "_product")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
