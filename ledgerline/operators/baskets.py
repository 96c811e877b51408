"""Market baskets: products that customers buy in the same month more or less often than chance would have it."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.fiscal import FISCAL_START_MONTH
from ledgerline.operators.current import current_sales_in_year
from ledgerline.plans.storage import for_this_run
from ledgerline.sources.tables import StarTables

#: Groups that product names are dealt into; each two of them are counted together, over all baskets.
GROUPS = 16


def products_bought_together(
    t: StarTables, year: int, least_share: float = 0.001, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Pairs of product names found together in at least ``least_share`` of the year's baskets, with their lift.

    A basket holds the product names that one customer bought in one month.
    A pair can't be more frequent than either name, so rare names are dropped
    before pairs are formed; that changes no result. Names are dealt into
    groups, and each two groups are brought together with what every basket
    holds of them. There all their pairs are formed and counted, so that large
    baskets send their names through the network, not their pairs.
    """
    share = Fraction(str(least_share))
    basket = ["date", "customer_code"]
    baskets = (
        current_sales_in_year(t.fact_sales_monthly, year, start_month)
        .where("sold_quantity > 0")
        .join(t.dim_customer.select("customer_code"), "customer_code", "left_semi")
        .join(t.dim_product.select("product_code", "product"), "product_code")
        .groupBy(*basket)
        .agg(F.collect_set("product").alias("names"))
    )
    baskets = for_this_run(baskets, "baskets")
    total = baskets.agg(F.count("*")).scalar()

    def frequent(count: str):
        return F.col(count) * share.denominator >= total * share.numerator

    names = baskets.select(*basket, F.explode("names").alias("product"))
    counts = names.groupBy("product").agg(F.count("*").alias("baskets")).where(frequent("baskets"))
    counts = for_this_run(counts.withColumn("id", F.monotonically_increasing_id()), "frequent-names")
    group = F.pmod("id", F.lit(GROUPS)).cast("int").alias("group")
    held = names.join(counts, "product").groupBy(*basket, group).agg(F.collect_list("id").alias("ids"))
    parts = held.groupBy(*basket).agg(F.sort_array(F.collect_list(F.struct("group", "ids"))).alias("parts"))
    firsts = parts.select("parts", F.posexplode("parts").alias("place", "p"))
    meeting = firsts.select("p", F.explode(F.slice("parts", F.col("place") + 1, F.size("parts"))).alias("q"))
    met = (
        meeting.where("p.group < q.group OR size(p.ids) > 1")
        .select(F.col("p.group").alias("g"), F.col("q.group").alias("h"), F.col("p.ids").alias("ids"), F.col("q.ids").alias("others"))
        .repartition("g", "h")
    )
    pairs = met.select("g", "h", "others", F.explode("ids").alias("a")).select("g", "h", "a", F.explode("others").alias("b"))
    pairs = pairs.where("g < h OR a < b").groupBy("g", "h", "a", "b").agg(F.count("*").alias("baskets_together"))
    one, other = (counts.select(F.col("id").alias(x), F.struct("product", "baskets").alias(f"_{x}")) for x in "ab")
    together = pairs.where(frequent("baskets_together")).join(one, "a").join(other, "b")
    first, second = F.least("_a", "_b"), F.greatest("_a", "_b")
    together = together.select(first.alias("a"), second.alias("b"), "baskets_together")
    expected = F.col("a.baskets").cast("double") * F.col("b.baskets")
    return together.select(
        F.col("a.product").alias("product_a"),
        F.col("b.product").alias("product_b"),
        F.col("a.baskets").alias("baskets_a"),
        F.col("b.baskets").alias("baskets_b"),
        "baskets_together",
        (F.col("baskets_together").cast("double") * total / expected).alias("lift"),
    )
