"""Sales targets, matched returns, baskets and chains on small made-up tables with values worked out by hand."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal
from itertools import combinations

from fixtures import golden_tables
from ledgerline.operators import accounts, baskets, returns, targets
from ledgerline.sources.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_GROSS_PRICE, FACT_SALES_MONTHLY

LOADED = dt.datetime(2022, 6, 1)


def tables(spark, sales=(), customers=(), products=(), prices=()):
    """Star tables from (year, month, product, customer, units), (code, name, market) and (code, name)."""
    return golden_tables(spark).replace(
        fact_sales_monthly=spark.createDataFrame([(dt.date(y, m, 1), p, c, n, None, LOADED) for y, m, p, c, n in sales], FACT_SALES_MONTHLY),
        dim_customer=spark.createDataFrame([(c, name, "p", "ch", market, None, "r") for c, name, market in customers], DIM_CUSTOMER),
        dim_product=spark.createDataFrame([(p, "d", "s", None, name, "v") for p, name in products], DIM_PRODUCT),
        fact_gross_price=spark.createDataFrame([(p, y, Decimal(price)) for p, y, price in prices], FACT_GROSS_PRICE),
    )


def test_returns_take_the_oldest_units_that_are_left(spark):
    sales = [
        (2020, 12, "P", 1, -2),  # before anything was sold
        (2021, 1, "P", 1, 5),
        (2021, 3, "P", 1, -3),
        (2021, 10, "P", 1, 4),
        (2021, 11, "P", 1, -8),  # two left at the old price, four at the new one, two never sold
        (2022, 2, "P", 1, 10),  # doesn't cover the returns before it
        (2022, 3, "P", 1, -1),
        (2022, 3, "Q", 1, 7),
        (2022, 4, "Q", 1, -7),  # has no price
        (2022, 4, "P", 2, None),
    ]
    t = tables(spark, sales, prices=[("P", 2021, "2.0050"), ("P", 2022, "3.0000")])
    found = {(r.date.isoformat()[:7], r.product_code): tuple(r)[3:] for r in returns.match_returns(t).collect()}
    assert found == {
        ("2020-12", "P"): (2, 0, 2, Decimal("0.00")),
        ("2021-03", "P"): (3, 3, 0, Decimal("6.02")),
        ("2021-11", "P"): (8, 6, 2, Decimal("16.01")),
        ("2022-03", "P"): (1, 1, 0, Decimal("3.00")),
        ("2022-04", "Q"): (7, 7, 0, Decimal("0.00")),
    }
    assert returns.match_returns(tables(spark)).count() == 0


def test_target_keeps_every_unit(spark):
    customers = [(1, "a", "North"), (2, "b", "North"), (3, "c", "South")]
    sales = [(2021, 5, "P", 1, 1), (2021, 6, "P", 1, 1), (2021, 5, "P", 2, 2), (2021, 5, "Q", 3, 3), (2021, 6, "Q", 3, -9), (2021, 7, "?", 3, 5)]
    t = tables(spark, sales, customers, [("P", "p"), ("Q", "q")])
    # 7 units and half as many make 10.5, rounded to 11: North 6.29 and South 4.71, so South gets the unit left over
    # within North, both customers get 3; the first one's odd unit goes to the earlier month
    found = {(r.customer_code, r.date): (r.base_quantity, r.target_quantity) for r in targets.allocate_sales_target(t, 2021, 0.5).collect()}
    assert found == {
        (1, dt.date(2022, 5, 1)): (1, 2),
        (1, dt.date(2022, 6, 1)): (1, 1),
        (2, dt.date(2022, 5, 1)): (2, 3),
        (3, dt.date(2022, 5, 1)): (3, 5),
    }
    assert targets.allocate_sales_target(tables(spark), 2021).count() == 0


def test_pairs_found_together(spark):
    bought = {1: "ABC", 2: "AB", 3: "C", 4: "A"}
    sales = [(2021, 5, name, c, 1) for c, names in bought.items() for name in names]
    sales += [(2021, 5, "A2", 1, 1), (2021, 5, "B", 4, -1), (2020, 5, "B", 4, 1), (2021, 5, "B", 9, 1)]
    products = [("A", "a"), ("A2", "a"), ("B", "b"), ("C", "c")]
    t = tables(spark, sales, [(c, "x", "m") for c in bought], products)
    rows = [tuple(r) for r in baskets.products_bought_together(t, 2021, 0.5).collect()]
    assert rows == [("a", "b", 3, 2, 2, 2 * 4 / (3 * 2))]
    assert baskets.products_bought_together(t, 2021, 0.25).count() == 3
    assert baskets.products_bought_together(tables(spark), 2021).count() == 0


def test_pairs_are_counted_without_sending_them(spark):
    bought = {c: [p for p in range(40) if (7 * c + p * p) % 5 < 2] for c in range(12)}
    t = tables(
        spark,
        [(2021, 5, f"P{p:02}", c, 1) for c, held in bought.items() for p in held],
        [(c, "x", "m") for c in bought],
        [(f"P{p:02}", f"name {p:02}") for p in range(40)],
    )
    pairs = Counter((f"name {a:02}", f"name {b:02}") for held in bought.values() for a, b in combinations(held, 2))
    found = baskets.products_bought_together(t, 2021, 0.25)
    assert {(r.product_a, r.product_b): r.baskets_together for r in found.collect()} == {k: n for k, n in pairs.items() if n >= 3}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(a#\d+L?, b#\d+L?,", plan)


def test_chains_go_by_whole_words(spark):
    names = ["Orbit Mart", " ORBIT  Mart ", "orbit mart\tHoldings Limited", "Orbit Martin", "Élan", "ÉLAN SA", "Elan"]
    t = tables(spark, customers=[(c, name, "north" if c % 2 else "south") for c, name in enumerate(names)])
    found = {r.customer_code: tuple(r)[1:] for r in accounts.link_customer_accounts(t).collect()}
    assert found == {
        **{c: ("orbit mart", 3, 2) for c in (0, 1, 2)},
        3: ("orbit martin", 1, 1),
        4: ("élan", 2, 2),
        5: ("élan", 2, 2),
        6: ("elan", 1, 1),
    }
