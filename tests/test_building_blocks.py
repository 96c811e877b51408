"""Core building blocks against brute force on random made-up rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.current import current_sales
from ledgerline.sources.schemas import FACT_SALES_MONTHLY

BASE = dt.datetime(2023, 1, 1)

row = st.tuples(
    st.sampled_from([dt.date(2022, 11, 1), dt.date(2023, 2, 1)]),
    st.sampled_from(["A1", "A2", "a1 ", None]),
    st.sampled_from([1, 2, None]),
    st.one_of(st.none(), st.integers(-5, 20)),
    st.integers(0, 3),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(row, min_size=0, max_size=40))
def test_version_rule_matches_brute_force(spark, rows):
    feed = [(d, p, c, q, None, BASE + dt.timedelta(hours=h)) for d, p, c, q, h in rows]
    # exact repeats of some rows, as a feed delivered twice would send them
    feed = feed + feed[: len(feed) // 3]
    got = {
        (r.date, r.product_code, r.customer_code): (r.sold_quantity, r.loaded_at, r.fiscal_year)
        for r in current_sales(spark.createDataFrame(feed, FACT_SALES_MONTHLY)).collect()
    }
    best = {}
    for d, p, c, q, _, loaded in feed:
        if p is None or c is None or q is None:
            continue
        key = (d, p, c)
        if key not in best or (loaded, q) > best[key]:
            best[key] = (loaded, q)
    expected = {k: (q, loaded, k[0].year + (1 if k[0].month >= 9 else 0)) for k, (loaded, q) in best.items()}
    assert got == expected
