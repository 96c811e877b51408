"""Column functions against brute force, and properties of the physical plans."""

import contextlib
import io
import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from conftest import data_dir
from ledgerline.functions.fiscal import fiscal_month, fiscal_period_bounds, fiscal_quarter, fiscal_year
from ledgerline.functions.money import ratio_percent
from ledgerline.operators import revenue
from ledgerline.sources.tables import StarTables


def test_fiscal_calendar_for_every_month(spark):
    days = [dt.date(2020 + i // 12, i % 12 + 1, 1 + (i % 27)) for i in range(36)]
    rows = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", fiscal_year("d").alias("y"), fiscal_quarter("d").alias("q"), fiscal_month("d").alias("m")
    ).collect()
    for r in rows:
        shifted = (r.d.month - 9) % 12
        assert r.y == (r.d.year + 1 if r.d.month >= 9 else r.d.year)
        assert r.m == shifted + 1
        assert r.q == f"Q{shifted // 3 + 1}"
    assert fiscal_period_bounds(2023, "Q4") == (dt.date(2023, 6, 1), dt.date(2023, 9, 1))
    assert fiscal_period_bounds(2023) == (dt.date(2022, 9, 1), dt.date(2023, 9, 1))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)), min_size=1, max_size=30))
def test_ratio_percent_rounds_the_exact_ratio(spark, pairs):
    df = spark.createDataFrame([Row(n=n, d=d) for n, d in pairs], "n long, d long")
    got = df.select(ratio_percent("n", "d", 2).alias("p"), ratio_percent("n", "d", 1).alias("p1")).collect()
    for (n, d), r in zip(pairs, got):
        if d == 0:
            assert r.p is None and r.p1 is None
            continue
        exact = Fraction(n * 100, d)
        for scale, value in ((2, r.p), (1, r.p1)):
            unit = Fraction(1, 10**scale)
            magnitude = abs(exact) / unit
            rounded = int(magnitude) + (1 if magnitude - int(magnitude) >= Fraction(1, 2) else 0)
            expected = Decimal(rounded).scaleb(-scale) * (-1 if exact < 0 else 1)
            assert value == expected


@pytest.fixture(scope="module")
def t(spark):
    return StarTables.from_path(spark, data_dir("sf0.01"))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_the_needed_columns(t):
    plan = _plan(revenue.yearly_gross_sales(t, 7000000001))
    assert "ReadSchema: struct<date:date,product_code:string,customer_code:bigint,sold_quantity:bigint,loaded_at:timestamp>" in plan
    assert "EqualTo(customer_code,7000000001)" in plan


def test_version_rule_aggregates_map_side_before_the_shuffle(t):
    plan = _plan(revenue.gross_sales(t))
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "partial_max(struct(loaded_at" in line]
    assert partial, "the version rule should run as a partial aggregate"


def test_scale_settings_apply_to_a_running_session(spark):
    from ledgerline.session import apply_settings, scale_settings

    before = {k: spark.conf.get(k, None) for k in scale_settings()}
    try:
        apply_settings(spark, scale_settings(shuffle_partitions=64))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_period_ranges_agree_with_fiscal_expressions_for_every_start_month(spark):
    from ledgerline.functions.fiscal import in_fiscal_period

    months = spark.createDataFrame([(dt.date(2019 + i // 12, i % 12 + 1, 1),) for i in range(48)], "d date")
    for start in range(1, 13):
        for quarter in (None, "Q1", "Q2", "Q3", "Q4"):
            by_range = in_fiscal_period("d", 2021, quarter, start)
            by_value = fiscal_year("d", start) == 2021
            if quarter is not None:
                by_value = by_value & (fiscal_quarter("d", start) == quarter)
            mismatched = months.where(by_range != by_value).count()
            assert mismatched == 0, (start, quarter)
    rows = months.select(fiscal_year("d", 1).alias("y"), fiscal_month("d", 1).alias("m"), "d").collect()
    assert all(r.y == r.d.year and r.m == r.d.month for r in rows)
