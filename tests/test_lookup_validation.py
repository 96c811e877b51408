"""Lookup-table validation on made-up rows where every rule is broken at least once."""

import datetime as dt
from decimal import Decimal

from fixtures import golden_tables
from ledgerline.operators.quality import referential_integrity_report, validate_lookup_tables
from ledgerline.sources.schemas import TABLE_SCHEMAS

D = Decimal


def test_every_rule_counts_its_rows(spark):
    base = golden_tables(spark)

    def frame(name, rows):
        return spark.createDataFrame(rows, TABLE_SCHEMAS[name])

    # made-up lookup rows: a repeated key, a null, an out-of-range value and an unknown code per table
    t = base.replace(
        fact_gross_price=frame(
            "fact_gross_price",
            [("P1", 2021, D("1.0000")), ("P1", 2021, D("2.0000")), ("P2", 2021, None), ("P3", 2021, D("0")), ("P9", 2021, D("1"))],
        ),
        fact_manufacturing_cost=frame("fact_manufacturing_cost", [("P1", 2021, D("-1")), ("P9", 2022, D("1"))]),
        fact_pre_invoice_deductions=frame(
            "fact_pre_invoice_deductions", [(1, 2021, D("0.1")), (1, 2021, D("0.2")), (9, 2021, D("1.5"))]
        ),
        fact_post_invoice_deductions=frame(
            "fact_post_invoice_deductions",
            [(1, "P1", dt.date(2021, 6, 1), D("0.1"), None), (9, "P1", dt.date(2021, 6, 1), D("0.1"), D("0.1")),
             (1, "P9", dt.date(2021, 6, 1), D("-0.1"), D("0.1"))],
        ),
        fact_freight_cost=frame("fact_freight_cost", [("India", 2021, D("0.02"), D("0.01")), ("Mars", 2021, D("0.02"), D("2"))]),
    )
    got = {(r.table_name, r.rule): r.violations for r in validate_lookup_tables(t).collect()}
    assert len(got) == 20
    expected = {
        ("fact_gross_price", "duplicate_key"): 1,
        ("fact_gross_price", "null_value"): 1,
        ("fact_gross_price", "out_of_range"): 1,
        ("fact_gross_price", "unknown_code"): 1,
        ("fact_manufacturing_cost", "duplicate_key"): 0,
        ("fact_manufacturing_cost", "null_value"): 0,
        ("fact_manufacturing_cost", "out_of_range"): 1,
        ("fact_manufacturing_cost", "unknown_code"): 1,
        ("fact_pre_invoice_deductions", "duplicate_key"): 1,
        ("fact_pre_invoice_deductions", "null_value"): 0,
        ("fact_pre_invoice_deductions", "out_of_range"): 1,
        ("fact_pre_invoice_deductions", "unknown_code"): 1,
        ("fact_post_invoice_deductions", "duplicate_key"): 0,
        ("fact_post_invoice_deductions", "null_value"): 1,
        ("fact_post_invoice_deductions", "out_of_range"): 1,
        ("fact_post_invoice_deductions", "unknown_code"): 2,
        ("fact_freight_cost", "duplicate_key"): 0,
        ("fact_freight_cost", "null_value"): 0,
        ("fact_freight_cost", "out_of_range"): 1,
        ("fact_freight_cost", "unknown_code"): 1,
    }
    assert got == expected

    integrity = {(r.table_name, r.column_name): r for r in referential_integrity_report(t).collect()}
    price = integrity[("fact_gross_price", "product_code")]
    assert (price.rows_checked, price.null_rows, price.unknown_rows, price.unknown_codes) == (5, 0, 1, 1)
    post_customers = integrity[("fact_post_invoice_deductions", "customer_code")]
    assert (post_customers.unknown_rows, post_customers.unknown_codes) == (1, 1)
