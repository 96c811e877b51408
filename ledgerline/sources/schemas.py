"""Declared schemas of the star schema's nine base tables.

Tables are always read with these schemas, never inferred, so a feed that
changes a column type fails at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATE = DecimalType(5, 4)
UNIT_PRICE = DecimalType(15, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DIM_CUSTOMER = _schema(
    ("customer_code", LongType()),
    ("customer", StringType()),
    ("platform", StringType()),
    ("channel", StringType()),
    ("market", StringType()),
    ("sub_zone", StringType()),
    ("region", StringType()),
)

DIM_PRODUCT = _schema(
    ("product_code", StringType()),
    ("division", StringType()),
    ("segment", StringType()),
    ("category", StringType()),
    ("product", StringType()),
    ("variant", StringType()),
)

FACT_SALES_MONTHLY = _schema(
    ("date", DateType()),
    ("product_code", StringType()),
    ("customer_code", LongType()),
    ("sold_quantity", LongType()),
    ("fiscal_year", IntegerType()),
    ("loaded_at", TimestampType()),
)

FACT_FORECAST_MONTHLY = _schema(
    ("date", DateType()),
    ("fiscal_year", IntegerType()),
    ("product_code", StringType()),
    ("customer_code", LongType()),
    ("forecast_quantity", LongType()),
)

FACT_GROSS_PRICE = _schema(
    ("product_code", StringType()),
    ("fiscal_year", IntegerType()),
    ("gross_price", UNIT_PRICE),
)

FACT_MANUFACTURING_COST = _schema(
    ("product_code", StringType()),
    ("cost_year", IntegerType()),
    ("manufacturing_cost", UNIT_PRICE),
)

FACT_PRE_INVOICE_DEDUCTIONS = _schema(
    ("customer_code", LongType()),
    ("fiscal_year", IntegerType()),
    ("pre_invoice_discount_pct", RATE),
)

FACT_POST_INVOICE_DEDUCTIONS = _schema(
    ("customer_code", LongType()),
    ("product_code", StringType()),
    ("date", DateType()),
    ("discounts_pct", RATE),
    ("other_deductions_pct", RATE),
)

FACT_FREIGHT_COST = _schema(
    ("market", StringType()),
    ("fiscal_year", IntegerType()),
    ("freight_pct", RATE),
    ("other_cost_pct", RATE),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_sales_monthly": FACT_SALES_MONTHLY,
    "fact_forecast_monthly": FACT_FORECAST_MONTHLY,
    "fact_gross_price": FACT_GROSS_PRICE,
    "fact_manufacturing_cost": FACT_MANUFACTURING_COST,
    "fact_pre_invoice_deductions": FACT_PRE_INVOICE_DEDUCTIONS,
    "fact_post_invoice_deductions": FACT_POST_INVOICE_DEDUCTIONS,
    "fact_freight_cost": FACT_FREIGHT_COST,
}

# Natural keys of the lookup tables, as the reports join them.
LOOKUP_KEYS: dict[str, list[str]] = {
    "fact_gross_price": ["product_code", "fiscal_year"],
    "fact_manufacturing_cost": ["product_code", "cost_year"],
    "fact_pre_invoice_deductions": ["customer_code", "fiscal_year"],
    "fact_post_invoice_deductions": ["customer_code", "product_code", "date"],
    "fact_freight_cost": ["market", "fiscal_year"],
}
