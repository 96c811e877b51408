"""Version rule, validation, loads and merges on small made-up feed rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import golden_tables
from ledgerline.operators.current import current_sales
from ledgerline.operators.quality import correction_audit, duplicate_key_report, validate_sales_rows
from ledgerline.plans import ingest
from ledgerline.plans.storage import kept_table, read_published
from ledgerline.sources.schemas import DIM_PRODUCT, FACT_SALES_MONTHLY
from ledgerline.sources.tables import StarTables

T0 = dt.datetime(2022, 3, 1, 10, 0, 0)
T1 = dt.datetime(2022, 4, 1, 10, 0, 0)
MAY = dt.date(2022, 5, 1)


def feed(spark, rows):
    return spark.createDataFrame(rows, FACT_SALES_MONTHLY)


def test_latest_load_wins_and_ties_go_to_larger_quantity(spark):
    # made-up deliveries of two keys: a correction, a same-instant tie, an exact repeat, a negative return
    rows = [
        (MAY, "P1", 1, 5, 2022, T0),
        (MAY, "P1", 1, 7, 2022, T1),
        (MAY, "P1", 1, 3, 2022, T1),
        (MAY, "P2", 1, -4, 2022, T0),
        (MAY, "P2", 1, -4, 2022, T0),
        (MAY, "P2", 1, None, 2022, T1),
    ]
    got = {(r.product_code, r.sold_quantity, r.loaded_at) for r in current_sales(feed(spark, rows)).collect()}
    assert got == {("P1", 7, T1), ("P2", -4, T0)}


def test_codes_are_kept_as_stored_by_reports(spark):
    rows = [(MAY, "p1 ", 1, 5, 2022, T0), (MAY, "P1", 1, 6, 2022, T0)]
    assert current_sales(feed(spark, rows)).count() == 2


def test_validation_reports_the_first_rule_broken(spark):
    t = golden_tables(spark)
    # made-up broken rows: each breaks one or more rules
    rows = [
        (MAY, None, None, None, 2022, T0),
        (MAY, "P1", None, None, 2022, T0),
        (MAY, "P1", 1, None, 2022, T0),
        (MAY, "P9", 99, 1, 2022, T0),
        (MAY, " p1 ", 99, 1, None, T0),
        (MAY, " p1 ", 1, -1, 2021, T0),
    ]
    bad = validate_sales_rows(t.replace(fact_sales_monthly=feed(spark, rows))).collect()
    assert [r.reason for r in bad] == ["null_product", "null_customer", "null_quantity", "unknown_product", "unknown_customer"]


def test_ingest_normalizes_codes_and_merges_versions(spark, tmp_path):
    t = golden_tables(spark)
    rows = [
        (MAY, " p1 ", 1, 5, 2021, T0),
        (MAY, "P1", 1, 9, None, T1),
        (MAY, "P1", 1, 9, None, T1),
        (MAY, "P9", 1, 1, 2022, T1),
    ]
    t = t.replace(fact_sales_monthly=feed(spark, rows))
    out = ingest.ingest_sales_monthly(spark, t, str(tmp_path / "table"), str(tmp_path / "quarantine"))
    assert [(r.product_code, r.sold_quantity, r.fiscal_year) for r in out.collect()] == [("P1", 9, 2022)]
    quarantine = read_published(spark, str(tmp_path / "quarantine"), ingest.SALES_QUARANTINE_SCHEMA).collect()
    assert [(r.product_code, r.reason) for r in quarantine] == [("P9", "unknown_product")]
    again = ingest.ingest_sales_monthly(spark, t, str(tmp_path / "table"), str(tmp_path / "quarantine"))
    assert again.count() == 1
    assert out.count() == 1  # a result held from before the rerun can still be read


def test_duplicate_and_correction_reports(spark):
    rows = [
        (MAY, "P1", 1, 5, 2022, T0),
        (MAY, "P1", 1, 5, 2022, T0),
        (MAY, "P1", 1, 8, 2022, T1),
        (MAY, "P1", 1, 6, 2022, T1),
        (MAY, "P2", 1, None, 2022, T0),
        (MAY, "P2", 1, None, 2022, T0),
    ]
    t = golden_tables(spark).replace(fact_sales_monthly=feed(spark, rows))
    dup = {r.product_code: (r.row_count, r.version_count, r.exact_repeats) for r in duplicate_key_report(t).collect()}
    assert dup == {"P1": (4, 3, 1), "P2": (2, 1, 1)}
    audit = correction_audit(t).collect()
    assert [(r.product_code, r.first_quantity, r.current_quantity, r.change) for r in audit] == [("P1", 5, 8, 3)]


def test_dimension_load_fails_on_repeated_key_and_writes_nothing(spark, tmp_path):
    t = golden_tables(spark)
    # made-up dimension rows whose codes collide once normalized
    products = spark.createDataFrame(
        [("P1", "Storage", "Drives", None, "  Flash   Drive ", "A"), ("p1 ", "Storage", "Drives", "x", "Flash", "B")],
        DIM_PRODUCT,
    )
    target = tmp_path / "dim_product"
    with pytest.raises(ingest.DuplicateKeyError):
        ingest.load_dim_product(spark, t.replace(dim_product=products), str(target))
    assert not target.exists()
    ok = ingest.load_dim_product(spark, t.replace(dim_product=products.limit(1)), str(target)).collect()
    assert [(r.product_code, r.product, r.category) for r in ok] == [("P1", "Flash Drive", None)]


def test_upsert_equals_full_load_and_is_idempotent(spark, tmp_path):
    t = StarTables.from_path(spark, data_dir("sf0.001"))
    cutoff = F.lit(dt.datetime(2023, 1, 1)).cast("timestamp")
    before = t.replace(fact_sales_monthly=t.fact_sales_monthly.where(F.col("loaded_at") < cutoff))
    batch = t.fact_sales_monthly.where(F.col("loaded_at") >= cutoff)
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    ingest.ingest_sales_monthly(spark, before, table, quarantine)
    once = ingest.upsert_sales_corrections(spark, t, batch, table, str(tmp_path / "bq"), "b1")
    once_rows = sorted(map(tuple, once.collect()))
    full = ingest.ingest_sales_monthly(spark, t, str(tmp_path / "full"), str(tmp_path / "fq"))
    assert once_rows == sorted(map(tuple, full.collect()))
    twice = ingest.upsert_sales_corrections(spark, t, batch, table, str(tmp_path / "bq"), "b1")
    assert sorted(map(tuple, twice.collect())) == once_rows


def test_a_kept_table_is_built_again_only_once_a_source_has_changed(spark, tmp_path):
    source, path, built = str(tmp_path / "source"), str(tmp_path / "kept"), []

    def rows():
        table = spark.read.parquet(source)
        build = lambda: table.groupBy().sum("id").withColumn("run", F.lit(len(built)))
        return kept_table(path, [table], build)

    spark.range(3).write.parquet(source)
    first = rows()
    built.append("once")
    assert [tuple(r) for r in rows().collect()] == [(3, 0)]
    spark.range(3).write.mode("append").parquet(source)
    assert [tuple(r) for r in rows().collect()] == [(6, 1)]
    assert [tuple(r) for r in first.collect()] == [(3, 0)]
