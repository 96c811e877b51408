"""Streaming jobs: drained results equal the batch results, across stops and restarts."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import TABLES, data_dir
from ledgerline.operators.current import current_sales, priced_sales
from ledgerline.operators.quality import late_arrival_summary
from ledgerline.plans import ingest, jobs
from ledgerline.plans.storage import read_published, table_parts
from ledgerline.sources.tables import StarTables
from ledgerline.streaming import sales_stream


def land_feed(root: str, folder, parts: int) -> list[str]:
    """Split the raw sales table into files in loaded_at order, as a feed would deliver them."""
    table = pq.read_table(os.path.join(root, "fact_sales_monthly.parquet")).sort_by("loaded_at")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def stage(paths, landing, upto):
    for p in paths[:upto]:
        target = landing / p.name
        if not target.exists():
            os.link(p, target)


def test_stream_ingest_survives_restarts(spark, tmp_path):
    root = data_dir("sf0.001")
    t = StarTables.from_path(spark, root)
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    paths = land_feed(root, staged, 5)
    args = (spark, t, str(landing), str(tmp_path / "table"), str(tmp_path / "q"), str(tmp_path / "ckpt"))
    for upto in (2, 2, 4, 5):
        stage(paths, landing, upto)
        sales_stream.stream_sales_ingest(*args, max_files_per_trigger=1).awaitTermination()
    streamed = ingest.current_rows(spark, str(tmp_path / "table"), ingest.CLEAN_SALES_SCHEMA)
    full = ingest.clean_sales(t).table
    assert sorted(map(tuple, streamed.select(*ingest.CLEAN_SALES_COLUMNS).collect())) == sorted(map(tuple, full.collect()))


def test_late_arrival_alerts_neither_lost_nor_repeated(spark, tmp_path):
    root = data_dir("sf0.001")
    t = StarTables.from_path(spark, root)
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    paths = land_feed(root, staged, 4)
    for upto in (1, 3, 3, 4):
        stage(paths, landing, upto)
        sales_stream.stream_late_arrivals(
            spark, str(landing), str(tmp_path / "alerts"), str(tmp_path / "ckpt"), max_files_per_trigger=1
        ).awaitTermination()
    alerts = read_published(spark, str(tmp_path / "alerts"), sales_stream.LATE_ROW_SCHEMA)
    expected = sum(r.late_rows for r in late_arrival_summary(t).collect())
    assert alerts.count() == expected
    assert alerts.where("lag_days < 45").count() == 0


def test_streamed_monthly_gross_sales_match_batch(spark, tmp_path):
    root = data_dir("sf0.001")
    t = StarTables.from_path(spark, root)
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    paths = land_feed(root, staged, 3)
    for upto in (1, 3):
        stage(paths, landing, upto)
        sales_stream.stream_monthly_gross_sales(
            spark, t.fact_gross_price, str(landing), str(tmp_path / "versions"), str(tmp_path / "totals"),
            str(tmp_path / "ckpt"), max_files_per_trigger=1,
        ).awaitTermination()
    streamed = sales_stream.read_monthly_gross_sales(spark, str(tmp_path / "totals"))
    lines = priced_sales(current_sales(t.fact_sales_monthly), t.fact_gross_price)
    batch = lines.groupBy("date", "customer_code").sum("gross_price_total").collect()
    expected = {(r[0], r[1]): Decimal(r[2]) for r in batch}
    got = {(r.date, r.customer_code): r.monthly_gross_sales_amount for r in streamed.collect()}
    assert got == expected
    assert all(isinstance(d, dt.date) for d, _ in got)


def tables_but_sales(tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in TABLES:
        if name != "fact_sales_monthly":
            os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), root / f"{name}.parquet")
    return root


def test_stream_jobs_read_a_replaced_file_again(spark, tmp_path):
    root = tables_but_sales(tmp_path)
    feed = root / "fact_sales_monthly.parquet"
    whole = pq.read_table(os.path.join(data_dir("sf0.001"), feed.name)).sort_by("loaded_at")
    for rows in (whole.num_rows // 2, whole.num_rows, whole.num_rows):
        pq.write_table(whole.slice(0, rows), feed)
        t = StarTables.from_path(spark, str(root))
        lines = priced_sales(current_sales(t.fact_sales_monthly), t.fact_gross_price)
        totals = lines.groupBy("date", "customer_code").sum("gross_price_total")
        in_batch = {
            jobs.run_stream_sales_ingest: ingest.clean_sales(t).table,
            jobs.run_stream_late_arrivals: sales_stream.late_rows(t.fact_sales_monthly),
            jobs.run_stream_monthly_gross_sales: totals,
        }
        for job, expected in in_batch.items():
            found = sorted(map(tuple, job(spark, str(root)).collect()), key=repr)
            assert found == sorted(map(tuple, expected.collect()), key=repr), job.__name__


def known_at(history, time):
    return {
        (r.date, r.product_code, r.customer_code): r.sold_quantity
        for r in history
        if r.valid_from <= time and (r.valid_to is None or r.valid_to > time)
    }


def test_history_reproduces_what_was_known_at_any_time(spark, tmp_path):
    t = StarTables.from_path(spark, data_dir("sf0.001"))
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    paths = land_feed(data_dir("sf0.001"), staged, 4)[::-1]  # the newest rows arrive first
    versions = str(tmp_path / "versions")
    for upto in (1, 3, 3, 4):
        stage(paths, landing, upto)
        sales_stream.stream_sales_history(
            spark, str(landing), versions, str(tmp_path / "ckpt"), max_files_per_trigger=1
        ).awaitTermination()
        if upto == 3:
            before = sorted(map(tuple, sales_stream.sales_history(spark, versions).collect()))
            sales_stream.compact_history(spark, versions)
            assert len(table_parts(spark, versions)) == 1
            assert sorted(map(tuple, sales_stream.sales_history(spark, versions).collect())) == before
    history = sales_stream.sales_history(spark, versions).collect()
    for time in (dt.datetime(2020, 2, 3), dt.datetime(2022, 7, 1, 5), dt.datetime(2030, 1, 1)):
        known = current_sales(t.fact_sales_monthly.where(F.col("loaded_at") <= F.lit(time).cast("timestamp"))).collect()
        assert known_at(history, time) == {(r.date, r.product_code, r.customer_code): r.sold_quantity for r in known}


def test_stream_job_reads_a_table_stored_as_a_folder(spark, tmp_path):
    source = data_dir("sf0.001")
    root = tables_but_sales(tmp_path)
    folder = root / "fact_sales_monthly.parquet"
    folder.mkdir()
    land_feed(source, folder, 3)
    streamed = jobs.run_stream_sales_ingest(spark, str(root)).collect()
    t = StarTables.from_path(spark, source)
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, ingest.clean_sales(t).table.collect()))
