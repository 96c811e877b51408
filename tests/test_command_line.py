"""The command-line entry point."""

from conftest import data_dir
from ledgerline.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_markets_per_region" in listed and listed == sorted(available_jobs())


def test_writes_a_report(spark, tmp_path):
    out = tmp_path / "markets"
    assert main(["market_gross_sales", data_dir("sf0.001"), "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).columns == ["market", "region", "gross_sales_million"]
