"""Planning sheets as planners might hand them in; all names, codes and cells are made up for the test."""

import datetime as dt

import pytest

from ledgerline.plans.planning_sheets import import_planning_sheets
from ledgerline.plans.storage import table_parts


def sheet(folder, market, text):
    path = folder / f"market={market}"
    path.mkdir(parents=True)
    (path / "sheet.csv").write_text(text, encoding="utf-8", newline="")


def test_whole_numbers_are_read_and_others_set_aside(spark, tmp_path):
    sheets, table, quarantine = tmp_path / "sheets", str(tmp_path / "table"), str(tmp_path / "quarantine")
    header = "customer_code,product_code,customer,2022-12,2023-01\n"
    sheet(sheets, "India", "﻿" + header + '1,A1 ," Shop ""One""\nLtd ",5,0\n2,B2,Two,tbd,\n2,B3,Two," 7 ","1,200"\n')
    sheet(sheets, "2023", header + "3,A1,Drei,-4,99999999999999999999\nx3,A1,Drei,1,\n4,,Vier,,2\n4,C,,  ,+3\n")
    found = import_planning_sheets(spark, str(sheets), table, quarantine)
    december, january = dt.date(2022, 12, 1), dt.date(2023, 1, 1)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            ("India", december, "A1 ", 1, ' Shop "One"\nLtd ', 5),
            ("India", january, "A1 ", 1, ' Shop "One"\nLtd ', 0),
            ("India", december, "B3", 2, "Two", 7),
            ("2023", december, "A1", 3, "Drei", -4),
            ("2023", january, "C", 4, None, 3),
        ],
        key=str,
    )
    aside = spark.read.parquet(table_parts(spark, quarantine)[-1].folder).collect()
    assert {(r.market, r.date, r.customer_code, r.product_code, r.cell) for r in aside} == {
        ("India", december, "2", "B2", "tbd"),
        ("India", january, "2", "B3", "1,200"),
        ("2023", january, "3", "A1", "9" * 20),
        ("2023", december, "x3", "A1", "1"),
        ("2023", january, "4", None, "2"),
    }
    assert all(r.sheet.endswith("sheet.csv") for r in aside)


def test_sheets_with_other_columns_are_refused(spark, tmp_path):
    sheet(tmp_path / "one", "India", "customer_code,product_code,customer,December\n1,A,One,5\n")
    with pytest.raises(ValueError, match="December"):
        import_planning_sheets(spark, str(tmp_path / "one"), str(tmp_path / "t"), str(tmp_path / "q"))
    sheet(tmp_path / "two", "India", "customer_code,product_code,customer,2022-12\n1,A,One,5\n")
    sheet(tmp_path / "two", "Nepal", "customer_code,product_code,customer,2023-12\n1,A,One,5\n")
    with pytest.raises(Exception, match="2023-12|2022-12"):
        import_planning_sheets(spark, str(tmp_path / "two"), str(tmp_path / "t"), str(tmp_path / "q"))
