"""Every report with a DuckDB statement returns exactly the statement's rows.

Checked on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

import pytest

from compare import diff, duckdb_rows, normalized
from conftest import data_dir
from ledgerline.operators.sql import duckdb_statements
from ledgerline.plans import jobs

STATEMENTS = duckdb_statements()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_duckdb(spark, name, scale):
    root = data_dir(scale)
    df = getattr(jobs, f"run_{name}")(spark, root)
    columns, expected = duckdb_rows(root, STATEMENTS[name])
    assert df.columns == columns
    actual = [tuple(r) for r in df.collect()]
    assert normalized(actual) == normalized(expected), diff(actual, expected)
