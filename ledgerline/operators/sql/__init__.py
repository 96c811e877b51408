"""DuckDB statements stating what each report returns, one ``<report>.sql`` file per report.

They are written independently of the Spark code (window ranking instead of
keyed aggregates, full outer joins spelled out, integer-exact percentages) and
run over the base tables registered as views under their own names. Tests run
both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statements() -> dict[str, str]:
    """Report name to DuckDB SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
