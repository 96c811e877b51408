"""Reading the star schema and writing result tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.schemas import TABLE_SCHEMAS


def table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one base table, stored as ``{root}/{name}.parquet``, with its declared schema.

    The scan is lazy; filters and column selections applied later reach the
    Parquet reader as pushed filters and a pruned read schema.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class StarTables:
    """The nine base tables of the sales star schema, as DataFrames.

    Reports take one of these and read only the tables and columns they need.
    Built from a folder with :meth:`from_path`, a table is scanned (and its
    files listed) only when a report first uses it; tables can also be given
    directly as DataFrames by name.
    """

    NAMES = tuple(TABLE_SCHEMAS)

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        unknown = set(tables) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._tables = dict(tables)
        self._loader = loader

    @classmethod
    def from_path(cls, spark: SparkSession, root: str) -> "StarTables":
        return cls(loader=lambda name: table_scan(spark, root, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.NAMES:
            raise AttributeError(name)
        if name not in self._tables:
            if self._loader is None:
                raise AttributeError(f"table {name} was not given")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def __repr__(self) -> str:
        loaded = ", ".join(sorted(self._tables)) or "none"
        return f"StarTables(loaded: {loaded})"

    def replace(self, **tables: DataFrame) -> "StarTables":
        """A copy with some tables replaced; the others load as before."""
        return StarTables(self._loader, **{**self._tables, **tables})

    def register_views(self) -> None:
        """Register every table as a temporary view under its own name."""
        for name in self.NAMES:
            getattr(self, name).createOrReplaceTempView(name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, which must not exist yet."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by :func:`write_table` back with a declared schema."""
    return spark.read.schema(schema).parquet(path)
