"""Publishing reports as named views and keeping results for reuse in a session."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.storage import publish_table


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query: later SQL and ``spark.table(name)`` read it, evaluated on use."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_report(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Keep a result for reuse in the session under ``name``.

    With ``path``, the result is written there and read back: a snapshot that
    survives executor loss and later changes to its inputs. Without it, the
    result is persisted in memory and on disk, and recomputed from its plan if
    blocks are lost.
    """
    if path is not None:
        kept = publish_table(df, path)
    else:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.createOrReplaceTempView(name)
    return kept
