"""Session settings the reports are designed around.

All of them are runtime SQL settings, so they can be applied to a running
session. They leave the choice of plan to Spark: adaptive execution coalesces
small shuffle partitions, splits skewed ones in joins, and turns sort-merge
joins into broadcast joins when a side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MIB = 1024 * 1024


def scale_settings(
    shuffle_partitions: int = 2000,
    advisory_partition_mib: int = 256,
    max_split_mib: int = 256,
    broadcast_mib: int = 64,
) -> dict[str, str]:
    """Settings for large inputs.

    ``shuffle_partitions`` is an upper bound that adaptive execution coalesces
    down to partitions of about ``advisory_partition_mib``; ``max_split_mib``
    sizes Parquet input splits; ``broadcast_mib`` caps the measured size of a
    join side that may be broadcast (dimensions and price tables), beyond which
    Spark shuffles both sides.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_partition_mib * MIB),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(max_split_mib * MIB),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_mib * MIB),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str] | None = None) -> SparkSession:
    """Apply ``settings`` (default :func:`scale_settings`) to a running session."""
    for key, value in (settings or scale_settings()).items():
        spark.conf.set(key, value)
    return spark
