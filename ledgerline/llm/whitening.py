"""Whitening of embeddings: uncorrelated components of equal variance, learned from all distinct vectors.

Spark sums up the vectors and the products of their centred entries; what
comes back is one matrix whose size depends on the dimensions alone. Its
leading eigenvectors are sent to all tasks, which project every vector.

Vectors are integers (embeddings in steps of a fixed size), so counts and sums
are exact, and a rerun agrees with the first run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.symmetric_eigen import EPS, leading_eigenpairs
from ledgerline.plans.storage import written_out


def _matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch as rows; all have the same length."""
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(len(column), len(entries) // max(len(column), 1))


def exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors of the most common length (ties: the greatest), and their exact sum in each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for length in np.unique(lengths[lengths > 0]).tolist():
                rows = _matrix(batch.column(0).filter(pa.array(lengths == length)))
                # in two halves, neither of which can overflow
                halves = (rows >> 32).sum(axis=0), (rows & 0xFFFFFFFF).sum(axis=0)
                sizes = [pa.array(np.full(length, value)) for value in (length, len(rows))]
                yield pa.RecordBatch.from_arrays(
                    [*sizes, pa.array(np.arange(length)), *map(pa.array, halves)], names=["length", "n", "dim", "high", "low"]
                )

    halves = vectors.mapInArrow(add, "length long, n long, dim long, high long, low long")
    wide = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    sizes = halves.groupBy("length", "dim").agg(F.sum("n").alias("n"), *wide)
    chosen = sizes.groupBy("length").agg(F.max("n").alias("n"), F.collect_list(F.struct("dim", "high", "low")).alias("dims"))
    best = chosen.orderBy(F.desc("n"), F.desc("length")).first()
    return (best["n"], [(int(d["high"]) << 32) + int(d["low"]) for d in sorted(best["dims"])]) if best else (0, [])


def centred(rows: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Vectors less their mean; the whole part is taken off in integers, so nothing is lost to rounding."""
    whole = np.array([s // n for s in sums], np.int64)
    return (rows - whole) - np.array([s % n for s in sums]) / n


def covariance(vectors: DataFrame, n: int, sums: list[int], projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor n) of the centred vectors, or of what ``projection`` makes of them."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = centred(_matrix(batch.column(0)), n, sums)
            rows = rows if projection is None else rows @ projection
            rows = np.column_stack([np.ones(len(rows)), rows])
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "products"]
            )

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        parts = np.stack(rows["products"].to_list())
        ordered = parts[np.lexsort(parts.T)]  # the same sum in every run
        return pd.DataFrame({"row": rows["row"].iloc[:1], "products": [ordered.sum(axis=0)]})

    schema = "row long, products array<double>"
    table = vectors.mapInArrow(multiply, schema).groupBy("row").applyInPandas(add, schema).collect()
    products = np.array([r["products"] for r in sorted(table)])
    mean = products[0, 1:] / n
    return products[1:, 1:] / n - np.outer(mean, mean)


def whitened(docs: DataFrame, *, id_col: str = "vec_id", vector_col: str = "vector", components: int = 16) -> DataFrame:
    """Every vector's leading ``components``, decorrelated and scaled to variance 1.

    ``vector_col`` holds arrays of long integers. Null vectors, vectors with a
    null entry and those not of the most common length are dropped; rows that
    repeat keep a row each. Mean and covariance are those of the distinct
    vectors. Returns per vector and component: id_col, component (from 1, by
    falling variance), n (distinct vectors), deviation (n^2 times the squared
    distance from the mean, exact; null beyond the range of a long), whitened,
    explained (the component's share of all variance) and identity_error (how
    far the whitened covariance is from the identity, measured on the data).
    Directions without variance have no component; without vectors, or when
    all are equal, the result is empty.
    """
    usable = docs.select(id_col, F.col(vector_col).alias("_vector")).where(
        F.col("_vector").isNotNull() & F.forall("_vector", lambda x: x.isNotNull())
    )
    schema = (
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    with written_out(usable.select("_vector").distinct()) as distinct:
        n, sums = exact_sums(distinct)
        same_length = F.size("_vector") == len(sums)
        if not n:
            return docs.sparkSession.createDataFrame([], schema)
        matrix = covariance(distinct.where(same_length), n, sums)
        values, directions = leading_eigenpairs(matrix, components)
        real = values > len(sums) * EPS * max(values[0], 0)
        values, projection = values[real], directions[:, real] / np.sqrt(values[real])
        if not len(values):
            return docs.sparkSession.createDataFrame([], schema)
        off = covariance(distinct.where(same_length), n, sums, projection) - np.eye(len(values))
    explained, error = values / np.trace(matrix), float(np.max(np.abs(off)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        whole = np.array([s // n for s in sums], np.int64)
        rest = np.array([s % n for s in sums], np.int64)
        for batch in batches:
            rows = _matrix(batch.column(1))
            from_mean = centred(rows, n, sums)
            # integers wrap around, so the sum is right whenever it fits
            deviation = ((np.int64(n) * (rows - whole) - rest) ** 2).sum(axis=1)
            fits = (from_mean**2).sum(axis=1) * float(n) ** 2 < 2.0**63 * (1 - 1e-9)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(rows) * k, n)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)),
                pa.array((from_mean @ projection).ravel()),
                pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(rows) * k, error)),
            ]
            names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return usable.where(same_length).mapInArrow(project, schema)
